WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
, d AS (
  SELECT field, date, SUM((gross_production_bopd)::DECIMAL(18,2))::DOUBLE AS gross FROM cur GROUP BY field, date
), pts AS (
  SELECT field, date, ln(gross) AS y, MIN(date) OVER (PARTITION BY field) AS first_date,
    date_diff('day', MIN(date) OVER (PARTITION BY field), date)::DOUBLE / 365.25::DOUBLE AS t
  FROM d WHERE gross > 0
), fit AS (
  SELECT field, COUNT(*)::BIGINT AS n_points, first_date,
    CASE WHEN var_pop(t) > 0 THEN exp(avg(y) - covar_pop(t, y) / var_pop(t) * avg(t)) END AS fitted_rate_bopd,
    CASE WHEN var_pop(t) > 0 THEN -(covar_pop(t, y) / var_pop(t)) + 0.0::DOUBLE END AS fitted_decline_per_year,
    CASE WHEN var_pop(t) > 0 AND var_pop(y) > 0 THEN covar_pop(t, y) * covar_pop(t, y) / (var_pop(t) * var_pop(y)) END
      AS r_squared
  FROM pts GROUP BY field, first_date
)
SELECT fit.*, f.initial_bopd * exp(-f.annual_decline * date_diff('day', f.start_date, fit.first_date)::DOUBLE / 365.25::DOUBLE)
    AS stated_rate_bopd, f.annual_decline AS stated_decline_per_year
FROM fit LEFT JOIN oil_fields f USING (field)
