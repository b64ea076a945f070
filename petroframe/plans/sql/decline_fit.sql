WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
),
pts AS (
  SELECT field, well, date, ln(net_oil_bopd) AS y,
    date_diff('day', MIN(date) OVER (PARTITION BY well), date)::DOUBLE / 365.25::DOUBLE AS t,
    MIN(date) OVER (PARTITION BY well) AS first_date
  FROM cur WHERE net_oil_bopd > 0
), fit AS (
  SELECT field, well, COUNT(*)::BIGINT AS n_points, first_date,
    CASE WHEN var_pop(t) > 0 THEN exp(avg(y) - covar_pop(t, y) / var_pop(t) * avg(t)) END AS initial_rate_bopd,
    CASE WHEN var_pop(t) > 0 THEN -(covar_pop(t, y) / var_pop(t)) + 0.0::DOUBLE END AS decline_per_year,
    CASE WHEN var_pop(t) > 0 AND var_pop(y) > 0 THEN covar_pop(t, y) * covar_pop(t, y) / (var_pop(t) * var_pop(y)) END
      AS r_squared
  FROM pts GROUP BY field, well, first_date
)
SELECT * FROM fit
