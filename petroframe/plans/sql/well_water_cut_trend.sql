WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
, pts AS (
  SELECT field, well, water_cut_pct AS y, MIN(date) OVER (PARTITION BY field, well) AS first_date,
    date_diff('day', MIN(date) OVER (PARTITION BY field, well), date)::DOUBLE / 365.25::DOUBLE AS t
  FROM cur WHERE water_cut_pct IS NOT NULL
), fit AS (
  SELECT field, well, COUNT(*)::BIGINT AS n_points, first_date,
    CASE WHEN var_pop(t) > 0 THEN avg(y) - covar_pop(t, y) / var_pop(t) * avg(t) END AS fitted_start_pct,
    CASE WHEN var_pop(t) > 0 THEN covar_pop(t, y) / var_pop(t) END AS fitted_pct_per_year,
    CASE WHEN var_pop(t) > 0 AND var_pop(y) > 0 THEN covar_pop(t, y) * covar_pop(t, y) / (var_pop(t) * var_pop(y)) END
      AS r_squared
  FROM pts GROUP BY field, well, first_date
)
SELECT fit.*, f.water_cut_per_year * 100.0::DOUBLE AS stated_pct_per_year
FROM fit LEFT JOIN oil_fields f USING (field)
