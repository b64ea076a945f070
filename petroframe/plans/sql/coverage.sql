WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, well, COUNT(*)::BIGINT AS n_days,
  COUNT(DISTINCT date_trunc('month', date))::BIGINT AS n_months, MIN(date) AS first_date, MAX(date) AS last_date
FROM cur GROUP BY field, well
