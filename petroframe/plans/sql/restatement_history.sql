WITH months AS (
  SELECT DISTINCT field, strftime(date, '%Y-%m') AS month, strftime(reported_at AT TIME ZONE 'UTC', '%Y-%m') AS as_of_month
  FROM daily_production
), known AS (
  SELECT m.field, m.month, m.as_of_month, p.well, p.date, p.net_oil_bopd::DECIMAL(18,2) AS oil
  FROM months m JOIN daily_production p
    ON strftime(p.date, '%Y-%m') = m.month AND strftime(p.reported_at AT TIME ZONE 'UTC', '%Y-%m') <= m.as_of_month AND p.field = m.field
  QUALIFY row_number() OVER (PARTITION BY m.field, m.as_of_month, p.well, p.date ORDER BY p.reported_at DESC, p.report_id DESC) = 1
), figures AS (
  SELECT field, month, as_of_month, COUNT(*) AS well_days, SUM(oil) AS total FROM known GROUP BY field, month, as_of_month
)
SELECT field, month, as_of_month, well_days, total::DOUBLE AS total_net_oil_bbls,
  (total - lag(total) OVER (PARTITION BY field, month ORDER BY as_of_month))::DOUBLE AS change_bbls
FROM figures
