WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
), rates AS (
  SELECT *, last_value(CASE WHEN downtime_hours <= 0 THEN net_oil_bopd END IGNORE NULLS) OVER (PARTITION BY well ORDER BY date) AS rate
  FROM cur
), runs AS (
  SELECT *, lower(regexp_replace(nfc_normalize(downtime_cause), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS cause,
    date - row_number() OVER (PARTITION BY well ORDER BY date)::INT AS run
  FROM rates WHERE downtime_hours > 0
)
SELECT field, well, MIN(date) AS start_date, MAX(date) AS end_date, COUNT(*) AS down_days, SUM(downtime_hours)::BIGINT AS total_hours,
  coalesce(list_sort(list(DISTINCT cause) FILTER (WHERE cause <> '')), []) AS causes, MIN(rate) AS rate_before_bopd,
  SUM(downtime_hours)::DOUBLE / 24.0::DOUBLE * MIN(rate) AS deferred_bbls
FROM runs GROUP BY field, well, run
