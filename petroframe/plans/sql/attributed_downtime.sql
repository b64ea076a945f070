WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, well, date, downtime_hours, downtime_cause
FROM cur WHERE downtime_hours > 0 AND downtime_cause IS NOT NULL AND downtime_cause <> ''
