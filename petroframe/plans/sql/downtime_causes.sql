WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, downtime_cause, COUNT(*)::BIGINT AS occurrences,
  SUM(downtime_hours)::BIGINT AS total_hours,
  (ROUND((SUM(downtime_hours)::DOUBLE / COUNT(*)::DOUBLE)::DOUBLE, 1) + 0.0::DOUBLE) AS avg_hours_per_event
FROM cur WHERE downtime_hours > 0 AND downtime_cause IS NOT NULL AND downtime_cause <> ''
GROUP BY field, downtime_cause ORDER BY field, total_hours DESC, downtime_cause
