WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT cause, COUNT(*)::BIGINT AS occurrences,
  COUNT(DISTINCT well)::BIGINT AS wells, COUNT(DISTINCT field)::BIGINT AS n_fields,
  SUM(downtime_hours)::BIGINT AS total_hours, SUM(downtime_hours)::DOUBLE / COUNT(*)::DOUBLE AS avg_hours_per_event
FROM (SELECT *, lower(regexp_replace(nfc_normalize(downtime_cause), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS cause
      FROM cur WHERE downtime_hours > 0 AND downtime_cause IS NOT NULL)
WHERE cause <> '' GROUP BY cause
