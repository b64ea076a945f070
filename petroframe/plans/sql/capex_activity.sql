WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, strftime(date, '%Y-%m') AS month, COUNT(*)::BIGINT AS capex_days,
  COUNT(DISTINCT well)::BIGINT AS wells, SUM((capex_usd)::DECIMAL(18,2))::DOUBLE AS total_capex_usd,
  (COUNT(*) FILTER (WHERE capex_description IS NOT NULL AND
     regexp_replace(capex_description, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''))::BIGINT AS described_days
FROM cur WHERE capex_usd > 0 GROUP BY field, strftime(date, '%Y-%m')
