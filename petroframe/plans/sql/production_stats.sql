WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, well,
  (SUM((gross_production_bopd)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(gross_production_bopd), 0)) AS avg_gross_bopd,
  (SUM((net_oil_bopd)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(net_oil_bopd), 0)) AS avg_net_oil_bopd,
  (COUNT(*) FILTER (WHERE downtime_hours > 0))::BIGINT AS downtime_events,
  (COUNT(*) FILTER (WHERE capex_usd > 0))::BIGINT AS capex_events
FROM cur GROUP BY field, well
