WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, strftime(date, '%Y-%m') AS month,
  COUNT(DISTINCT well)::BIGINT AS wells, COUNT(*)::BIGINT AS well_days,
  SUM((gross_production_bopd)::DECIMAL(18,2))::DOUBLE AS total_gross_bbls, SUM((net_oil_bopd)::DECIMAL(18,2))::DOUBLE AS total_net_oil_bbls,
  SUM((gas_production_mscf_d)::DECIMAL(18,2))::DOUBLE AS total_gas_mscf, SUM((opex_usd)::DECIMAL(18,2))::DOUBLE AS total_opex_usd,
  SUM((capex_usd)::DECIMAL(18,2))::DOUBLE AS total_capex_usd, SUM(downtime_hours)::BIGINT AS total_downtime_hours,
  (COUNT(*) FILTER (WHERE downtime_hours > 0))::BIGINT AS downtime_well_days
FROM cur GROUP BY field, strftime(date, '%Y-%m')
