WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
),
roll AS (
  SELECT field, well, strftime(date, '%Y-%m') AS month,
    COUNT(*)::BIGINT AS days_in_month,
    (SUM((gross_production_bopd)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(gross_production_bopd), 0)) AS avg_gross_bopd,
    (SUM((net_oil_bopd)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(net_oil_bopd), 0)) AS avg_net_oil_bopd,
    SUM((net_oil_bopd)::DECIMAL(18,2))::DOUBLE AS total_net_oil_bbls,
    (SUM((water_cut_pct)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(water_cut_pct), 0)) AS avg_water_cut_pct,
    (SUM((gas_production_mscf_d)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(gas_production_mscf_d), 0)) AS avg_gas_mscf_d,
    SUM((opex_usd)::DECIMAL(18,2))::DOUBLE AS total_opex_usd,
    SUM((capex_usd)::DECIMAL(18,2))::DOUBLE AS total_capex_usd,
    (SUM((lifting_cost_usd_bbl)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(lifting_cost_usd_bbl), 0)) AS avg_lifting_cost,
    SUM(downtime_hours)::BIGINT AS total_downtime_hours,
    (COUNT(*) FILTER (WHERE downtime_hours > 0))::BIGINT AS downtime_events
  FROM cur GROUP BY field, well, strftime(date, '%Y-%m')
)
SELECT * FROM roll
