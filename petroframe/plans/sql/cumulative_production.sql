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
),
monthly AS (
  SELECT field, well, month, days_in_month,
    (ROUND_EVEN((avg_gross_bopd) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS avg_gross_bopd,
    (ROUND_EVEN((avg_net_oil_bopd) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS avg_net_oil_bopd,
    (ROUND_EVEN((total_net_oil_bbls) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS total_net_oil_bbls,
    (ROUND_EVEN((avg_water_cut_pct) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS avg_water_cut_pct,
    (ROUND_EVEN((avg_gas_mscf_d) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS avg_gas_mscf_d,
    (ROUND_EVEN((total_opex_usd) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS total_opex_usd,
    (ROUND_EVEN((total_capex_usd) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS total_capex_usd,
    (ROUND_EVEN((avg_lifting_cost) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS avg_lifting_cost,
    total_downtime_hours, downtime_events,
    (ROUND_EVEN(((ROUND_EVEN((total_net_oil_bbls * 75.0::DOUBLE) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS revenue_usd_75bbl,
    (ROUND_EVEN(((ROUND_EVEN((total_net_oil_bbls * 85.0::DOUBLE) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS revenue_usd_85bbl,
    (ROUND_EVEN(((ROUND_EVEN((total_net_oil_bbls * 95.0::DOUBLE) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS revenue_usd_95bbl,
    (ROUND_EVEN(((ROUND_EVEN((total_downtime_hours::DOUBLE / 24.0::DOUBLE * avg_net_oil_bopd) * 1.0::DOUBLE, 0) / 1.0::DOUBLE + 0.0::DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS production_deferred_bbls
  FROM roll
)
SELECT field, well, month, total_net_oil_bbls,
  SUM(total_net_oil_bbls::DECIMAL(18,2)) OVER (PARTITION BY well ORDER BY month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS cum_net_oil_bbls
FROM monthly
