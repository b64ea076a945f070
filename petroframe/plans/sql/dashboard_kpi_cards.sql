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
),
hk AS (SELECT field, well,
  SUM((total_net_oil_bbls)::DECIMAL(18,2))::DOUBLE AS total_production,
  (SUM((avg_net_oil_bopd)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(avg_net_oil_bopd), 0)) AS avg_production,
  (SUM((avg_water_cut_pct)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(avg_water_cut_pct), 0)) AS avg_water_cut,
  SUM((revenue_usd_85bbl)::DECIMAL(18,2))::DOUBLE AS total_revenue,
  SUM((total_opex_usd)::DECIMAL(18,2))::DOUBLE AS total_opex,
  SUM((total_capex_usd)::DECIMAL(18,2))::DOUBLE AS total_capex,
  (SUM((avg_lifting_cost)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(avg_lifting_cost), 0)) AS avg_lifting,
  SUM(total_downtime_hours)::BIGINT AS total_downtime
FROM monthly GROUP BY field, well)
SELECT field, well, 1::INTEGER AS position, 'avg_production' AS metric, avg_production::DOUBLE AS value, '' || format('{:,.0f}', avg_production::DOUBLE) || '' AS display FROM hk
UNION ALL
SELECT field, well, 2::INTEGER AS position, 'total_production' AS metric, total_production::DOUBLE AS value, '' || format('{:,.0f}', total_production::DOUBLE) || '' AS display FROM hk
UNION ALL
SELECT field, well, 3::INTEGER AS position, 'avg_water_cut' AS metric, avg_water_cut::DOUBLE AS value, '' || format('{:,.1f}', avg_water_cut::DOUBLE) || '%' AS display FROM hk
UNION ALL
SELECT field, well, 4::INTEGER AS position, 'total_revenue' AS metric, total_revenue::DOUBLE AS value, '$' || format('{:,.0f}', total_revenue::DOUBLE) || '' AS display FROM hk
UNION ALL
SELECT field, well, 5::INTEGER AS position, 'total_opex' AS metric, total_opex::DOUBLE AS value, '$' || format('{:,.0f}', total_opex::DOUBLE) || '' AS display FROM hk
UNION ALL
SELECT field, well, 6::INTEGER AS position, 'avg_lifting' AS metric, avg_lifting::DOUBLE AS value, '$' || format('{:.2f}', avg_lifting::DOUBLE) || '' AS display FROM hk
UNION ALL
SELECT field, well, 7::INTEGER AS position, 'total_downtime' AS metric, total_downtime::DOUBLE AS value, '' || format('{:,.0f}', total_downtime::DOUBLE) || ' hrs' AS display FROM hk
UNION ALL
SELECT field, well, 8::INTEGER AS position, 'total_capex' AS metric, total_capex::DOUBLE AS value, '$' || format('{:,.0f}', total_capex::DOUBLE) || '' AS display FROM hk
