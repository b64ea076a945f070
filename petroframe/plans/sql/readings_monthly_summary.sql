WITH der AS (
SELECT date, field, block, operator,
  (ROUND_EVEN((((CASE WHEN potential_gross_bopd IS NOT NULL THEN greatest(0.0::DOUBLE, potential_gross_bopd) END) * greatest(0.0::DOUBLE, (24.0::DOUBLE - downtime_hours::DOUBLE) / 24.0::DOUBLE) + 0.0::DOUBLE)) * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0::DOUBLE) AS gross_production_bopd,
  (ROUND_EVEN(((CASE WHEN water_cut IS NOT NULL THEN least(0.90::DOUBLE, greatest(0.05::DOUBLE, water_cut)) END) * 100.0::DOUBLE) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS water_cut_pct,
  (ROUND_EVEN(((((CASE WHEN potential_gross_bopd IS NOT NULL THEN greatest(0.0::DOUBLE, potential_gross_bopd) END) * greatest(0.0::DOUBLE, (24.0::DOUBLE - downtime_hours::DOUBLE) / 24.0::DOUBLE) + 0.0::DOUBLE) * (1.0::DOUBLE - (CASE WHEN water_cut IS NOT NULL THEN least(0.90::DOUBLE, greatest(0.05::DOUBLE, water_cut)) END)))) * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0::DOUBLE) AS net_oil_bopd,
  (ROUND_EVEN(((((CASE WHEN potential_gross_bopd IS NOT NULL THEN greatest(0.0::DOUBLE, potential_gross_bopd) END) * greatest(0.0::DOUBLE, (24.0::DOUBLE - downtime_hours::DOUBLE) / 24.0::DOUBLE) + 0.0::DOUBLE) * (1.0::DOUBLE - (CASE WHEN water_cut IS NOT NULL THEN least(0.90::DOUBLE, greatest(0.05::DOUBLE, water_cut)) END))) * gor_scf_bbl / 1000.0::DOUBLE) * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0::DOUBLE) AS gas_production_mscf_d,
  (ROUND_EVEN((gor_scf_bbl) * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0::DOUBLE) AS gor_scf_bbl,
  (ROUND_EVEN((opex_usd) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS opex_usd,
  (ROUND_EVEN((capex_usd) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS capex_usd,
  (ROUND_EVEN((CASE WHEN (((CASE WHEN potential_gross_bopd IS NOT NULL THEN greatest(0.0::DOUBLE, potential_gross_bopd) END) * greatest(0.0::DOUBLE, (24.0::DOUBLE - downtime_hours::DOUBLE) / 24.0::DOUBLE) + 0.0::DOUBLE) * (1.0::DOUBLE - (CASE WHEN water_cut IS NOT NULL THEN least(0.90::DOUBLE, greatest(0.05::DOUBLE, water_cut)) END))) > 0 THEN opex_usd / (((CASE WHEN potential_gross_bopd IS NOT NULL THEN greatest(0.0::DOUBLE, potential_gross_bopd) END) * greatest(0.0::DOUBLE, (24.0::DOUBLE - downtime_hours::DOUBLE) / 24.0::DOUBLE) + 0.0::DOUBLE) * (1.0::DOUBLE - (CASE WHEN water_cut IS NOT NULL THEN least(0.90::DOUBLE, greatest(0.05::DOUBLE, water_cut)) END))) WHEN (((CASE WHEN potential_gross_bopd IS NOT NULL THEN greatest(0.0::DOUBLE, potential_gross_bopd) END) * greatest(0.0::DOUBLE, (24.0::DOUBLE - downtime_hours::DOUBLE) / 24.0::DOUBLE) + 0.0::DOUBLE) * (1.0::DOUBLE - (CASE WHEN water_cut IS NOT NULL THEN least(0.90::DOUBLE, greatest(0.05::DOUBLE, water_cut)) END))) <= 0 THEN 0.0::DOUBLE END) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE) AS lifting_cost_usd_bbl,
  downtime_hours, NULLIF(downtime_cause, '') AS downtime_cause,
  CASE WHEN capex_usd > 0 THEN 'Infill drilling / workover' END AS capex_description
FROM (SELECT DISTINCT * FROM field_readings)
),
roll AS (
  SELECT field, strftime(date, '%Y-%m') AS month,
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
  FROM der GROUP BY field, strftime(date, '%Y-%m')
),
monthly AS (
  SELECT field, month, days_in_month,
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
SELECT * FROM monthly
