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
FROM field_readings
