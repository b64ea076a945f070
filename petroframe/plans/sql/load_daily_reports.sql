SELECT report_id, date, field, well, block, operator, gross_production_bopd, water_cut_pct,
  net_oil_bopd, gas_production_mscf_d, gor_scf_bbl, opex_usd, capex_usd, lifting_cost_usd_bbl, downtime_hours,
  NULLIF(downtime_cause, '') AS downtime_cause, NULLIF(capex_description, '') AS capex_description, reported_at
FROM daily_production
