SELECT date, field, block, operator, CASE WHEN potential_gross_bopd IS NOT NULL THEN greatest(0.0::DOUBLE, potential_gross_bopd) END AS potential_gross_bopd,
  CASE WHEN water_cut IS NOT NULL THEN least(0.90::DOUBLE, greatest(0.05::DOUBLE, water_cut)) END AS water_cut, gor_scf_bbl, opex_usd, capex_usd, downtime_hours, downtime_cause FROM field_readings
