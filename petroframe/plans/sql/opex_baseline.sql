SELECT field, date, water_cut_pct, opex_per_bbl,
  12.0::DOUBLE + 0.3::DOUBLE * water_cut_pct AS expected_opex_per_bbl FROM field_volumes
