WITH vol AS (SELECT DISTINCT * FROM field_volumes)
SELECT field, COUNT(*)::BIGINT AS n_points,
  CASE WHEN var_pop(water_cut_pct) > 0 THEN avg(opex_per_bbl) - covar_pop(water_cut_pct, opex_per_bbl) / var_pop(water_cut_pct) * avg(water_cut_pct) END AS base_usd_bbl,
  CASE WHEN var_pop(water_cut_pct) > 0 THEN covar_pop(water_cut_pct, opex_per_bbl) / var_pop(water_cut_pct) END AS slope_usd_bbl_per_pct,
  CASE WHEN var_pop(water_cut_pct) > 0 AND var_pop(opex_per_bbl) > 0 THEN
    covar_pop(water_cut_pct, opex_per_bbl) * covar_pop(water_cut_pct, opex_per_bbl) / (var_pop(water_cut_pct) * var_pop(opex_per_bbl)) END AS r_squared
FROM vol WHERE water_cut_pct IS NOT NULL AND opex_per_bbl IS NOT NULL GROUP BY field
