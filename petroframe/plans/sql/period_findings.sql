WITH vol AS (SELECT DISTINCT * FROM field_volumes),
vmon AS (
  SELECT field, date_trunc('month', date)::DATE AS month,
    SUM(oil_bbl)::BIGINT AS total_oil_bbl,
    SUM((gas_mmscf)::DECIMAL(18,2))::DOUBLE AS total_gas_mmscf,
    (SUM((water_cut_pct)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(water_cut_pct), 0)) AS avg_water_cut,
    (SUM((opex_per_bbl)::DECIMAL(18,2))::DOUBLE / NULLIF(COUNT(opex_per_bbl), 0)) AS avg_opex_per_bbl,
    (COUNT(*) FILTER (WHERE downtime))::BIGINT AS downtime_days,
    COUNT(*)::BIGINT AS production_days,
    (SUM(oil_bbl) * 70)::BIGINT AS revenue_70,
    (SUM(oil_bbl) * 80)::BIGINT AS revenue_80,
    (SUM(oil_bbl) * 90)::BIGINT AS revenue_90
  FROM vol GROUP BY field, date_trunc('month', date)::DATE
)
, pm AS (
  SELECT field, month, total_oil_bbl::DOUBLE / production_days::DOUBLE AS oil_per_day, avg_water_cut AS water_cut,
    avg_opex_per_bbl AS opex_per_bbl, revenue_80, downtime_days, production_days FROM vmon
), fl AS (
  SELECT p.field,
    MAX(CASE WHEN p.month = b.lo THEN oil_per_day END) AS oil_per_day_first,
    MAX(CASE WHEN p.month = b.hi THEN oil_per_day END) AS oil_per_day_last,
    MAX(CASE WHEN p.month = b.lo THEN water_cut END) AS water_cut_first,
    MAX(CASE WHEN p.month = b.hi THEN water_cut END) AS water_cut_last,
    MAX(CASE WHEN p.month = b.lo THEN opex_per_bbl END) AS opex_per_bbl_first,
    MAX(CASE WHEN p.month = b.hi THEN opex_per_bbl END) AS opex_per_bbl_last,
    MAX(CASE WHEN p.month = b.lo THEN revenue_80 END) AS revenue_80_first,
    MAX(CASE WHEN p.month = b.hi THEN revenue_80 END) AS revenue_80_last,
    100.0::DOUBLE * SUM(downtime_days)::DOUBLE / SUM(production_days)::DOUBLE AS downtime_day_pct
  FROM pm p JOIN (SELECT field, MIN(month) lo, MAX(month) hi FROM pm GROUP BY field) b USING (field)
  GROUP BY p.field
)
SELECT field,
  oil_per_day_first, oil_per_day_last,
  (oil_per_day_last - oil_per_day_first) / NULLIF(oil_per_day_first, 0) * 100.0::DOUBLE AS oil_per_day_change_pct,
  water_cut_first, water_cut_last,
  (water_cut_last - water_cut_first) / NULLIF(water_cut_first, 0) * 100.0::DOUBLE AS water_cut_change_pct,
  opex_per_bbl_first, opex_per_bbl_last,
  (opex_per_bbl_last - opex_per_bbl_first) / NULLIF(opex_per_bbl_first, 0) * 100.0::DOUBLE AS opex_per_bbl_change_pct,
  revenue_80_first, revenue_80_last,
  (revenue_80_last::DOUBLE - revenue_80_first::DOUBLE) / NULLIF(revenue_80_first::DOUBLE, 0) * 100.0::DOUBLE AS revenue_80_change_pct,
  downtime_day_pct
FROM fl
