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
SELECT field, month, 'avg_opex_per_bbl' AS metric, avg_opex_per_bbl AS value FROM vmon
UNION ALL SELECT field, month, 'avg_water_cut' AS metric, avg_water_cut AS value FROM vmon
