WITH vol AS (SELECT DISTINCT * FROM field_volumes)
SELECT field, day_rank::INTEGER AS day_rank, date, oil_bbl, gas_mmscf,
  water_cut_pct, opex_per_bbl, downtime FROM (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY date NULLS FIRST, oil_bbl NULLS FIRST,
    gas_mmscf NULLS FIRST, water_cut_pct NULLS FIRST, opex_per_bbl NULLS FIRST, downtime NULLS FIRST) AS day_rank
  FROM vol) WHERE day_rank <= 10
