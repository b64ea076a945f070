WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, well, date, opex_usd, net_oil_bopd, lifting_cost_usd_bbl,
  CASE WHEN net_oil_bopd > 0 THEN opex_usd / net_oil_bopd WHEN net_oil_bopd <= 0 THEN 0.0::DOUBLE END
    AS computed_lifting_cost FROM cur
