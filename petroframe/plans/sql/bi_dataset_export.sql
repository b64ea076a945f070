WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT date, field, block, well, gross_production_bopd, net_oil_bopd, water_cut_pct,
  gas_production_mscf_d, gor_scf_bbl, opex_usd, capex_usd, lifting_cost_usd_bbl, downtime_hours,
  NULLIF(downtime_cause, '') AS downtime_cause,
  net_oil_bopd * 75.0::DOUBLE AS revenue_usd_75bbl, net_oil_bopd * 85.0::DOUBLE AS revenue_usd_85bbl,
  net_oil_bopd * 95.0::DOUBLE AS revenue_usd_95bbl
FROM cur ORDER BY date
