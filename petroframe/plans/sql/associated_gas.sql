WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, well, date, net_oil_bopd, gor_scf_bbl, gas_production_mscf_d,
  net_oil_bopd * gor_scf_bbl / 1000.0::DOUBLE AS computed_gas_mscf_d FROM cur
