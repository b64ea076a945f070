WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT operator, strftime(date, '%Y-%m') AS month,
  COUNT(DISTINCT field)::BIGINT AS n_fields, COUNT(DISTINCT well)::BIGINT AS wells,
  SUM((net_oil_bopd)::DECIMAL(18,2))::DOUBLE AS total_net_oil_bbls, SUM((opex_usd)::DECIMAL(18,2))::DOUBLE AS total_opex_usd,
  SUM((capex_usd)::DECIMAL(18,2))::DOUBLE AS total_capex_usd, SUM((net_oil_bopd)::DECIMAL(18,2))::DOUBLE * 85.0::DOUBLE AS revenue_usd_85bbl
FROM cur GROUP BY operator, strftime(date, '%Y-%m')
