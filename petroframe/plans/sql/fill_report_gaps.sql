WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
), days AS (
  SELECT well, MIN(field) AS field, unnest(generate_series(MIN(date)::TIMESTAMP, MAX(date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date
  FROM cur GROUP BY well
), joined AS (
  SELECT d.field, d.well, d.date, c.report_id IS NOT NULL AS reported, c.gross_production_bopd, c.net_oil_bopd, c.gas_production_mscf_d
  FROM days d LEFT JOIN cur c ON c.well = d.well AND c.date = d.date
), near AS (
  SELECT *,
    last_value(CASE WHEN gross_production_bopd IS NOT NULL THEN {'d': date, 'v': gross_production_bopd} END IGNORE NULLS) OVER before AS gross_production_bopd_0,
    first_value(CASE WHEN gross_production_bopd IS NOT NULL THEN {'d': date, 'v': gross_production_bopd} END IGNORE NULLS) OVER after AS gross_production_bopd_1,
    last_value(CASE WHEN net_oil_bopd IS NOT NULL THEN {'d': date, 'v': net_oil_bopd} END IGNORE NULLS) OVER before AS net_oil_bopd_0,
    first_value(CASE WHEN net_oil_bopd IS NOT NULL THEN {'d': date, 'v': net_oil_bopd} END IGNORE NULLS) OVER after AS net_oil_bopd_1,
    last_value(CASE WHEN gas_production_mscf_d IS NOT NULL THEN {'d': date, 'v': gas_production_mscf_d} END IGNORE NULLS) OVER before AS gas_production_mscf_d_0,
    first_value(CASE WHEN gas_production_mscf_d IS NOT NULL THEN {'d': date, 'v': gas_production_mscf_d} END IGNORE NULLS) OVER after AS gas_production_mscf_d_1
  FROM joined
  WINDOW before AS (PARTITION BY well ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    after AS (PARTITION BY well ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT *,
    gross_production_bopd_0.v + (gross_production_bopd_1.v - gross_production_bopd_0.v) * (date_diff('day', gross_production_bopd_0.d, date)::DOUBLE / date_diff('day', gross_production_bopd_0.d, gross_production_bopd_1.d)::DOUBLE) AS gross_production_bopd_line,
    net_oil_bopd_0.v + (net_oil_bopd_1.v - net_oil_bopd_0.v) * (date_diff('day', net_oil_bopd_0.d, date)::DOUBLE / date_diff('day', net_oil_bopd_0.d, net_oil_bopd_1.d)::DOUBLE) AS net_oil_bopd_line,
    gas_production_mscf_d_0.v + (gas_production_mscf_d_1.v - gas_production_mscf_d_0.v) * (date_diff('day', gas_production_mscf_d_0.d, date)::DOUBLE / date_diff('day', gas_production_mscf_d_0.d, gas_production_mscf_d_1.d)::DOUBLE) AS gas_production_mscf_d_line
  FROM near
)
SELECT field, well, date, reported,
  coalesce(gross_production_bopd, gross_production_bopd_line) AS gross_production_bopd,
  coalesce(net_oil_bopd, net_oil_bopd_line) AS net_oil_bopd,
  coalesce(gas_production_mscf_d, gas_production_mscf_d_line) AS gas_production_mscf_d,
  list_filter([
    CASE WHEN gross_production_bopd IS NULL AND gross_production_bopd_line IS NOT NULL THEN 'gross_production_bopd' END,
    CASE WHEN net_oil_bopd IS NULL AND net_oil_bopd_line IS NOT NULL THEN 'net_oil_bopd' END,
    CASE WHEN gas_production_mscf_d IS NULL AND gas_production_mscf_d_line IS NOT NULL THEN 'gas_production_mscf_d' END], lambda x: x IS NOT NULL) AS estimated
FROM filled
