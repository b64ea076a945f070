WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT field, well, date, gross_production_bopd, water_cut_pct, net_oil_bopd,
  gross_production_bopd * (1.0::DOUBLE - water_cut_pct / 100.0::DOUBLE) AS computed_net_oil_bopd FROM cur
