WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
), rates AS (
  SELECT field, well, date, capex_usd, capex_description,
    (SUM((net_oil_bopd * 100)::BIGINT) OVER before)::DOUBLE / nullif(COUNT(net_oil_bopd) OVER before, 0) / 100.0::DOUBLE AS rate_before_bopd,
    (SUM((net_oil_bopd * 100)::BIGINT) OVER after)::DOUBLE / nullif(COUNT(net_oil_bopd) OVER after, 0) / 100.0::DOUBLE AS rate_after_bopd
  FROM cur
  WINDOW before AS (PARTITION BY well ORDER BY date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
    after AS (PARTITION BY well ORDER BY date RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 30 DAY FOLLOWING)
)
SELECT *, rate_after_bopd - rate_before_bopd AS uplift_bopd,
  CASE WHEN rate_after_bopd > rate_before_bopd THEN capex_usd / ((rate_after_bopd - rate_before_bopd) * 85.0::DOUBLE) END AS payback_days
FROM rates WHERE capex_usd > 0
