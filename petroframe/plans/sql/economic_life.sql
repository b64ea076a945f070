WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
), points AS (
  SELECT *, ln(CASE WHEN net_oil_bopd > 0 THEN net_oil_bopd END) AS y,
    CASE WHEN net_oil_bopd > 0 THEN date_diff('day', DATE '2020-01-01', date)::DOUBLE / 365.25::DOUBLE END AS t
  FROM cur
), fit AS (
  SELECT field, well, MAX(date) AS last_date, date_diff('day', DATE '2020-01-01', MAX(date))::DOUBLE / 365.25::DOUBLE AS last_t,
    CASE WHEN MIN(y) = MAX(y) THEN 0 ELSE covar_pop(t, y) / var_pop(t) END AS slope, avg(y) AS y, avg(t) AS t,
    SUM(opex_usd::DECIMAL(18,2))::DOUBLE / COUNT(opex_usd) / 85.0::DOUBLE AS limit_rate_bopd
  FROM points GROUP BY field, well HAVING COUNT(t) > 1
), rates AS (
  SELECT *, exp(y + slope * (last_t - t)) AS current_rate_bopd FROM fit
)
SELECT field, well, last_date, current_rate_bopd, limit_rate_bopd,
  CASE WHEN current_rate_bopd <= limit_rate_bopd THEN 0
    WHEN slope < 0 AND limit_rate_bopd > 0 THEN ln(current_rate_bopd / limit_rate_bopd) / -slope END AS remaining_years,
  CASE WHEN current_rate_bopd <= limit_rate_bopd THEN 0
    WHEN slope < 0 AND limit_rate_bopd > 0 THEN 365.25::DOUBLE * (current_rate_bopd - limit_rate_bopd) / -slope END AS remaining_bbls
FROM rates
