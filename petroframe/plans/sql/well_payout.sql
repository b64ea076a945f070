WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
), months AS (
  SELECT field, well, strftime(date, '%Y-%m') AS month, coalesce(SUM(net_oil_bopd::DECIMAL(18,2)), 0) AS oil,
    coalesce(SUM(opex_usd::DECIMAL(18,2)), 0) + coalesce(SUM(capex_usd::DECIMAL(18,2)), 0) AS cost
  FROM cur GROUP BY field, well, month
), running AS (
  SELECT *, SUM(oil * price - cost) OVER (PARTITION BY well, price ORDER BY month) AS cash
  FROM months, (VALUES (75), (85), (95)) prices(price)
), least AS (
  SELECT *, MIN(cash) OVER (PARTITION BY well, price ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ahead FROM running
)
SELECT field, well, price AS price_usd_bbl, arg_max(cash, month)::DOUBLE AS total_cash_usd,
  greatest(0, -MIN(cash))::DOUBLE AS peak_funding_usd, MIN(month) FILTER (WHERE ahead >= 0) AS payout_month,
  CASE WHEN SUM(oil) > 0 THEN SUM(cost)::DOUBLE / SUM(oil)::DOUBLE END AS break_even_usd_bbl
FROM least GROUP BY field, well, price
