WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
), oil AS (
  SELECT field, date, SUM(oil_bbl)::BIGINT AS field_oil_bbl FROM (SELECT DISTINCT * FROM field_volumes) GROUP BY field, date
), weighed AS (
  SELECT *, greatest(0.0::DOUBLE, coalesce(net_oil_bopd, 0.0::DOUBLE)) AS weight FROM cur
), shared AS (
  SELECT field, well, date, net_oil_bopd,
    weight / nullif((SUM(weight::DECIMAL(18,2)) OVER (PARTITION BY field, date))::DOUBLE, 0) AS share
  FROM weighed
)
SELECT field, well, date, net_oil_bopd, field_oil_bbl, share, share * field_oil_bbl AS allocated_oil_bbl
FROM shared LEFT JOIN oil USING (field, date)
