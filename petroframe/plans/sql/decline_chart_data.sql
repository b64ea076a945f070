WITH vol AS (SELECT DISTINCT * FROM field_volumes)
SELECT field, date, oil_bbl,
  CASE WHEN COUNT(oil_bbl) OVER w = 7 THEN AVG(oil_bbl::DOUBLE) OVER w END AS oil_rolling,
  CASE WHEN downtime THEN oil_bbl END AS downtime_oil_bbl
FROM vol WINDOW w AS (PARTITION BY field ORDER BY date, oil_bbl NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
