WITH readings AS (
  SELECT DISTINCT * FROM field_readings WHERE potential_gross_bopd IS NOT NULL AND water_cut IS NOT NULL
), derived AS (
  SELECT field, strftime(date, '%Y-%m') AS month, greatest(0.0::DOUBLE, potential_gross_bopd) AS p,
    greatest(0.0::DOUBLE, potential_gross_bopd) * greatest(0.0::DOUBLE, (24.0::DOUBLE - downtime_hours) / 24.0::DOUBLE) AS gross,
    1.0::DOUBLE - least(0.90::DOUBLE, greatest(0.05::DOUBLE, water_cut)) AS oil
  FROM readings
), months AS (
  SELECT field, month, avg(p) AS p, avg(gross) AS g, avg(gross * oil) AS n FROM derived GROUP BY field, month
), factors AS (
  SELECT *, g / nullif(p, 0) AS u, n / nullif(g, 0) AS s FROM months
), both_months AS (
  SELECT *, lag(p) OVER w AS p0, lag(n) OVER w AS n0, lag(u) OVER w AS u0, lag(s) OVER w AS s0 FROM factors
  WINDOW w AS (PARTITION BY field ORDER BY month)
)
SELECT field, month, p AS avg_potential_bopd, n AS avg_net_oil_bopd, n - n0 AS change_bopd,
  CASE WHEN s IS NOT NULL THEN (p - p0) * u0 * s0 END AS potential_effect_bopd,
  CASE WHEN s IS NOT NULL THEN p * (u - u0) * s0 END AS downtime_effect_bopd,
  p * u * (s - s0) AS water_cut_effect_bopd
FROM both_months
