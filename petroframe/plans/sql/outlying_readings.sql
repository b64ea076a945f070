WITH long AS (
  UNPIVOT (SELECT DISTINCT * FROM field_readings) ON potential_gross_bopd, water_cut, gor_scf_bbl, opex_usd INTO NAME measure VALUE value
), near AS (
  SELECT field, date, measure, value, list(value) OVER (
    PARTITION BY field, measure ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING) AS near
  FROM long
), typical AS (
  SELECT *, list_median(near) AS typical_value FROM near
), judged AS (
  SELECT *, list_median(list_transform(near, lambda v: abs(v - typical_value))) AS spread FROM typical
)
SELECT field, date, measure, value, typical_value, spread FROM judged
WHERE abs(value - typical_value) > (3 * 1.4826)::DOUBLE * spread
