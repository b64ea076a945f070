WITH span AS (
  SELECT field, well, MIN(date) AS lo, MAX(date) AS hi FROM daily_production GROUP BY field, well
), days AS (
  SELECT field, well, d::DATE AS date FROM span, generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY) g(d)
)
SELECT field, well, date FROM days
WHERE date > (SELECT lo FROM span s WHERE s.well = days.well) AND date < (SELECT hi FROM span s WHERE s.well = days.well)
  AND NOT EXISTS (SELECT 1 FROM daily_production p WHERE p.well = days.well AND p.date = days.date)
