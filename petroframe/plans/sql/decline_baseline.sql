WITH cal AS (
  SELECT f.*, d::DATE AS date
  FROM oil_fields f, generate_series(f.start_date::TIMESTAMP, f.end_date::TIMESTAMP, INTERVAL 1 DAY) AS g(d)
  WHERE f.start_date <= f.end_date
)
SELECT field, date, initial_bopd * exp(-annual_decline * (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE)) AS expected_gross_bopd FROM cal
