WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
)
, a AS (
  SELECT field, date, COUNT(*)::BIGINT AS wells, SUM((gross_production_bopd)::DECIMAL(18,2))::DOUBLE AS actual_gross_bopd
  FROM cur GROUP BY field, date
), j AS (
  SELECT a.*, initial_bopd * exp(-annual_decline * (date_diff('day', f.start_date, a.date)::DOUBLE / 365.25::DOUBLE))
    AS expected_gross_bopd
  FROM a JOIN oil_fields f USING (field) WHERE a.date BETWEEN f.start_date AND f.end_date
)
SELECT field, date, wells, actual_gross_bopd, expected_gross_bopd,
  CASE WHEN expected_gross_bopd <> 0 THEN (actual_gross_bopd - expected_gross_bopd) / expected_gross_bopd * 100.0::DOUBLE END
    AS variance_pct
FROM j
