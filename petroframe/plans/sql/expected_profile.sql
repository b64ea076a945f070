WITH cal AS (
  SELECT f.*, d::DATE AS date
  FROM oil_fields f, generate_series(f.start_date::TIMESTAMP, f.end_date::TIMESTAMP, INTERVAL 1 DAY) AS g(d)
  WHERE f.start_date <= f.end_date
)
SELECT field, date, (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE) AS years_elapsed, initial_bopd * exp(-annual_decline * (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE)) AS expected_gross_bopd,
  CASE WHEN initial_water_cut + water_cut_per_year * (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE) IS NOT NULL THEN least(0.85::DOUBLE, initial_water_cut + water_cut_per_year * (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE)) END AS expected_water_cut, (initial_bopd * exp(-annual_decline * (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE))) * (1.0::DOUBLE - (CASE WHEN initial_water_cut + water_cut_per_year * (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE) IS NOT NULL THEN least(0.85::DOUBLE, initial_water_cut + water_cut_per_year * (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE)) END)) AS expected_net_oil_bopd,
  initial_gor * (1.0::DOUBLE + gor_growth_per_year * (date_diff('day', start_date, date)::DOUBLE / 365.25::DOUBLE)) AS expected_gor_scf_bbl FROM cal
