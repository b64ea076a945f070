SELECT date, field, potential_gross_bopd, water_cut, downtime_hours,
  len(reasons) = 0 AS valid, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN potential_gross_bopd < 0 THEN 'negative_potential' END,
    CASE WHEN water_cut < 0 OR water_cut > 1 THEN 'water_cut_range' END,
    CASE WHEN downtime_hours < 0 OR downtime_hours > 24 THEN 'downtime_range' END,
    CASE WHEN opex_usd < 0 OR capex_usd < 0 THEN 'negative_cost' END], lambda x: x IS NOT NULL) AS reasons
  FROM field_readings)
