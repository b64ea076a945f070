SELECT report_id, field, well, date, len(reasons) = 0 AS valid, reasons FROM (
  SELECT report_id, field, well, date, list_filter([
    CASE WHEN gross_production_bopd < 0 THEN 'negative_gross' END,
    CASE WHEN net_oil_bopd < 0 THEN 'negative_net' END,
    CASE WHEN water_cut_pct < 0 OR water_cut_pct > 100 THEN 'water_cut_range' END,
    CASE WHEN downtime_hours < 0 OR downtime_hours > 24 THEN 'downtime_range' END,
    CASE WHEN opex_usd < 0 OR capex_usd < 0 THEN 'negative_cost' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT ON (report_id) * FROM daily_production))
