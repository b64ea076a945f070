WITH r AS (
  SELECT field, well, date, report_id, COUNT(*) AS copies,
    BOOL_OR(epoch(reported_at) >= epoch((date + 2)::TIMESTAMP)) AS late,
    BOOL_OR(gross_production_bopd IS NULL OR water_cut_pct IS NULL OR net_oil_bopd IS NULL
      OR gas_production_mscf_d IS NULL OR gor_scf_bbl IS NULL OR opex_usd IS NULL OR capex_usd IS NULL
      OR lifting_cost_usd_bbl IS NULL) AS has_null
  FROM daily_production GROUP BY field, well, date, report_id
), wd AS (
  SELECT field, well, date, SUM(copies) AS n_rows, COUNT(*) AS n_reports,
    COUNT(*) FILTER (WHERE late) AS late, COUNT(*) FILTER (WHERE has_null) AS has_null
  FROM r GROUP BY field, well, date
)
SELECT field, SUM(n_rows)::BIGINT AS n_rows, SUM(n_reports)::BIGINT AS n_reports,
  (SUM(n_rows) - SUM(n_reports))::BIGINT AS resent_rows, COUNT(*)::BIGINT AS well_days,
  (COUNT(*) FILTER (WHERE n_reports >= 2))::BIGINT AS corrected_well_days,
  SUM(late)::BIGINT AS late_reports, SUM(has_null)::BIGINT AS null_measure_reports
FROM wd GROUP BY field
