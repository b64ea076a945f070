WITH cur AS (
  SELECT * FROM daily_production
  QUALIFY row_number() OVER (PARTITION BY well, date ORDER BY reported_at DESC, report_id DESC) = 1
), points AS (
  SELECT field, well, date, net_oil_bopd, date_diff('day', DATE '2020-01-01', date)::DOUBLE / 365.25::DOUBLE AS t0, ln(net_oil_bopd) AS y0
  FROM cur WHERE net_oil_bopd > 0
), centred AS (
  SELECT *, t0 - avg(t0) OVER (PARTITION BY well) AS t, y0 - avg(y0) OVER (PARTITION BY well) AS y FROM points
), sides AS (
  SELECT a.field, a.well, a.date,
    regr_count(b.y, b.t) FILTER (WHERE b.date < a.date) AS n_before, regr_count(b.y, b.t) FILTER (WHERE b.date >= a.date) AS n_after,
    regr_slope(b.y, b.t) FILTER (WHERE b.date < a.date) AS before, regr_slope(b.y, b.t) FILTER (WHERE b.date >= a.date) AS after,
    regr_syy(b.y, b.t) FILTER (WHERE b.date < a.date) - coalesce(regr_sxy(b.y, b.t) FILTER (WHERE b.date < a.date) ** 2
      / nullif(regr_sxx(b.y, b.t) FILTER (WHERE b.date < a.date), 0), 0) AS error_before,
    regr_syy(b.y, b.t) FILTER (WHERE b.date >= a.date) - coalesce(regr_sxy(b.y, b.t) FILTER (WHERE b.date >= a.date) ** 2
      / nullif(regr_sxx(b.y, b.t) FILTER (WHERE b.date >= a.date), 0), 0) AS error_after,
    regr_syy(b.y, b.t) - coalesce(regr_sxy(b.y, b.t) ** 2 / nullif(regr_sxx(b.y, b.t), 0), 0) AS error_whole,
    COUNT(*) AS n_points, MIN(b.net_oil_bopd) < MAX(b.net_oil_bopd) AS varies
  FROM centred a JOIN centred b ON a.well = b.well GROUP BY a.field, a.well, a.date
), best AS (
  SELECT field, well, MAX(n_points) AS n_points, MAX(error_whole) AS whole,
    MIN({'error': error_before + error_after, 'date': date, 'before': before, 'after': after})
      FILTER (WHERE n_before >= 30 AND n_after >= 30 AND varies) AS split
  FROM sides GROUP BY field, well
)
SELECT field, well, n_points, split.date AS break_date, -split.before AS decline_before_per_year, -split.after AS decline_after_per_year,
  split.error / whole AS error_share
FROM best
