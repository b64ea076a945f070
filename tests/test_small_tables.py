"""Results computed by hand on small tables made up for the tests, with ties, NULLs and repeated rows."""

import datetime as dt
import math
import os
import uuid

import pytest

from petroframe.operators import baselines, downtime, fits, monthly, portfolio, quality, trends
from petroframe.operators.current import current_reports
from petroframe.plans import wells
from petroframe.sources.schemas import FIELD_VOLUMES
from reports_data import report, reports_df

D = dt.date
# Two days in January, one of them sent twice; a February without volumes; one day in March.
VOLUMES = [
    (D(2024, 1, 1), "F", 100, 1.5, 10.0, 10.0, False),
    (D(2024, 1, 1), "F", 100, 1.5, 10.0, 10.0, False),
    (D(2024, 1, 2), "F", 200, 0.5, 20.0, 20.0, True),
    (D(2024, 2, 1), "F", None, None, 30.0, None, None),
    (D(2024, 3, 1), "F", 300, 2.0, 30.0, 18.0, True),
]


def by(df, *keys):
    return {tuple(r[k] for k in keys): tuple(v for c, v in r.asDict().items() if c not in keys) for r in df.collect()}


@pytest.fixture(scope="module")
def months(spark):
    return monthly.volume_monthly_summary(spark.createDataFrame(VOLUMES, FIELD_VOLUMES))


@pytest.fixture(scope="module")
def january_wells(spark, scratch):
    """Five wells with one report each. A and B defer equally much, A and E cost equally much, D has no rate."""
    made = {"A": (100.0, 12), "B": (50.0, 24), "C": (200.0, 12), "D": (None, 12), "E": (100.0, 0)}
    day = D(2024, 1, 1)
    rows = [report(n, day, well, D(2024, 1, 2), net=net, hours=hours) for n, (well, (net, hours)) in enumerate(made.items())]
    folder = os.path.join(scratch, f"wells-{uuid.uuid4().hex}")
    reports_df(spark, rows).write.parquet(os.path.join(folder, "daily_production.parquet"))
    return folder


def test_report_quality_audit(spark):
    # rows, reports, resent rows, well-days, corrected well-days, late reports, reports with a NULL measure
    assert by(quality.report_quality_audit(reports_df(spark)), "field") == {
        ("F1",): (8, 7, 1, 6, 1, 1, 2), ("F2",): (3, 3, 0, 2, 1, 1, 0)}


def test_missing_report_days(spark):
    missing = [(r.well, r.date) for r in quality.missing_report_days(reports_df(spark)).collect()]
    first, second = (sorted(day for well, day in missing if well == name) for name in ("W1", "W2"))
    assert (first[0], first[-1], len(first)) == (D(2024, 1, 4), D(2024, 1, 31), 28)
    assert (second[0], second[-1], len(second)) == (D(2024, 1, 2), D(2024, 3, 29), 88)
    assert len(missing) == 28 + 88


def test_downtime_cause_summary(spark):
    found = downtime.downtime_cause_summary(current_reports(reports_df(spark)))
    assert by(found, "cause") == {("pump failure",): (2, 2, 1, 9, 4.5), ("power",): (1, 1, 1, 24, 24.0)}


def test_coverage(spark):
    assert by(portfolio.coverage(current_reports(reports_df(spark))), "field", "well") == {
        ("F1", "W1"): (4, 2, D(2024, 1, 1), D(2024, 2, 1)),
        ("F2", "W2"): (2, 2, D(2024, 1, 1), D(2024, 3, 30)),
        ("F1", "W3"): (2, 1, D(2024, 2, 1), D(2024, 2, 2))}


def test_top_deferred_wells(spark, january_wells):
    assert by(wells.top_deferred_wells_job(spark, january_wells), "field", "rank") == {
        ("F1", 1): ("C", 100.0), ("F1", 2): ("A", 50.0), ("F1", 3): ("B", 50.0), ("F1", 4): ("E", 0.0), ("F1", 5): ("D", None)}


def test_top_lifting_cost_wells(spark, january_wells):
    assert by(wells.top_lifting_cost_wells_job(spark, january_wells, k=4), "field", "rank") == {
        ("F1", 1): ("B", 40.0, True), ("F1", 2): ("A", 20.0, False), ("F1", 3): ("E", 20.0, False), ("F1", 4): ("C", 10.0, False)}


def test_volume_months(months):
    assert by(months, "field", "month") == {
        ("F", D(2024, 1, 1)): (300, 2.0, 15.0, 15.0, 1, 2, 21000, 24000, 27000),
        ("F", D(2024, 2, 1)): (None, None, 30.0, None, 0, 1, None, None, None),
        ("F", D(2024, 3, 1)): (300, 2.0, 30.0, 18.0, 1, 1, 21000, 24000, 27000)}


def test_period_findings(months):
    found = trends.period_findings(months).first().asDict()
    assert [found[f"{m}_change_pct"] for m in ("oil_per_day", "water_cut", "opex_per_bbl", "revenue_80")] == pytest.approx(
        [100.0, 100.0, 20.0, 0.0])
    assert (found["oil_per_day_first"], found["oil_per_day_last"], found["downtime_day_pct"]) == (150.0, 300.0, 50.0)


def test_decline_forecast(spark):
    # The rate halves every 30 days; the last day has no oil and moves only the start of the forecast.
    days = [(D(2024, 1, 1), 800.0), (D(2024, 1, 31), 400.0), (D(2024, 3, 1), 200.0), (D(2024, 3, 31), 0.0)]
    rows = [report(n, day, "W", day, net=net) for n, (day, net) in enumerate(days)]
    found = by(fits.decline_forecast(reports_df(spark, rows), steps=2), "step")
    assert [found[n,][2] for n in (1, 2)] == [D(2024, 4, 30), D(2024, 5, 30)]
    assert [v for n in (1, 2) for v in found[n,][3:]] == pytest.approx([50.0, 1500.0, 25.0, 750.0])


def test_expected_profile(spark):
    # 1461 days are exactly four years of 365.25 days.
    start, end = D(2020, 1, 1), D(2024, 1, 1)
    fields = [("F", start, end, 1000.0, math.log(2), 0.2, 0.1, 500.0, 0.1), ("CAP", start, end, 1000.0, 0.0, 0.2, 0.2, None, 0.1),
              ("NONE", end, start, 1000.0, 0.0, 0.2, 0.2, 500.0, 0.1)]
    names = "field string, start_date date, end_date date, initial_bopd double, annual_decline double, "
    names += "initial_water_cut double, water_cut_per_year double, initial_gor double, gor_growth_per_year double"
    profile = baselines.expected_profile(spark.createDataFrame(fields, names))
    found = by(profile.where("date in (date'2020-01-01', date'2024-01-01')"), "field", "date")
    assert found["F", start] == pytest.approx((0.0, 1000.0, 0.2, 800.0, 500.0))
    assert found["F", end] == pytest.approx((4.0, 62.5, 0.6, 25.0, 700.0))
    assert found["CAP", end] == pytest.approx((4.0, 1000.0, 0.85, 150.0, None))
    assert len(found) == 4
