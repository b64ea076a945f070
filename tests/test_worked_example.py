"""A five-day example with results computed by hand."""

import datetime as dt

import pytest

from petroframe.operators import derive, downtime, monthly, portfolio
from petroframe.sources.schemas import FIELD_READINGS

D = dt.date
# Readings made up for the test: one field, potential 1000 bopd and GOR 500 every day.
READINGS = [
    (D(2024, 1, 30), "F", "B", "OP", 1000.0, 0.20, 500.0, 16000.0, 0.0, 0, None),
    (D(2024, 1, 31), "F", "B", "OP", 1000.0, 0.20, 500.0, 16000.0, 50000.0, 12, "leak"),
    (D(2024, 2, 1), "F", "B", "OP", 1000.0, 0.25, 500.0, 15000.0, 0.0, 24, "power"),
    (D(2024, 4, 1), "F", "B", "OP", 1000.0, 0.20, 500.0, 15000.0, 0.0, 6, None),
    (D(2024, 4, 2), "F", "B", "OP", 1000.0, 0.30, 500.0, 14000.0, 0.0, 0, None),
]
KEYS = ("field",)


@pytest.fixture(scope="module")
def daily(spark):
    return derive.derive_daily(spark.createDataFrame(READINGS, FIELD_READINGS))


@pytest.fixture(scope="module")
def summary(daily):
    return monthly.monthly_summary(daily, keys=KEYS)


def by_month(df, col):
    return {r["month"]: r[col] for r in df.collect()}


def test_daily_derivation(daily):
    got = [(r.gross_production_bopd, r.net_oil_bopd, r.gas_production_mscf_d, r.lifting_cost_usd_bbl)
           for r in daily.orderBy("date").collect()]
    assert got == [(1000.0, 800.0, 400.0, 20.0), (500.0, 400.0, 200.0, 40.0), (0.0, 0.0, 0.0, 0.0),
                   (750.0, 600.0, 300.0, 25.0), (1000.0, 700.0, 350.0, 20.0)]
    labels = [r.capex_description for r in daily.orderBy("date").collect()]
    assert labels == [None, derive.CAPEX_LABEL, None, None, None]


def test_monthly_summary(summary):
    assert by_month(summary, "days_in_month") == {"2024-01": 2, "2024-02": 1, "2024-04": 2}
    assert by_month(summary, "avg_net_oil_bopd") == {"2024-01": 600.0, "2024-02": 0.0, "2024-04": 650.0}
    assert by_month(summary, "total_net_oil_bbls") == {"2024-01": 1200.0, "2024-02": 0.0, "2024-04": 1300.0}
    assert by_month(summary, "avg_lifting_cost") == {"2024-01": 30.0, "2024-02": 0.0, "2024-04": 22.5}
    assert by_month(summary, "revenue_usd_85bbl") == {"2024-01": 102000.0, "2024-02": 0.0, "2024-04": 110500.0}
    # April defers exactly 162.5 barrels, which rounds half to even.
    assert by_month(summary, "production_deferred_bbls") == {"2024-01": 300.0, "2024-02": 0.0, "2024-04": 162.0}


def test_downtime_causes(daily):
    got = [(r.downtime_cause, r.occurrences, r.total_hours) for r in downtime.downtime_causes(daily).collect()]
    assert got == [("power", 1, 24), ("leak", 1, 12)]


def test_day_weighted_stats(daily):
    s = portfolio.production_stats(daily, keys=KEYS).first()
    assert (s.avg_gross_bopd, s.avg_net_oil_bopd, s.downtime_events, s.capex_events) == (650.0, 500.0, 3, 1)
