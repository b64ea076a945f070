"""Reviews of wells and fields on small made-up reports, with results worked out by hand."""

import datetime as dt
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from petroframe.operators import allocation, curves, drivers, economics, gaps, outages, outliers, restatements
from petroframe.operators.current import current_reports
from petroframe.operators.portfolio import field_monthly_production
from petroframe.sources.schemas import FIELD_READINGS, FIELD_VOLUMES
from reports_data import made_up_reports, report, reports_df

D = dt.date


def days(start, *values, well="W1", **more):
    """One report a day from `start`; a value is a rate, None for a missing rate, or ... for no report."""
    rows = [(start + dt.timedelta(k), v) for k, v in enumerate(values) if v is not ...]
    return [report(zlib.crc32(f"{well} {day}".encode()), day, well, day + dt.timedelta(1), net=v, **more) for day, v in rows]


def test_restatements(spark):
    j1 = D(2024, 1, 1)
    rows = [report(1, j1, "W1", D(2024, 1, 2), net=100.0), report(2, j1, "W2", D(2024, 1, 9), net=None),
            report(3, j1, "W1", D(2024, 1, 20), net=90.0),  # corrected within the month
            report(4, j1, "W1", D(2024, 3, 1), net=95.5), report(4, j1, "W1", D(2024, 3, 1), net=95.5),
            report(5, D(2024, 1, 7), "W3", D(2024, 3, 31), hour=23, net=10.0), report(6, j1, "W1", D(2024, 5, 1), net=None),
            report(7, D(2024, 1, 7), "W3", D(2024, 6, 1), net=None), report(8, D(2024, 2, 1), "W1", D(2024, 2, 2), net=7.0)]
    found = restatements.restatement_history(reports_df(spark, rows)).orderBy("month", "as_of_month").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("2024-01", "2024-01", 2, 90.0, None), ("2024-01", "2024-03", 3, 105.5, 15.5), ("2024-01", "2024-05", 3, 10.0, -95.5),
        ("2024-01", "2024-06", 3, None, None), ("2024-02", "2024-02", 1, 7.0, None)]


def test_last_restatement_is_todays_figure(spark):
    reports = reports_df(spark, made_up_reports())
    history = restatements.restatement_history(reports).groupBy("field", "month").agg(
        F.max_by(F.struct("well_days", "total_net_oil_bbls"), "as_of_month").alias("last"))
    today = field_monthly_production(current_reports(reports)).select("field", "month", "well_days", "total_net_oil_bbls")
    assert sorted(map(tuple, history.select("field", "month", "last.*").collect())) == sorted(map(tuple, today.collect()))


def test_outages(spark):
    first = D(2024, 1, 1)
    rows = [*days(first, 50.0, hours=4, cause="Pump"), *days(first + dt.timedelta(1), 80.0, None),
            *days(first + dt.timedelta(3), 10.0, hours=12, cause=" PUMP "), *days(first + dt.timedelta(4), 0.0, hours=24, cause="leak"),
            *days(first + dt.timedelta(6), 5.0, hours=6, cause=""), *days(first, 9.0, well="W2", hours=0)]
    found = outages.outage_episodes(reports_df(spark, rows)).orderBy("start_date").collect()
    assert [tuple(r)[2:] for r in found] == [
        (first, first, 1, 4, ["pump"], None, None),  # nothing known before it
        (D(2024, 1, 4), D(2024, 1, 5), 2, 36, ["leak", "pump"], 80.0, 120.0),
        (D(2024, 1, 7), D(2024, 1, 7), 1, 6, [], 80.0, 20.0)]  # a day without a report ended the outage before


def test_allocation(spark):
    j1, j2, j3 = (D(2024, 1, k) for k in (1, 2, 3))
    rows = [*days(j1, 30.0, -5.0), *days(j1, 10.0, None, well="W2"), *days(j1, None, well="W3"), *days(j3, 8.0, well="W3")]
    volumes = [(d, "F1", oil, 1.0, 10.0, 9.0, False) for d, oil in ((j1, 100), (j1, 100), (j1, 20), (j2, 50), (D(2024, 1, 9), 70), (D(2024, 1, 8), 0))]
    current = reports_df(spark, rows)
    totals = allocation.field_day_totals(current, spark.createDataFrame(volumes, FIELD_VOLUMES))
    found = {(r.well, r.date): (r.field_oil_bbl, r.share, r.allocated_oil_bbl) for r in allocation.allocate_field_production(current, totals).collect()}
    assert found == {("W1", j1): (120, 0.75, 90.0), ("W2", j1): (120, 0.25, 30.0), ("W3", j1): (120, 0.0, 0.0),
                     ("W1", j2): (50, None, None), ("W2", j2): (50, None, None), ("W3", j3): (None, 1.0, None)}
    left = {(r.date, r.field_oil_bbl) for r in allocation.unallocated_field_days(totals).collect()}
    assert left == {(j2, 50), (D(2024, 1, 9), 70)}


def test_payback(spark):
    start = D(2024, 1, 1)
    rows = [*days(start, 0.1, 0.2, ..., 0.3), *days(start + dt.timedelta(10), 999.0, capex=850.0), *days(start + dt.timedelta(11), 0.2, capex=1.0),
            *days(start + dt.timedelta(40), 0.2), *days(start + dt.timedelta(41), 500.0), *days(start, 10.0, capex=5.0, well="W2")]
    found = {(r.well, r.date.day): tuple(r)[5:] for r in economics.workover_payback(reports_df(spark, rows)).collect()}
    assert found["W1", 11] == (0.2, 0.2, 0.0, None)  # equal means: no uplift at all
    before, after, uplift, payback = found["W1", 12]
    assert (before, after) == (pytest.approx(999.6 / 4), pytest.approx(500.2 / 2))
    assert uplift == after - before and payback == pytest.approx(1 / (uplift * 85))
    assert found["W2", 1] == (None,) * 4


def test_economic_life(spark):
    start, year = D(2024, 1, 1), 365.25
    falling = [100 * math.exp(-0.5 * k / year) for k in range(4)]
    rows = [*days(start, *falling, well="falls", opex=4250.0), *days(start, *falling, well="loses", opex=85000.0),
            *days(start, 70.0, 70.0, 70.0, well="steady", opex=85.0), *days(start, 10.0, 20.0, well="rises", opex=85.0),
            *days(start, *falling, well="free", opex=None), *days(start, *falling, well="paid", opex=-5.0), *days(start, 5.0, None, -1.0, well="one")]
    found = {r.well: (r.limit_rate_bopd, r.remaining_years, r.remaining_bbls) for r in economics.economic_life(reports_df(spark, rows)).collect()}
    assert found.pop("falls") == pytest.approx((50, math.log(falling[3] / 50) / 0.5, year * (falling[3] - 50) / 0.5))
    assert found == {"loses": (1000.0, 0.0, 0.0), "steady": (1.0, None, None), "rises": (1.0, None, None), "free": (None, None, None),
                     "paid": (pytest.approx(-5 / 85), None, None)}


def test_payout(spark):
    months = [D(2024, k, 1) for k in (1, 2, 4, 5)]
    cash = [(-1, 0.0, 8500.0), (1, 200.0, 0.0), (2, 10.0, 1750.0), (3, 50.0, None)]
    rows = [report(k, m, "W1", m, net=net, opex=cost, capex=None) for m, (k, net, cost) in zip(months, cash, strict=True)]
    rows += [report(9, months[0], "W2", months[0], net=None, opex=10.0)]
    found = {(r.well, r.price_usd_bbl): tuple(r)[3:] for r in economics.well_payout(reports_df(spark, rows)).collect()}
    # At 85 USD: -8500, 8500, 7600, 11850.
    assert found["W1", 85] == (11850.0, 8500.0, "2024-02", 10250 / 260)
    assert found["W2", 75] == (-10.0, 10.0, None, None)


def test_gaps(spark):
    found = gaps.fill_report_gaps(reports_df(spark, days(D(2024, 1, 1), None, 10.0, ..., ..., None, 30.0, ..., 30.0, None))).orderBy("date").collect()
    assert [r.net_oil_bopd for r in found] == [None, 10.0, 15.0, 20.0, 25.0, 30.0, 30.0, 30.0, None]
    assert [r.reported for r in found] == [True, True, False, False, True, True, False, True, True]
    assert [r.estimated for r in found][1:5] == [[], list(gaps.RATES), list(gaps.RATES), ["net_oil_bopd", "gas_production_mscf_d"]]
    assert found[0].gross_production_bopd == 125.0 and found[8].estimated == []


def test_decline_regimes(spark):
    start, year = D(2024, 1, 1), 365.25
    bent = [1000 * math.exp(-0.2 * k / year) if k < 45 else 700 * math.exp(-1.5 * (k - 45) / year) for k in range(100)]
    rows = [*days(start, *bent), *days(start, *bent[:59], well="short"), *days(start, *[5.0] * 80, well="steady")]
    found = {r.well: tuple(r)[2:] for r in curves.decline_regimes(reports_df(spark, rows)).collect()}
    assert found["W1"] == (100, start + dt.timedelta(45), pytest.approx(0.2), pytest.approx(1.5), pytest.approx(0, abs=1e-9))
    assert found["short"] == (59, None, None, None, None) and found["steady"] == (80, None, None, None, None)


@pytest.mark.parametrize(("decline", "exponent"), [(0.9, 0.6), (2.0, 1.0), (0.4, 0.0), (0.0, 0.0)])
def test_hyperbolic_decline(spark, decline, exponent):
    years = np.arange(0, 730, 9) / 365.25
    drop = np.log1p(exponent * decline * years) / exponent if exponent else decline * years
    rates = (800 * np.exp(-drop)).tolist()
    rows = [report(k, D(2024, 1, 1) + dt.timedelta(9 * k), "W1", D(2026, 1, 1), net=rate) for k, rate in enumerate(rates)]
    found = curves.hyperbolic_decline_fit(reports_df(spark, [*rows, *days(D(2024, 1, 1), 9.0, 0.0, 8.0, well="W2")]))
    whole, short = found.orderBy("well").collect()
    assert tuple(whole)[4:] == pytest.approx((800, decline, exponent, 0), abs=1e-3)
    assert tuple(short)[2:] == (2, D(2024, 1, 1), None, None, None, None)


def test_hyperbolic_fit_of_scattered_rates_is_as_good_as_any():
    """A fine grid over all curves finds none with a clearly smaller error."""
    for seed in range(12):
        pick = np.random.default_rng(seed)
        years = np.sort(pick.choice(700, pick.integers(3, 60), replace=False)) / 365.25
        years -= years[0]
        logs = 5 - pick.uniform(0, 2) * years ** pick.uniform(0.3, 1.5) + pick.normal(0, pick.choice([0.02, 0.5]), len(years))
        error = curves.fit_hyperbolic(years, logs)[3]
        for b in np.linspace(0, 1, 41):
            d = np.concatenate([[0], np.geomspace(1e-4, 1e5, 3000)])[:, None]
            other = (logs + (np.log1p(b * d * years) / b if b else d * years)).std(1).min()
            assert error <= max(other * 1.0001, other + 1e-6)


def test_outlying_readings(spark):
    def readings(field, values):
        return [(D(2024, 1, 1) + dt.timedelta(k), field, "B", "OP", v, None, 400.0, 5.0, 0.0, 0, None) for k, v in enumerate(values)]

    rows = readings("spike", [10.0] * 9 + [11.0] + [10.0] * 9) + readings("step", [10.0] * 8 + [20.0] * 8) + readings("even", [1.0, 3.0, 4.0, 90.0])
    found = outliers.outlying_readings(spark.createDataFrame([*rows, rows[9]], FIELD_READINGS)).collect()
    assert sorted(map(tuple, found)) == [("even", D(2024, 1, 4), "potential_gross_bopd", 90.0, 3.5, 1.5),
                                         ("spike", D(2024, 1, 10), "potential_gross_bopd", 11.0, 10.0, 0.0)]


def test_change_drivers(spark):
    rows = [(d, "F", "B", "OP", p, wc, 500.0, 1.0, 0.0, hours, None) for d, p, wc, hours in [
        (D(2024, 1, 1), 1000.0, 0.2, 0), (D(2024, 2, 1), 800.0, 0.5, 12), (D(2024, 4, 1), 800.0, 0.5, 24), (D(2024, 5, 1), 900.0, 0.5, 0),
        (D(2024, 5, 2), None, 0.5, 0)]]
    found = drivers.production_change_drivers(spark.createDataFrame([*rows, rows[0]], FIELD_READINGS)).orderBy("month").collect()
    assert [tuple(r)[2:4] for r in found] == [(1000.0, 800.0), (800.0, 200.0), (800.0, 0.0), (900.0, 450.0)]
    assert tuple(found[0])[4:] == (None,) * 4
    assert tuple(found[1])[4:] == pytest.approx((-600.0, -160.0, -320.0, -120.0))
    assert tuple(found[2])[4:] == (-200.0, None, None, None) and tuple(found[3])[4:] == (450.0, None, None, None)
