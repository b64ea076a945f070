"""Small daily report sets built by the tests, with the awkward cases in."""

import datetime as dt

from petroframe.sources.schemas import DAILY_REPORTS

D = dt.date


def ts(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day) + dt.timedelta(hours=hour)


def report(rid, day, well, arrive, hour=6, field="F1", net=100.0, opex=2000.0, capex=0.0, hours=0, cause=None,
           gross=125.0, wc=20.0):
    gas = net * 0.5 if net is not None else None
    return (rid, day, field, well, "B1", "OP1", gross, wc, net, gas, 500.0, opex, capex,
            (opex / net if opex and net and net > 0 else 0.0), hours, cause, None, ts(arrive, hour))


def made_up_reports():
    """Reports made up for the tests: resends, corrections, late arrivals,
    NULL measures, impossible values, a second field, equal timestamps."""
    j1, j2, j3, f1, m30 = D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), D(2024, 2, 1), D(2024, 3, 30)
    rows = [
        report(1, j1, "W1", j2),
        report(1, j1, "W1", j2),  # resent copy
        report(2, j2, "W1", j3, net=90.0, hours=4, cause="Pump failure"),
        report(3, j2, "W1", D(2024, 1, 20), net=95.0, hours=6, cause=" pump failure"),  # later correction
        report(4, j3, "W1", D(2024, 1, 4), net=None, opex=None),  # NULL measures
        report(5, f1, "W1", D(2024, 2, 2), net=-5.0, wc=104.0, hours=24, cause="Power"),  # impossible values
        report(6, j1, "W2", j2, field="F2", net=50.0, capex=1.0e6),
        report(7, j1, "W2", j2, field="F2", net=55.0),  # same reported_at, greater report_id wins
        report(8, m30, "W2", D(2024, 6, 15), field="F2", net=40.0, hours=2, cause=""),  # 77 days late
        report(9, f1, "W3", D(2024, 2, 2), net=None, opex=3000.0, hours=3, cause="Pump failure"),
        report(10, D(2024, 2, 2), "W3", D(2024, 2, 3), net=70.0, hours=0),
    ]
    return rows


def reports_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else made_up_reports(), DAILY_REPORTS)
