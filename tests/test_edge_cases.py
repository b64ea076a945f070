"""Edge cases of the operators, on rows built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from petroframe.operators import baselines, derive, downtime, trends
from petroframe.operators.monthly import monthly_summary
from petroframe.sources.schemas import OIL_FIELDS
from reports_data import reports_df

D = dt.date


def rolling(spark, rows):
    df = spark.createDataFrame(rows, "field string, date date, oil_bbl long")
    out = trends.rolling_mean(df, "oil_bbl", 7, ["field"], [F.col("date")], "oil_rolling")
    return {(r.field, r.date): r.oil_rolling for r in out.collect()}


def test_rolling_mean_counts_rows_not_days(spark):
    # Values 1 to 8 on dates with irregular gaps.
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 5), D(2024, 2, 1), D(2024, 2, 2), D(2024, 3, 9),
            D(2024, 3, 10), D(2024, 6, 1)]
    got = rolling(spark, [("F", d, i + 1) for i, d in enumerate(days)])
    assert [got[("F", d)] for d in days] == [None] * 6 + [4.0, 5.0]


def test_rolling_mean_with_null_in_frame(spark):
    rows = [("F", D(2024, 1, i + 1), None if i == 3 else i + 1) for i in range(11)]
    got = rolling(spark, rows)
    assert got[("F", D(2024, 1, 7))] is None and got[("F", D(2024, 1, 8))] is None
    assert got[("F", D(2024, 1, 10))] is None
    # Once the NULL of day 4 has left the frame, days 5 to 11 average to 8.
    assert got[("F", D(2024, 1, 11))] == 8.0


def test_windows_never_mix_fields(spark):
    rows = [("A", D(2024, 1, 2 * i + 1), 10) for i in range(7)] + [("B", D(2024, 1, 2 * i + 2), 20) for i in range(7)]
    got = rolling(spark, rows)
    assert got[("A", D(2024, 1, 13))] == 10.0 and got[("B", D(2024, 1, 14))] == 20.0
    monthly = spark.createDataFrame(
        [("F", "A", "2024-01", 10.0), ("F", "B", "2024-02", 20.0), ("F", "A", "2024-03", 5.0)],
        "field string, well string, month string, avg_net_oil_bopd double")
    dec = {(r.well, r.month): r.prev_month_bopd for r in trends.decline_analysis(monthly).collect()}
    assert dec == {("A", "2024-01"): None, ("A", "2024-03"): 10.0, ("B", "2024-02"): None}


def test_clamp_water_cut(spark):
    df = spark.createDataFrame([(0.01, -5.0), (0.97, 10.0), (None, None)], "water_cut double, potential_gross_bopd double")
    got = [(r.water_cut, r.potential_gross_bopd) for r in derive.clamp_measures(df).collect()]
    assert got == [(0.05, 0.0), (0.90, 10.0), (None, None)]


def field_row(name, start, end):
    return (name, name, "B", "OP", start, end, 1000.0, 0.1, 0.2, 0.05, 400.0, 0.05)


def test_calendar_bounds(spark):
    fields = spark.createDataFrame(
        [field_row("A", D(2024, 1, 1), D(2025, 12, 31)), field_row("B", D(2025, 1, 1), D(2024, 1, 1)),
         field_row("C", D(2024, 5, 5), D(2024, 5, 5))], OIL_FIELDS)
    counts = {r.field: r["count"] for r in baselines.field_calendar(fields).groupBy("field").count().collect()}
    assert counts == {"A": 731, "C": 1}


def test_equal_hours_order_by_cause(spark):
    # Two causes with the same total hours, made up for the test.
    df = reports_df(spark).where("report_id in (2, 9)").withColumn("downtime_hours", F.lit(5))
    df = df.withColumn("downtime_cause", F.when(F.col("report_id") == 2, "b-cause").otherwise("a-cause"))
    df = df.withColumn("field", F.lit("F1"))
    got = [r.downtime_cause for r in downtime.downtime_causes(df).collect()]
    assert got == ["a-cause", "b-cause"]
