"""Rounding rules, text clean-up and KPI display formats."""

import math

from petroframe.functions.numeric import away, even, pct_change, xavg, xsum
from petroframe.functions.text import blank_to_null, canonical_cause, has_text, is_blank


def one(spark, col, value, dtype="double"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col.alias("y")).first()["y"]


def test_half_away_and_half_even(spark):
    assert one(spark, away("x", 2), 0.125) == 0.13
    assert one(spark, even("x", 2), 0.125) == 0.12
    assert one(spark, away("x", 0), 2.5) == 3.0
    assert one(spark, away("x", 0), -2.5) == -3.0
    assert one(spark, even("x", 0), 2.5) == 2.0
    assert one(spark, even("x", 0), 3.5) == 4.0


def test_binary_value_decides_not_decimal_text(spark):
    # 1.005 and 0.285 are stored just below their decimal text.
    for rule in (away, even):
        assert one(spark, rule("x", 2), 1.005) == 1.0
        assert one(spark, rule("x", 2), 0.285) == 0.28


def test_negative_zero_becomes_zero(spark):
    for rule in (away, even):
        y = one(spark, rule("x", 2), -0.001)
        assert y == 0.0 and math.copysign(1.0, y) == 1.0


def test_null_stays_null(spark):
    assert one(spark, away("x", 1), None) is None
    assert one(spark, even("x", 1), None) is None


def test_exact_sum_is_order_independent(spark):
    rows = [(0.1,), (0.2,), (0.3,), (None,)] * 50
    df = spark.createDataFrame(rows, "x double")
    a = df.repartition(7).agg(xsum("x").alias("s"), xavg("x").alias("m")).first()
    b = df.coalesce(1).agg(xsum("x").alias("s"), xavg("x").alias("m")).first()
    assert a == b
    assert a["s"] == 30.0 and a["m"] == 0.2


def test_all_null_sum_and_mean_are_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = df.agg(xsum("x").alias("s"), xavg("x").alias("m")).first()
    assert r["s"] is None and r["m"] is None


def test_pct_change_guards_zero_and_null(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (None, 1.0), (1.0, None)], "a double, b double")
    got = [r[0] for r in df.select(pct_change("a", "b")).collect()]
    assert got[0] == 10.000000000000009 or abs(got[0] - 10.0) < 1e-9
    assert got[1:] == [None, None, None]


def test_text_predicates(spark):
    # Cause texts made up for the test, with no-break spaces and both accent forms.
    values = ["", " ", " ", "Pump", None, "  Séparateur ", "  Séparateur ", "PUMP "]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    rows = df.select(
        blank_to_null("c").alias("b"), has_text("c").alias("h"), is_blank("c").alias("k"),
        canonical_cause("c").alias("n"),
    ).collect()
    assert [r["b"] for r in rows] == [None, " ", " ", "Pump", None, "  Séparateur ", "  Séparateur ", "PUMP "]
    assert [r["h"] for r in rows] == [False, True, True, True, False, True, True, True]
    assert [r["k"] for r in rows] == [True, True, True, False, True, False, False, False]
    assert [r["n"] for r in rows] == ["", "", "", "pump", None, "séparateur", "séparateur", "pump"]
