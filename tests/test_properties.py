"""Properties: rounding rules against DuckDB and numpy over a grid, keyed runs
against separate runs, totals that must agree across grains."""

import duckdb
import numpy as np
from pyspark.sql import functions as F

from petroframe.functions.numeric import away, even, xsum
from petroframe.operators import derive, monthly
from petroframe.operators.current import current_reports
from petroframe.sources import tables


def test_rounding_rules_on_a_grid(spark):
    # Every multiple of 0.001 from -100 to 100.
    grid = spark.range(-100_000, 100_001).select((F.col("id") / F.lit(1000.0)).alias("x"))
    got = grid.select("x", away("x", 2).alias("a"), even("x", 2).alias("e")).toPandas().sort_values("x")
    xs = got["x"].to_numpy()
    want_even = np.rint(xs * 100.0) / 100.0 + 0.0
    assert np.array_equal(got["e"].to_numpy(), want_even)
    con = duckdb.connect()
    con.register("g", got[["x"]])
    want_away = con.execute("SELECT ROUND(x, 2) + 0.0 FROM g ORDER BY x").fetchnumpy()
    assert np.array_equal(got["a"].to_numpy(), list(want_away.values())[0])


def test_keyed_run_equals_runs_per_well(spark, small_dir):
    cur = current_reports(tables.daily_reports(spark, small_dir))
    wells = [r.well for r in cur.select("well").distinct().orderBy("well").limit(3).collect()]
    together = monthly.monthly_summary(cur.where(F.col("well").isin(wells)))
    for w in wells:
        alone = monthly.monthly_summary(cur.where(F.col("well") == w))
        assert sorted(map(tuple, alone.collect())) == sorted(
            map(tuple, together.where(F.col("well") == w).collect()))


def test_monthly_totals_equal_daily_totals(spark, small_dir):
    cur = current_reports(tables.daily_reports(spark, small_dir))
    rollup = monthly.monthly_rollup(cur)
    daily = cur.agg(xsum("net_oil_bopd").alias("oil"), xsum("opex_usd").alias("opex"),
                    F.sum("downtime_hours").alias("hours"), F.count(F.lit(1)).alias("days")).first()
    months = rollup.agg(xsum("total_net_oil_bbls").alias("oil"), xsum("total_opex_usd").alias("opex"),
                        F.sum("total_downtime_hours").alias("hours"), F.sum("days_in_month").alias("days")).first()
    assert tuple(daily) == tuple(months)


def test_partitioning_does_not_change_results(spark, small_dir):
    daily = tables.daily_reports(spark, small_dir)
    a = monthly.monthly_summary(current_reports(daily.repartition(11)))
    b = monthly.monthly_summary(current_reports(daily.coalesce(1)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_derate_by_flag_factor(spark):
    df = spark.createDataFrame([(1000.0, True), (1000.0, False), (None, True), (800.0, None)],
                               "oil double, downtime boolean")
    out = derive.derate_for_downtime(df, potential="oil", out="derated", factor=0.6)
    assert [r.derated for r in out.collect()] == [600.0, 1000.0, None, 800.0]
