"""Approximate results against exact brute force, within their stated bounds."""

import math

from pyspark.sql import functions as F

from petroframe.operators.current import current_reports
from petroframe.operators.monthly import month_text
from petroframe.plans import wells
from petroframe.sources import tables


def test_quantiles_within_rank_bound(spark, small_dir):
    got = {r.field: r for r in wells.lifting_cost_quantiles_job(spark, small_dir).collect()}
    cur = current_reports(tables.daily_reports(spark, small_dir)).where(F.col("lifting_cost_usd_bbl").isNotNull())
    values = {}
    for r in cur.select("field", "lifting_cost_usd_bbl").collect():
        values.setdefault(r.field, []).append(r.lifting_cost_usd_bbl)
    assert set(got) == set(values)
    for field, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[field].n_values == n
        for q, col in ((0.5, "p50_lifting_cost"), (0.9, "p90_lifting_cost")):
            v = getattr(got[field], col)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_active_wells_close_to_exact(spark, small_dir):
    est = {(r.field, r.month): r.active_wells for r in wells.approx_active_wells_job(spark, small_dir).collect()}
    exact_df = tables.daily_reports(spark, small_dir).groupBy("field", month_text().alias("month")).agg(
        F.count_distinct("well").alias("n"))
    exact = {(r.field, r.month): r.n for r in exact_df.collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(0.10 * n, 2)
