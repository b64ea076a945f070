"""Ordered windows over time: month-over-month change, rolling and running sums,
first-versus-last findings.

Every window is partitioned by the series key (a well or a field), so the
sort runs per key in parallel and never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from petroframe.functions.numeric import DEFAULT_SCALE, away, pct_change


def decline_analysis(monthly: DataFrame, keys: Sequence[str] = ("field", "well"), series: str = "well",
                     value: str = "avg_net_oil_bopd") -> DataFrame:
    """Month-over-month change of a well's mean net rate, in percent at 2 dp.

    The previous value is that of the previous row, even across a missing
    month; the change is NULL on the first row and after a zero.
    """
    w = Window.partitionBy(series).orderBy("month")
    prev = F.lag(value).over(w)
    return (
        monthly.select(*keys, "month", value)
        .withColumn("prev_month_bopd", prev)
        .withColumn("mom_change_pct", away(pct_change(F.col(value), F.col("prev_month_bopd")), 2))
    )


def rolling_mean(df: DataFrame, value: str, n: int, partition: Sequence[str], order: Sequence[Column],
                 out: str) -> DataFrame:
    """Mean of ``value`` over this row and the ``n - 1`` rows before it.

    Rows, not calendar days, make the frame. The mean is NULL unless the
    frame holds ``n`` rows that are all non-NULL.
    """
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.when(F.count(value).over(w) == n, F.avg(F.col(value).cast("double")).over(w)))


def running_total(df: DataFrame, value: str, partition: Sequence[str], order: str, out: str,
                  scale: int = DEFAULT_SCALE) -> DataFrame:
    """Exact running sum of ``value`` up to and including each row.

    NULL rows add nothing; the sum is NULL only while every row so far is NULL.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(F.col(value).cast(DecimalType(18, scale))).over(w).cast("double"))


def first_last_change(df: DataFrame, keys: Sequence[str], time: str, measures: Sequence[str]) -> list[Column]:
    """Aggregate columns m_first, m_last, m_change_pct for each measure.

    First and last are the values at the earliest and latest ``time``; a NULL
    there is kept, not skipped.
    """
    cols: list[Column] = []
    for m in measures:
        first = F.min_by(F.struct(F.col(m).alias("v")), F.col(time))["v"]
        last = F.max_by(F.struct(F.col(m).alias("v")), F.col(time))["v"]
        cols += [first.alias(f"{m}_first"), last.alias(f"{m}_last")]
    return cols


def period_findings(volume_monthly: DataFrame, keys: Sequence[str] = ("field",)) -> DataFrame:
    """First-versus-last-month findings per key, with percent changes and downtime share."""
    per_month = volume_monthly.select(
        *keys,
        "month",
        F.try_divide(F.col("total_oil_bbl").cast("double"), F.col("production_days").cast("double")).alias(
            "oil_per_day"
        ),
        F.col("avg_water_cut").alias("water_cut"),
        F.col("avg_opex_per_bbl").alias("opex_per_bbl"),
        "revenue_80",
        "downtime_days",
        "production_days",
    )
    measures = ("oil_per_day", "water_cut", "opex_per_bbl", "revenue_80")
    agg = per_month.groupBy(*keys).agg(
        *first_last_change(per_month, keys, "month", measures),
        F.sum("downtime_days").alias("_down"),
        F.sum("production_days").alias("_days"),
    )
    out = agg.select(
        *keys,
        *[
            c
            for m in measures
            for c in (
                F.col(f"{m}_first"),
                F.col(f"{m}_last"),
                pct_change(F.col(f"{m}_last").cast("double"), F.col(f"{m}_first").cast("double")).alias(
                    f"{m}_change_pct"
                ),
            )
        ],
        F.try_divide(F.col("_down") * F.lit(100.0), F.col("_days").cast("double")).alias("downtime_day_pct"),
    )
    return out
