"""Downtime listings and breakdowns by cause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroframe.functions.numeric import away
from petroframe.functions.text import canonical_cause, has_text, is_blank


def attributed_downtime(daily: DataFrame) -> DataFrame:
    """Days with downtime that carry a stated cause (not NULL, not empty)."""
    return daily.where((F.col("downtime_hours") > 0) & has_text("downtime_cause"))


def downtime_causes(current: DataFrame, keys: Sequence[str] = ("field",)) -> DataFrame:
    """Occurrences, hours and mean hours per event for each exact cause text.

    Each down well-day is one event. Within a key, the largest total comes
    first and equal totals are ordered by cause.
    """
    out = attributed_downtime(current).groupBy(*keys, "downtime_cause").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum("downtime_hours").cast("long").alias("total_hours"),
    )
    out = out.withColumn(
        "avg_hours_per_event", away(F.col("total_hours").cast("double") / F.col("occurrences").cast("double"), 1)
    )
    return out.orderBy(*keys, F.col("total_hours").desc(), F.col("downtime_cause").asc())


def downtime_cause_summary(current: DataFrame) -> DataFrame:
    """Portfolio-wide downtime per cause, robust to case, edge spaces and accents.

    Rows are first reduced to one per (raw cause, field, well), which bounds
    the Unicode normalisation to distinct values; the distinct well and field
    counts then combine across the raw variants of a cause.
    """
    # A cause is empty after clean-up exactly when its raw text is blank, so
    # blanks are dropped on the raw text, JVM-side, before any row is reduced.
    down = current.where((F.col("downtime_hours") > 0) & ~is_blank("downtime_cause"))
    per_variant = down.groupBy("downtime_cause", "field", "well").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("downtime_hours").cast("long").alias("hours"),
    )
    named = per_variant.withColumn("cause", canonical_cause("downtime_cause"))
    out = named.groupBy("cause").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count_distinct("well").alias("wells"),
        F.count_distinct("field").alias("n_fields"),
        F.sum("hours").cast("long").alias("total_hours"),
    )
    return out.withColumn(
        "avg_hours_per_event", F.col("total_hours").cast("double") / F.col("occurrences").cast("double")
    )
