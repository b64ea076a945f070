"""Pick the current version of each daily report.

Wells report once a day, but a report can be resent (the whole row repeats
with the same ``report_id``) or corrected later (a new ``report_id`` with a
later ``reported_at``). The current row of a well-day is the one with the
latest ``reported_at``, then the greatest ``report_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first() -> list[Column]:
    """Order that puts the newest version of a well-day's report first."""
    return [F.col("reported_at").desc(), F.col("report_id").desc()]


def current_reports(daily: DataFrame) -> DataFrame:
    """One current row per (well, date), all columns unchanged.

    Catalyst plans the ``row_number() = 1`` filter as a group limit on both
    sides of the shuffle: each task first keeps only its newest row per
    well-day, so however many copies or versions of one report pile up (even
    a third of all rows), at most one row per task and well-day crosses the
    network. Later monthly and per-well steps aggregate map-side before they
    shuffle, so only the first shuffle carries full rows.
    """
    w = Window.partitionBy("well", "date").orderBy(*newest_first())
    return daily.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def distinct_reports(daily: DataFrame) -> DataFrame:
    """One row per ``report_id``; rows sharing a report_id are exact copies."""
    return daily.dropDuplicates(["report_id"])
