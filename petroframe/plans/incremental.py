"""Batch-by-batch maintenance of the well-day table and the monthly summary.

Daily reports arrive in batches, one per UTC calendar day of ``reported_at``. Many days
can share one Spark job and still count as batches of their own: the monthly table gets
a version for each day that touches a well-month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from petroframe.operators.month_sums import summary_from_sums
from petroframe.operators.quality import utc_day
from petroframe.sources import storage, tables
from petroframe.sources.welldays import WellDays


def arrival_day(ts: str = "reported_at") -> Column:
    """UTC calendar day of arrival, which names a report's batch."""
    return utc_day(ts).cast("string")


def merge_daily_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily reports into a new well-day table, a batch per arrival day."""
    table = WellDays(spark, storage.run_dir(spark, "well_days"))
    table.add(tables.daily_reports(spark, data_dir), arrival_day())
    return table.rows()


def refresh_monthly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored monthly summary current as batches of reports arrive."""
    table = WellDays(spark, storage.run_dir(spark, "monthly_refresh"), monthly=True)
    table.add(tables.daily_reports(spark, data_dir), arrival_day())
    return summary_from_sums(table.months())
