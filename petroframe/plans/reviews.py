"""Jobs that review wells and fields: outages, gaps, restatements, allocation, declines and what wells earn."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from petroframe.operators import allocation, curves, economics, gaps, outages, restatements
from petroframe.operators.tasks import deal
from petroframe.plans.wells import current_rows
from petroframe.sources import storage, tables


def _current_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports, each well's in one task and few wells in each."""
    return deal(current_rows(spark, data_dir), tables.daily_reports(spark, data_dir).count(), "well")


def restatement_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field's monthly net oil as it was known at the end of every month of arrival."""
    return restatements.restatement_history(tables.daily_reports(spark, data_dir))


def outage_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of each well with their length, hours, causes and deferred oil."""
    return outages.outage_episodes(current_rows(spark, data_dir))


def allocate_field_production_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each field's measured daily oil shared out to its wells by their reported rates.

    Writes two tables to the new folder ``out``, or to one of its own: ``field_days`` with the
    totals, and ``unallocated`` with the field-days whose oil no well can take.
    """
    out = out or os.path.join(storage.run_dir(spark, "allocation"), "tables")
    current = current_rows(spark, data_dir)
    allocation.field_day_totals(current, tables.field_volumes(spark, data_dir)).write.parquet(f"{out}/field_days")
    totals = spark.read.parquet(f"{out}/field_days")
    allocation.unallocated_field_days(totals).write.parquet(f"{out}/unallocated")
    return allocation.allocate_field_production(current, totals)


def workover_payback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day of capital spend with the rate before and after it and the days until it is earned back."""
    return economics.workover_payback(current_rows(spark, data_dir))


def economic_life_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years and barrels until each well no longer covers its operating cost at 85 USD."""
    return economics.economic_life(current_rows(spark, data_dir))


def well_payout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and when each well has paid back all its cost at 75, 85 and 95 USD."""
    return economics.well_payout(current_rows(spark, data_dir))


def fill_report_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well's complete daily series, with estimated rates marked."""
    return gaps.fill_report_gaps(_current_by_well(spark, data_dir))


def decline_regimes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each well's decline changed most clearly."""
    return curves.decline_regimes(_current_by_well(spark, data_dir))


def hyperbolic_decline_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hyperbolic decline curve fitted to each well's daily net oil rate."""
    return curves.hyperbolic_decline_fit(current_rows(spark, data_dir))
