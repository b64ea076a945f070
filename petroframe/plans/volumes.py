"""Jobs over the compact daily field volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroframe.operators import baselines, fits, monthly, reports, trends
from petroframe.operators.ranking import top_k
from petroframe.sources import tables

# Rows of a field sharing a date are ordered by their measures, NULL first.
DAY_ORDER = ("date", "oil_bbl", "gas_mmscf", "water_cut_pct", "opex_per_bbl", "downtime")


def distinct_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily field volumes with exact repeated rows counted once."""
    return tables.field_volumes(spark, data_dir).dropDuplicates()


def volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly field totals of the daily volumes (not stored)."""
    return monthly.volume_monthly_summary(tables.field_volumes(spark, data_dir))


def rolling_oil(volumes: DataFrame, n: int = 7) -> DataFrame:
    """Seven-row rolling mean of oil per field, in date order (oil breaks ties)."""
    order = [F.col("date").asc(), F.col("oil_bbl").asc_nulls_first()]
    return trends.rolling_mean(volumes, "oil_bbl", n, ["field"], order, "oil_rolling")


def rolling_oil_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row rolling mean of each field's daily oil volume."""
    v = distinct_volumes(spark, data_dir)
    return rolling_oil(v).select("field", "date", "oil_bbl", "oil_rolling")


def decline_chart_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil, its rolling mean, and the oil of down days as chart markers."""
    v = distinct_volumes(spark, data_dir)
    marker = F.when(F.col("downtime"), F.col("oil_bbl")).alias("downtime_oil_bbl")
    return rolling_oil(v).select("field", "date", "oil_bbl", "oil_rolling", marker)


def downtime_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-days flagged as down, with their oil volume."""
    v = distinct_volumes(spark, data_dir)
    return v.where(F.col("downtime")).select("field", "date", "oil_bbl")


def period_findings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-versus-last-month findings per field, with percent changes and downtime share."""
    return trends.period_findings(volume_monthly(spark, data_dir))


def opex_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected opex per barrel from water cut, beside the reported cost."""
    return baselines.opex_baseline(tables.field_volumes(spark, data_dir))


def cost_water_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long monthly series of opex per barrel and water cut per field."""
    m = volume_monthly(spark, data_dir)
    return reports.long_series(m, ["avg_opex_per_bbl", "avg_water_cut"], ["field"], "month")


def opex_vs_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly opex per barrel per field beside the 20 USD per barrel benchmark."""
    return reports.cost_vs_benchmark(volume_monthly(spark, data_dir), "avg_opex_per_bbl", keys=["field"])


def first_days_per_field_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest distinct volume rows of each field."""
    order = [F.col(c).asc_nulls_first() for c in DAY_ORDER]
    ranked = top_k(distinct_volumes(spark, data_dir), ["field"], order, n, rank="day_rank")
    return ranked.select("field", F.col("day_rank").cast("int"), *DAY_ORDER)


def opex_water_cut_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opex per barrel fitted as a straight line in water cut per field."""
    return fits.opex_water_cut_fit(tables.field_volumes(spark, data_dir))
