"""Jobs over the field parameter table: calendars and expected profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petroframe.operators import baselines, fits
from petroframe.operators.current import current_reports
from petroframe.sources import tables


def field_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field and day of its production life."""
    return baselines.field_calendar(tables.oil_fields(spark, data_dir))


def elapsed_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and years since each field's start, for every day of its life."""
    cal = baselines.field_calendar(tables.oil_fields(spark, data_dir), keep=("start_date",))
    return baselines.elapsed_time(cal).select("field", "date", "days_elapsed", "years_elapsed")


def decline_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected gross rate per field and day from its exponential decline."""
    return expected_profile_job(spark, data_dir).select("field", "date", "expected_gross_bopd")


def water_cut_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected water cut per field and day: linear rise capped at 0.85."""
    return expected_profile_job(spark, data_dir).select("field", "date", "expected_water_cut")


def gor_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected gas-oil ratio per field and day with simple yearly growth."""
    return expected_profile_job(spark, data_dir).select("field", "date", "expected_gor_scf_bbl")


def expected_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected gross rate, water cut, net oil and GOR per field over its whole life."""
    return baselines.expected_profile(tables.oil_fields(spark, data_dir))


def production_vs_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported gross production per field-day against its expected decline rate."""
    current = current_reports(tables.daily_reports(spark, data_dir))
    return baselines.production_vs_baseline(current, tables.oil_fields(spark, data_dir))


def field_decline_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field's fitted decline on its summed daily gross rate, beside its stated decline."""
    current = current_reports(tables.daily_reports(spark, data_dir))
    return fits.field_decline_fit(current, tables.oil_fields(spark, data_dir))


def well_water_cut_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well's fitted water-cut rise per year, beside its field's stated rise."""
    current = current_reports(tables.daily_reports(spark, data_dir))
    return fits.water_cut_trend(current, tables.oil_fields(spark, data_dir))
