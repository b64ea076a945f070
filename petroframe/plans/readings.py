"""Jobs over raw daily field readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petroframe.operators import derive, drivers, monthly, outliers
from petroframe.sources import tables


def clamp_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings held within physical ranges."""
    return derive.clamp_measures(tables.field_readings(spark, data_dir))


def derate_for_downtime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's potential rate reduced by the share of the day lost to downtime."""
    r = tables.field_readings(spark, data_dir).select("date", "field", "potential_gross_bopd", "downtime_hours")
    return derive.derate_for_downtime(r)



def readings_monthly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary per field from raw readings: derive daily production,
    then roll it up with price scenarios, deferral and storage rounding.

    Exactly repeated readings count once, so a field-day is summed once.
    """
    readings = tables.field_readings(spark, data_dir).dropDuplicates()
    return monthly.monthly_summary(derive.derive_daily(readings), keys=("field",))


def outlying_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far off the field's own readings of the two weeks around them."""
    return outliers.outlying_readings(tables.field_readings(spark, data_dir))


def production_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field's monthly change in net oil, split into potential, downtime and water cut."""
    return drivers.production_change_drivers(tables.field_readings(spark, data_dir))
