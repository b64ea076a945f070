"""Complete daily series: missing days and rates from the days around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATES = ("gross_production_bopd", "net_oil_bopd", "gas_production_mscf_d")


def fill_report_gaps(current: DataFrame, measures: Sequence[str] = RATES) -> DataFrame:
    """One row per well and day from its first to its last report.

    Every report also yields the missing days up to the next one. A missing value lies on
    the straight line between the nearest known values before and after it, and stays NULL
    where one side has none. ``estimated`` names what was filled.
    """
    forwards, backwards = (Window.partitionBy("well").orderBy(order) for order in (F.asc("date"), F.desc("date")))
    last_missing = F.coalesce(F.date_sub(F.lead("date").over(forwards), 1), F.col("date"))
    reports = current.select("field", "well", F.col("date").alias("report_date"), *measures, last_missing.alias("last_missing"))
    days = reports.withColumn("date", F.explode(F.sequence("report_date", "last_missing")))
    own = F.col("date") == F.col("report_date")
    days = days.select("field", "well", "date", own.alias("reported"), *[F.when(own, F.col(m)).alias(m) for m in measures])

    def nearest(measure: str, order) -> Column:
        known = F.when(F.col(measure).isNotNull(), F.struct("date", F.col(measure).alias("value")))
        return F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))

    days = days.select("*", *[nearest(m, forwards).alias(f"_{m}_before") for m in measures])
    days = days.select("*", *[nearest(m, backwards).alias(f"_{m}_after") for m in measures])

    def line(measure: str) -> Column:
        before, after = F.col(f"_{measure}_before"), F.col(f"_{measure}_after")
        part = F.datediff("date", before["date"]) / F.datediff(after["date"], before["date"])
        return before["value"] + (after["value"] - before["value"]) * part

    filled = [F.when(F.col(m).isNull() & line(m).isNotNull(), F.lit(m)) for m in measures]
    return days.select("field", "well", "date", "reported", *[F.coalesce(m, line(m)).alias(m) for m in measures],
                       F.array_compact(F.array(*filled)).alias("estimated"))
