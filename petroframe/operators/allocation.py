"""Share a field's measured oil out to its wells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroframe.functions.numeric import xsum

DAY = ["field", "date"]


def field_day_totals(current: DataFrame, volumes: DataFrame) -> DataFrame:
    """Measured oil and summed well rates of every field and day that either table has.

    Columns: field, date, field_oil_bbl and total_weight, each NULL where there is nothing
    to sum. A well weighs its net oil rate, and nothing if that is negative. Exactly repeated
    volume rows count once.
    """
    oil = volumes.dropDuplicates().groupBy(*DAY).agg(F.sum("oil_bbl").alias("field_oil_bbl"))
    weights = current.groupBy(*DAY).agg(xsum(F.greatest(F.lit(0.0), "net_oil_bopd")).alias("total_weight"))
    return oil.join(weights, DAY, "full")


def unallocated_field_days(totals: DataFrame) -> DataFrame:
    """Field-days with measured oil and no well to give it to."""
    none = F.coalesce("total_weight", F.lit(0.0)) == 0
    return totals.where((F.col("field_oil_bbl") > 0) & none).select(*DAY, "field_oil_bbl")


def allocate_field_production(current: DataFrame, totals: DataFrame) -> DataFrame:
    """Each current report with its share of the field's measured oil, by net oil rate."""
    weight = F.greatest(F.lit(0.0), F.coalesce("net_oil_bopd", F.lit(0.0)))
    rows = current.select("field", "well", "date", "net_oil_bopd").join(totals, DAY, "left")
    shared = rows.withColumn("share", F.when(F.col("total_weight") > 0, weight / F.col("total_weight")))
    return shared.select("field", "well", "date", "net_oil_bopd", "field_oil_bbl", "share",
                         (F.col("share") * F.col("field_oil_bbl")).alias("allocated_oil_bbl"))
