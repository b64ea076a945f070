"""Join down days of a well into outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petroframe.functions.text import canonical_causes, is_blank


def outage_episodes(current: DataFrame) -> DataFrame:
    """One row per longest run of down days on consecutive dates.

    Within a well, a run's dates minus their rank among its down days are all the same day,
    which names the run. Causes are reduced to the distinct texts of a run before they are
    cleaned. ``rate_before_bopd`` is the last valid rate of a day on which the well ran,
    however long before the outage.
    """
    in_order = Window.partitionBy("well").orderBy("date")
    down = F.col("downtime_hours") > 0
    running_rate = F.last(F.when(~down, F.col("net_oil_bopd")), ignorenulls=True)
    days = current.select("field", "well", "date", "downtime_hours", "downtime_cause",
                          running_rate.over(in_order).alias("rate")).where(down)
    runs = days.withColumn("run", F.date_sub("date", F.row_number().over(in_order)))
    outages = runs.groupBy("well", "run").agg(
        F.min("field").alias("field"), F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count("*").alias("down_days"), F.sum("downtime_hours").cast("long").alias("total_hours"),
        F.collect_set(F.when(~is_blank("downtime_cause"), F.col("downtime_cause"))).alias("causes"),
        F.min("rate").alias("rate_before_bopd"))  # the same on every day of a run
    return outages.select(
        "field", "well", "start_date", "end_date", "down_days", "total_hours", canonical_causes("causes").alias("causes"),
        "rate_before_bopd", (F.col("total_hours") / F.lit(24.0) * F.col("rate_before_bopd")).alias("deferred_bbls"))
