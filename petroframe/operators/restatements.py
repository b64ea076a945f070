"""How a field's monthly oil figure changed as late reports and corrections arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroframe.operators.current import newest_first
from petroframe.operators.monthly import month_text
from petroframe.operators.ranking import top_k


def arrival_month(ts: str = "reported_at") -> Column:
    """UTC calendar month of a time as 'yyyy-MM', whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def restatement_history(daily: DataFrame) -> DataFrame:
    """Each field's net oil per month as it was known at the end of every month with news.

    A report is current from the month in which it arrives until a newer one for the same
    well and day arrives. It adds its oil in the first of these months and takes it away in
    the second, so a running sum of gains and losses gives every past figure without
    building any past table again. Only the newest report of a well-day and arrival month
    is shuffled; all later steps work on sums per field and month.
    """
    reports = daily.select("field", "well", "date", "report_id", "reported_at", arrival_month().alias("as_of_month"),
                           F.col("net_oil_bopd").cast("decimal(18,2)").alias("oil"))
    versions = top_k(reports, ["well", "date", "as_of_month"], newest_first(), 1)
    until = F.lead("as_of_month").over(Window.partitionBy("well", "date").orderBy("as_of_month"))

    def turn(month: Column, sign: int) -> Column:
        known = F.col("oil").isNotNull().cast("long")
        return F.struct(month.alias("as_of_month"), F.lit(sign > 0).alias("arrived"), F.lit(sign).cast("long").alias("days"),
                        (known * sign).alias("known"), (F.col("oil") * sign).alias("oil"))

    turns = versions.withColumn("until", until).select(
        "field", month_text().alias("month"), F.inline(F.array(turn(F.col("as_of_month"), 1), turn(F.col("until"), -1))))
    monthly = turns.where("as_of_month is not null").groupBy("field", "month", "as_of_month").agg(
        F.max("arrived").alias("arrived"), *[F.sum(c).alias(c) for c in ("days", "known", "oil")])
    months = Window.partitionBy("field", "month").orderBy("as_of_month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = monthly.select("field", "month", "as_of_month", "arrived", F.sum("days").over(so_far).alias("well_days"),
                          F.when(F.sum("known").over(so_far) > 0, F.sum("oil").over(so_far)).alias("total"))
    return sums.where("arrived").select(
        "field", "month", "as_of_month", "well_days", F.col("total").cast("double").alias("total_net_oil_bbls"),
        (F.col("total") - F.lag("total").over(months)).cast("double").alias("change_bbls"))
