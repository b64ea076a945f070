"""Daily reports as they arrive, and the monthly sums that follow them.

Two plain Parquet tables under one folder::

    reports/              every report received, in files as they arrived
    months/month=.../     a version of a well-month's sums for each batch that touched it

Reports arrive soon after their day, so the months that each file covers are enough to
skip old files, and reports need no shuffle to be stored. Files are only ever added.
Readers take the newest report of a well-day and the newest version of a well-month, so
corrections replace what they correct and copies change nothing. The stored reports are
also the record of what was merged: a run that stopped is simply repeated, and adds what
is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from petroframe.operators.current import current_reports
from petroframe.operators.month_sums import MEASURES, month_sums, newest_sums, reports_of_months, sums_schema
from petroframe.operators.monthly import month_text
from petroframe.sources.schemas import DAILY_REPORTS


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class WellDays:
    """Reports under ``root``. With ``monthly``, each batch also brings the monthly sums up to date.

    The sums cover ``measures``, which stay the same as long as the table is kept.
    """

    def __init__(self, spark: SparkSession, root: str, monthly: bool = False, measures: Sequence[str] = MEASURES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.monthly = monthly
        self.measures = tuple(measures)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        if not exists(self.spark, path):
            # The filter tells Spark that there are no rows, so joins with them cost nothing.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        return self.spark.read.schema(schema).parquet(path)

    def received(self) -> DataFrame:
        """Every stored report and its production month."""
        return self._read("reports", StructType(list(DAILY_REPORTS.fields)).add("month", StringType()))

    def rows(self) -> DataFrame:
        """The current report of each well-day."""
        return current_reports(self.received().drop("month"))

    def months(self, up_to: str | None = None) -> DataFrame:
        """The sums of each well-month, now or as they were after the batch ``up_to``."""
        sums = self._read("months", sums_schema(self.measures))
        # Sums stored without the mark may be the newest, too.
        wanted = F.coalesce("last_of_run", F.lit(True)) if up_to is None else F.col("batch") <= up_to
        return newest_sums(sums.where(wanted))

    def add(self, reports: DataFrame, batch: Column | str) -> None:
        """Store the reports that are not stored yet.

        ``batch`` names the batch of each row; batches count in the order of their names.
        Sums are written before the reports. A run that stops between the two finds its
        reports missing next time and writes the same sums again.
        """
        batch = F.lit(batch) if isinstance(batch, str) else batch
        reports = reports.select(*DAILY_REPORTS.fieldNames(), month_text().alias("month"), batch.alias("batch"))
        # Months are bounded by the calendar; naming them skips files that hold only others.
        months = {r["month"]: r["count"] for r in reports.groupBy("month").count().collect()}
        stored = self.received().where(F.col("month").isin(list(months)))
        # Found by their ids alone and kept, so that Spark knows how few copies there are
        # and need not shuffle whole reports to leave them out.
        copies = stored.select("report_id").join(reports.select("report_id"), "report_id", "left_semi").persist()
        copies.count()
        new = reports.join(copies, "report_id", "left_anti").select(*reports.columns)
        if self.monthly:
            known = reports_of_months(stored, new)
            self._append(month_sums(known, new, sum(months.values()), self.measures), "months")
        self._append(new.drop("batch"), "reports")
        copies.unpersist()

    def _append(self, rows: DataFrame, name: str) -> None:
        writer = rows.write
        if name == "months":
            # Rebalancing gives each month few files and splits large ones.
            writer = rows.hint("rebalance", "month").write.partitionBy("month")
        writer.mode("append").option("compression", "zstd").parquet(f"{self.root}/{name}")
