"""Streaming jobs over daily reports as they arrive.

Reports land as Parquet files in a folder; each job reads them with
Structured Streaming and applies every micro-batch with ``foreachBatch``.
Progress (which files each micro-batch holds) lives in the query's
checkpoint, and applying a micro-batch again changes nothing,
so a restarted query neither loses nor double-counts a row. Late reports of
any age are merged like any other; nothing is dropped by a watermark.

* :func:`ingest_latest` keeps a well-day table at the newest version of each
  report, optionally with monthly sums per well, from which monthly measures and
  running field totals follow.
* :func:`downtime_events` appends each attributed downtime report once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from petroframe.operators.downtime import attributed_downtime
from petroframe.operators.quality import utc_day
from petroframe.sources.schemas import DAILY_REPORTS
from petroframe.sources.welldays import WellDays, exists

EVENT_COLUMNS = ("report_id", "field", "well", "date", "downtime_hours", "downtime_cause", "reported_at")


def report_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily reports landing in ``landing`` as a stream.

    A micro-batch holds ``files_per_batch`` files, or all that have landed since the last one.
    """
    reader = spark.readStream.schema(DAILY_REPORTS)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing)


def _run(stream: DataFrame, apply, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_latest(stream: DataFrame, table: WellDays, checkpoint: str, available_now: bool = True):
    """Add each micro-batch to ``table`` as a batch named by its id; repeating one changes nothing."""
    return _run(stream, lambda batch, batch_id: table.add(batch, f"batch-{batch_id:012d}"), checkpoint,
                available_now)


class DowntimeEventLog:
    """Attributed downtime reports, each appended once.

    Events are stored by UTC arrival day. Copies of a report share its
    ``reported_at``, so a new event only has to be checked against the stored
    events of its own arrival days. A replayed micro-batch is checked like any
    other and adds only what is missing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def events(self) -> DataFrame:
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], DAILY_REPORTS).select(*EVENT_COLUMNS)
        # Declared, not inferred: the folder has no files to look at while no report qualifies.
        return self.spark.read.schema(DAILY_REPORTS).parquet(self.root).select(*EVENT_COLUMNS)

    def _stored_on(self, days) -> DataFrame | None:
        paths = [f"{self.root}/arrival_day={d.isoformat()}" for d in days]
        paths = [p for p in paths if exists(self.spark, p)]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*paths).select("report_id")

    def append(self, batch: DataFrame) -> None:
        new = (
            attributed_downtime(batch)
            .select(*EVENT_COLUMNS)
            .dropDuplicates(["report_id"])
            .withColumn("arrival_day", utc_day("reported_at"))
            .persist()
        )
        days = [r[0] for r in new.select("arrival_day").distinct().collect()]
        stored = self._stored_on(days)
        if stored is not None:
            new_only = new.join(stored, "report_id", "left_anti")
        else:
            new_only = new
        # Rebalancing gives each day few files, not one from every task.
        new_only.hint("rebalance", "arrival_day").write.mode("append").partitionBy("arrival_day").parquet(self.root)
        new.unpersist()


def downtime_events(stream: DataFrame, log: DowntimeEventLog, checkpoint: str, available_now: bool = True):
    """Append each attributed downtime report of the stream to ``log`` once."""
    return _run(stream, lambda batch, _: log.append(batch), checkpoint, available_now)


def stream_folders(root: str) -> dict[str, str]:
    """Standard sub-folders of a streaming job's root: table and checkpoint."""
    return {"table": os.path.join(root, "table"), "checkpoint": os.path.join(root, "checkpoint")}
