"""Streaming jobs: final tables equal a one-shot rebuild, across restarts."""

import os
import uuid

from petroframe.operators.current import current_reports
from petroframe.operators.downtime import attributed_downtime
from petroframe.operators.month_sums import field_totals
from petroframe.sources.welldays import WellDays
from petroframe.streaming import reports as streams
from reports_data import reports_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(df, folder, files):
    """Write the rows as ``files`` Parquet files cut by arrival time."""
    df.repartitionByRange(files, "reported_at").write.mode("append").parquet(folder)


def test_ingest_survives_restart(spark, scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    df = reports_df(spark)
    early = df.where("reported_at < timestamp'2024-01-10 00:00:00'")
    late = df.where("reported_at >= timestamp'2024-01-10 00:00:00'")
    table = WellDays(spark, os.path.join(root, "table"), monthly=True)
    land(early, landing, 2)
    streams.ingest_latest(streams.report_stream(spark, landing), table, checkpoint)
    # The query stopped after the early files; more reports land, and a new
    # query resumes from the same checkpoint.
    land(late, landing, 3)
    table = WellDays(spark, os.path.join(root, "table"), monthly=True)
    streams.ingest_latest(streams.report_stream(spark, landing), table, checkpoint)
    assert rows(table.rows()) == rows(current_reports(df))
    totals = {r.field: (r.wells, r.well_days) for r in field_totals(table.months()).collect()}
    assert totals == {"F1": (2, 6), "F2": (1, 2)}


def test_downtime_events_once_each(spark, scratch):
    root = os.path.join(scratch, f"events-{uuid.uuid4().hex}")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    df = reports_df(spark)
    land(df, landing, 4)
    log = streams.DowntimeEventLog(spark, os.path.join(root, "events"))
    streams.downtime_events(streams.report_stream(spark, landing), log, checkpoint)
    # A repeated copy of every row lands later; nothing new may appear.
    land(df, landing, 2)
    streams.downtime_events(streams.report_stream(spark, landing), log, checkpoint)
    expected = attributed_downtime(df).dropDuplicates(["report_id"]).select(*streams.EVENT_COLUMNS)
    assert rows(log.events()) == rows(expected)
    # Replaying a micro-batch adds nothing.
    log.append(df)
    assert rows(log.events()) == rows(expected)


def test_no_downtime_events(spark, scratch):
    root = os.path.join(scratch, f"events-{uuid.uuid4().hex}")
    land(reports_df(spark).where("downtime_hours = 0"), os.path.join(root, "landing"), 2)
    log = streams.DowntimeEventLog(spark, os.path.join(root, "events"))
    streams.downtime_events(streams.report_stream(spark, os.path.join(root, "landing")), log, os.path.join(root, "checkpoint"))
    assert log.events().count() == 0
