"""Steps over many reports use more tasks, not larger ones, and shuffle whole rows once."""

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from petroframe.operators import tasks
from petroframe.operators.month_sums import month_sums, reports_of_months
from petroframe.operators.monthly import month_text
from petroframe.operators.quality import report_quality_audit
from petroframe.plans import reviews
from petroframe.sources.welldays import WellDays
from petroframe.streaming.reports import DowntimeEventLog
from tests.reports_data import D, report, reports_df


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tasks_grow_with_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    assert tasks.deal(spark.range(5), 1001, "id").rdd.getNumPartitions() == 101


@pytest.mark.parametrize("job", [reviews.fill_report_gaps_job, reviews.decline_regimes_job])
def test_wells_are_dealt_by_number_of_reports(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    n = -(-spark.read.parquet(f"{small_dir}/daily_production.parquet").count() // 10)
    found = plan(job(spark, small_dir))
    assert f", {n}), REPARTITION_BY_NUM" in found
    assert found.count("Exchange ") == 2


def test_monthly_sums_shuffle_reports_once(spark):
    reports = reports_df(spark).withColumn("month", month_text())
    assert plan(month_sums(reports, reports.withColumn("batch", F.lit("b")), 11)).count("Exchange ") == 1


def test_new_table_needs_no_join(spark, scratch):
    stored = WellDays(spark, os.path.join(scratch, f"new-{uuid.uuid4().hex}")).received()
    assert "Join" not in plan(reports_df(spark).join(stored.select("report_id"), "report_id", "left_anti"))


def test_arriving_reports_are_stored_without_a_shuffle(spark, scratch, monkeypatch):
    """However large both tables are, only ids are compared to find copies."""
    table = WellDays(spark, os.path.join(scratch, f"table-{uuid.uuid4().hex}"), monthly=True)
    early, late = (reports_df(spark, [report(n, D(2024, 1 + n % 6, 1), f"W{n}", D(2024, 7, 1)) for n in ids]).coalesce(1)
                   for ids in (range(2000), range(1999, 4000)))
    plans, append = {}, WellDays._append

    def noted(self, new, name):
        plans[name] = plan(new)
        append(self, new, name)

    monkeypatch.setattr(WellDays, "_append", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        table.add(early, "1")
        table.add(late, "2")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plans["reports"])
    assert len(spark.read.parquet(f"{table.root}/reports").inputFiles()) == 2
    assert table.received().count() == 4000


def test_reports_of_touched_months_are_found_without_a_shuffle(spark):
    """However many well-months a batch touches, reports are not shuffled to find theirs."""
    reports = reports_df(spark, [report(n, D(2024, 1 + n % 2, 1), f"W{n}", D(2024, 7, 1)) for n in range(2000)])
    reports = reports.withColumn("month", month_text())
    touched = reports.where("month = '2024-01'")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        found = reports_of_months(reports, touched)
        assert "SortMergeJoin" not in plan(found)
        ids = {r.report_id for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ids >= set(range(0, 2000, 2))
    assert len(ids) < 1010


def test_audit_deals_well_days_by_number_of_reports(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1)
    reports = reports_df(spark, [report(n, D(2024, 1, 1), f"W{n}", D(2024, 1, 2)) for n in range(300)])
    found = plan(report_quality_audit(reports))
    assert ", 300), REPARTITION_BY_NUM" in found
    assert found.count("Exchange ") == 2


def test_events_of_a_day_share_a_file(spark, scratch):
    """However many tasks hold a day's events, they do not write a file each."""
    root = os.path.join(scratch, f"events-{uuid.uuid4().hex}")
    rows = [report(n, D(2024, 1, 1), f"W{n}", D(2024, 1, 2), hours=3, cause="Power") for n in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        DowntimeEventLog(spark, root).append(reports_df(spark, rows))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(root).inputFiles()) == 1
