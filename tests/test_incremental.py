"""Batch merges: equal to a one-shot rebuild, replay-safe and restart-safe."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from petroframe.operators import monthly
from petroframe.operators.current import current_reports
from petroframe.operators.month_sums import (
    FIELD_MEASURES,
    field_totals,
    newest_sums,
    rollup_from_sums,
    sums_schema,
    summary_from_sums,
)
from petroframe.plans.incremental import arrival_day
from petroframe.sources import welldays
from petroframe.sources.welldays import WellDays
from reports_data import reports_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def new_table(spark, scratch):
    return WellDays(spark, os.path.join(scratch, f"table-{uuid.uuid4().hex}"), monthly=True)


def arrival_days(df):
    return sorted(r[0] for r in df.select(arrival_day()).distinct().collect())


def state(table):
    sums = table.months()
    return rows(table.rows()), rows(rollup_from_sums(sums)), rows(summary_from_sums(sums))


def rebuilt(df):
    current = current_reports(df)
    return rows(current), rows(monthly.monthly_rollup(current)), rows(monthly.monthly_summary(current))


def test_current_reports_rules(spark):
    cur = current_reports(reports_df(spark))
    picked = {(r.well, str(r.date)): r.report_id for r in cur.collect()}
    assert picked == {("W1", "2024-01-01"): 1, ("W1", "2024-01-02"): 3, ("W1", "2024-01-03"): 4,
                      ("W1", "2024-02-01"): 5, ("W2", "2024-01-01"): 7, ("W2", "2024-03-30"): 8,
                      ("W3", "2024-02-01"): 9, ("W3", "2024-02-02"): 10}


def test_current_reports_is_idempotent_and_partition_free(spark):
    df = reports_df(spark)
    once = current_reports(df)
    assert rows(current_reports(once)) == rows(once)
    assert rows(current_reports(df.repartition(5))) == rows(current_reports(df.coalesce(1)))


def test_merge_by_day_equals_rebuild(spark, scratch):
    df = reports_df(spark)
    table = new_table(spark, scratch)
    for day in arrival_days(df):
        table.add(df.where(arrival_day() == day), day)
    assert state(table) == rebuilt(df)
    totals = {r.field: r for r in field_totals(table.months()).collect()}
    assert totals["F1"].wells == 2 and totals["F1"].well_days == 6
    assert totals["F2"].wells == 1 and totals["F2"].well_days == 2
    assert totals["F1"].total_net_oil_bbls == 95.0 + 100.0 - 5.0 + 70.0
    assert totals["F2"].total_capex_usd == 0.0


def test_field_totals_need_only_their_measures(spark, scratch):
    df = reports_df(spark)
    full, few = new_table(spark, scratch), WellDays(
        spark, os.path.join(scratch, f"table-{uuid.uuid4().hex}"), monthly=True, measures=FIELD_MEASURES)
    for day in arrival_days(df):
        for table in (full, few):
            table.add(df.where(arrival_day() == day), day)
    assert "s_gross_production_bopd" not in few.months().columns
    assert rows(field_totals(few.months())) == rows(field_totals(full.months()))


def test_many_days_in_one_run_are_batches_of_their_own(spark, scratch):
    df = reports_df(spark)
    table = new_table(spark, scratch)
    table.add(df, arrival_day())
    assert state(table) == rebuilt(df)
    for day in arrival_days(df):
        received = df.where(arrival_day() <= day)
        assert rows(summary_from_sums(table.months(up_to=day))) == rebuilt(received)[2]


def test_newest_sums_compare_one_version_per_run(spark, scratch, monkeypatch):
    """However many days a run adds, reading the newest sums sorts one version of a well-month from it."""
    compared = []
    monkeypatch.setattr(welldays, "newest_sums", lambda sums: compared.append(sums) or newest_sums(sums))
    df = reports_df(spark)
    table = new_table(spark, scratch)
    well_months = df.select("well", F.trunc("date", "month")).distinct().count()
    table.add(df.where("report_id != 3"), arrival_day())
    table.months()
    assert compared[-1].count() == well_months
    table.add(df, arrival_day())  # one more report, for a well-month that is known
    assert state(table) == rebuilt(df)
    assert compared[-1].count() == well_months + 1


def test_sums_stored_without_the_mark_are_read(spark, scratch):
    df = reports_df(spark)
    table, unmarked = new_table(spark, scratch), new_table(spark, scratch)
    table.add(df, arrival_day())
    unmarked._append(table._read("months", sums_schema()).drop("last_of_run"), "months")
    assert rows(unmarked.months()) == rows(table.months())


def test_replayed_batch_changes_nothing(spark, scratch):
    df = reports_df(spark)
    table = new_table(spark, scratch)
    table.add(df, arrival_day())
    before, stored = state(table), table.received().count()
    table.add(df, arrival_day())
    assert state(table) == before
    assert table.received().count() == stored


def test_reports_that_land_later_on_a_merged_day_are_kept(spark, scratch):
    df = reports_df(spark)
    table = new_table(spark, scratch)
    table.add(df.where("report_id % 2 = 0"), arrival_day())
    table.add(df, arrival_day())
    assert state(table) == rebuilt(df)


def test_older_version_that_arrives_last_replaces_nothing(spark, scratch):
    df = reports_df(spark)
    table = new_table(spark, scratch)
    table.add(df.where("report_id != 2"), "1")
    table.add(df.where("report_id = 2"), "2")
    assert state(table) == rebuilt(df)


@pytest.mark.parametrize("stop_at", ["months", "reports"])
def test_stopped_run_is_repeated(spark, scratch, monkeypatch, stop_at):
    df = reports_df(spark)
    table = new_table(spark, scratch)
    first, *_ = arrival_days(df)
    table.add(df.where(arrival_day() == first), arrival_day())
    before = rows(table.rows())
    append = WellDays._append

    def stop(self, new, name):
        if name == stop_at:
            raise RuntimeError("stopped")
        append(self, new, name)

    with monkeypatch.context() as patch:
        patch.setattr(WellDays, "_append", stop)
        with pytest.raises(RuntimeError):
            table.add(df, arrival_day())
    assert rows(table.rows()) == before
    again = WellDays(spark, table.root, monthly=True)
    again.add(df, arrival_day())
    assert state(again) == rebuilt(df)


def test_half_written_reports_are_completed(spark, scratch):
    df = reports_df(spark)
    table = new_table(spark, scratch)
    table.add(df, arrival_day())
    # As if the run had ended while its reports were being written.
    half = WellDays(spark, os.path.join(scratch, f"table-{uuid.uuid4().hex}"), monthly=True)
    half._append(table._read("months", table.months().schema), "months")
    half._append(table.received().where("report_id in (1, 3, 7)"), "reports")
    half.add(df, arrival_day())
    assert state(half) == rebuilt(df)


def test_empty_table_reads_empty(spark, scratch):
    table = new_table(spark, scratch)
    assert table.rows().count() == 0
    assert rollup_from_sums(table.months()).count() == 0
    table.add(reports_df(spark).where("false"), arrival_day())
    assert table.rows().count() == 0
    assert summary_from_sums(table.months()).columns[:3] == ["field", "well", "month"]


def test_hot_group_of_copies(spark):
    # One report resent thousands of times across many partitions, beside
    # ordinary rows; made up for the test.
    base = reports_df(spark)
    copies = F.explode(F.sequence(F.lit(1), F.lit(5000))).alias("_copy")
    hot = base.where("report_id = 1").select("*", copies).drop("_copy").repartition(16)
    df = base.unionByName(hot)
    got = rows(current_reports(df))
    assert got == rows(current_reports(base))
    assert len(got) == 8
