"""Shapes of the physical plans: shuffles, pruning, no Python in hot paths."""

import re

import pytest

from petroframe.plans import volumes, wells


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange (\w+)\(([^)]*)\)", plan(df))


@pytest.mark.parametrize("job", [wells.decline_analysis_job, wells.monthly_production_job, wells.well_kpis_job,
                                 wells.cumulative_production_job, wells.production_stats_job,
                                 wells.decline_fit_job])
def test_only_the_first_shuffle_carries_rows_and_it_is_pre_limited(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    # The exchange next to the scan is the well-day shuffle, with a per-task
    # group limit below it; every other exchange sits above an aggregate.
    lines = [line.strip() for line in p.splitlines()]
    scan = max(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    first_exchange = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert re.search(r"hashpartitioning\(well#\d+, date#\d+", lines[first_exchange])
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[first_exchange:scan])
    exchanges_at = [i for i, line in enumerate(lines) if "Exchange" in line]
    for i, below in zip(exchanges_at, exchanges_at[1:]):
        if "rangepartitioning" not in lines[i]:
            assert any("HashAggregate" in line for line in lines[i + 1:below]), lines[i]


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(wells.decline_analysis_job(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p)
    read = {c.split(":")[0] for c in schema.group(1).split(",")} if schema else set()
    if not read:
        read = set(re.search(r"FileScan parquet \[([^\]]*)\]", p).group(1).replace(" ", "").split(","))
        read = {c.split("#")[0] for c in read}
    assert read == {"report_id", "date", "field", "well", "net_oil_bopd", "reported_at"}


@pytest.mark.parametrize("job", [wells.top_deferred_wells_job, volumes.first_days_per_field_job])
def test_top_k_limits_before_the_shuffle(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("job", [wells.monthly_rollup_job, wells.field_monthly_production_job,
                                 wells.decline_fit_job, volumes.rolling_oil_mean_job])
def test_no_python_evaluation(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert "EvalPython" not in p and "SinglePartition" not in p


def test_cause_normalisation_runs_once_on_reduced_rows(spark, small_dir):
    p = plan(wells.downtime_cause_summary_job(spark, small_dir))
    assert p.count("ArrowEvalPython") == 1
    below = p[p.index("ArrowEvalPython"):]
    assert "HashAggregate" in below
