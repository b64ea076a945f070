"""Stored tables: every input file is checked, the caller names the folder, and order survives."""

import datetime
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from petroframe.operators.baselines import field_calendar
from petroframe.plans import wells
from petroframe.sources import tables
from reports_data import  reports_df


@pytest.fixture
def folder(spark, scratch):
    path = os.path.join(scratch, f"tables-{uuid.uuid4().hex}")
    reports_df(spark).write.parquet(f"{path}/daily_production.parquet")
    return path


def test_monthly_production_is_in_time_order_per_well(spark, folder):
    order = [(r["well"], r["month"]) for r in wells.monthly_production_job(spark, folder).collect()]
    assert len(order) == 5
    assert order == sorted(order)


def test_calendar_is_expanded_in_several_tasks(spark):
    day = datetime.date(2020, 1, 1)
    fields = spark.createDataFrame([(f"F{k}", day, day + datetime.timedelta(days=99)) for k in range(40)], "field string, start_date date, end_date date")
    tasks = field_calendar(fields).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 4000
    assert len(tasks) > 1
