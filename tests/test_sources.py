"""Declared schemas, CSV round trips and stored outputs."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from petroframe.sources import schemas, tables
from reports_data import reports_df


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


@pytest.mark.parametrize("change", ["reorder", "drop", "retype", "extra"])
def test_table_schema_is_enforced(spark, scratch, change):
    df = reports_df(spark)
    cols = df.columns
    if change == "reorder":
        df = df.select(cols[1], cols[0], *cols[2:])
    elif change == "drop":
        df = df.drop("capex_description")
    elif change == "retype":
        df = df.withColumn("downtime_hours", F.col("downtime_hours").cast("double"))
    else:
        df = df.withColumn("extra", F.lit(1))
    folder = fresh(scratch, "tables")
    df.write.parquet(os.path.join(folder, "daily_production.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.daily_reports(spark, folder)


def test_views_and_classic_reports(spark, small_dir):
    from petroframe.plans import wells
    from petroframe.sources.tables import register_views

    daily = tables.daily_reports(spark, small_dir)
    out = wells.production_analytics(daily)
    assert set(out) == {"monthly_production", "decline_analysis", "lifting_costs", "revenue_forecast",
                        "downtime_analysis", "downtime_causes", "well_kpis"}
    register_views(well_kpis=out["well_kpis"], decline=out["decline_analysis"])
    n = spark.sql("SELECT COUNT(*) FROM well_kpis").first()[0]
    assert n == daily.select("well").distinct().count()
    rows = {(r.well, r.month) for r in spark.sql("SELECT well, month FROM decline").collect()}
    assert rows == {(r.well, r.month) for r in wells.decline_analysis_job(spark, small_dir).collect()}
