"""Corpus tables and the intermediate tables that jobs write while they run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petroframe.sources.storage import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    Later steps start from the written table, so the loss of an executor never
    reaches back past it, and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_order() -> list[Column]:
    """Columns that sort the rows of a table read from `stored` as they were written."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return [part.alias("stored_part"), F.col("_metadata.row_index").alias("stored_row")]
