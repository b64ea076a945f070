"""Readers for the input tables, checked against their declared schemas."""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from petroframe.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """Raised when stored columns differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Fail unless names, order and types match; nullability is not compared."""
    got, want = _shape(found), _shape(declared)
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"{what}: columns differ from the declared schema "
            f"(missing or retyped {missing}, unexpected {extra}, order {[n for n, _ in got]})"
        )


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` as Parquet and check its schema.

    Only the footer is read for the check; the scan itself stays lazy so that
    Catalyst prunes columns and pushes filters into the Parquet reader.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df.schema, TABLES[name], name)
    return df


def check_files(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail unless every Parquet file under ``path`` has the declared columns.

    Spark reads a folder with the schema of one file and fills what others lack with
    NULL. Footers are read side by side; only kinds that differ are looked at closely.
    """
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def columns(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return re.sub(r"\b(required|optional) ", "", reader.getFooter().getFileMetaData().getSchema().toString())
        finally:
            reader.close()

    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        kinds = dict(zip(pool.map(columns, files), files, strict=True))
    for file in kinds.values():
        check_schema(spark.read.parquet(file).schema, declared, file)


def daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_production")


def field_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_readings")


def field_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_volumes")


def oil_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "oil_fields")


def register_views(**frames: DataFrame) -> None:
    """Name DataFrames as temporary views so that ``spark.sql`` can query them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
