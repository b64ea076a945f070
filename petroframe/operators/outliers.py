"""Readings that lie far off their neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("potential_gross_bopd", "water_cut", "gor_scf_bbl", "opex_usd")
#: Calendar days on either side that a reading is compared with.
DAYS = 7
#: Normally distributed values lie within three standard deviations, each 1.4826 median deviations.
SPREADS = 3 * 1.4826


def _median(values: Column) -> Column:
    """Median of an array without NULLs; the mean of the two middle values if their number is even."""
    inside, n = F.sort_array(values), F.size(values)
    return (F.get(inside, F.floor((n - 1) / 2).cast("int")) + F.get(inside, F.floor(n / 2).cast("int"))) / 2


def outlying_readings(readings: DataFrame, measures: Sequence[str] = MEASURES, days: int = DAYS) -> DataFrame:
    """Readings further from the median of the days around them than three robust deviations.

    Exactly repeated readings count once. Measures become rows first, so that each is sorted
    and judged on its own, and a window only ever holds two weeks of one field.
    """
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    long = readings.dropDuplicates().select("field", "date", values).where("value is not null")
    around = Window.partitionBy("field", "measure").orderBy(F.unix_date("date")).rangeBetween(-days, days)
    near = long.withColumn("near", F.collect_list("value").over(around)).withColumn("typical_value", _median(F.col("near")))
    judged = near.withColumn("spread", _median(F.transform("near", lambda v: F.abs(v - F.col("typical_value")))))
    off = F.abs(F.col("value") - F.col("typical_value")) > F.lit(SPREADS) * F.col("spread")
    return judged.where(off).select("field", "date", "measure", "value", "typical_value", "spread")
