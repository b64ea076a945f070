"""Aggregates over current daily reports: per well, per field, per operator.

Field and operator groupings are skewed (one field can hold a large share of
all rows), so they are plain ``groupBy`` aggregations: Spark combines rows
map-side first, and only one partial row per key and task crosses the
network. Distinct counts are planned by Spark as a two-level aggregation
whose first level is keyed by the counted column, which spreads a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroframe.functions.numeric import xavg, xsum
from petroframe.functions.text import is_blank
from petroframe.operators.monthly import month_text

WELL_KEYS = ("field", "well")


def production_stats(current: DataFrame, keys: Sequence[str] = WELL_KEYS) -> DataFrame:
    """Day-weighted mean rates and counts of downtime and capital-spend days."""
    return current.groupBy(*keys).agg(
        xavg("gross_production_bopd").alias("avg_gross_bopd"),
        xavg("net_oil_bopd").alias("avg_net_oil_bopd"),
        F.count_if(F.col("downtime_hours") > 0).alias("downtime_events"),
        F.count_if(F.col("capex_usd") > 0).alias("capex_events"),
    )


def coverage(current: DataFrame, keys: Sequence[str] = WELL_KEYS, date: str = "date") -> DataFrame:
    """Number of reported days and months, and the first and last date."""
    return current.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_distinct(F.trunc(date, "month")).alias("n_months"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )


def field_monthly_production(current: DataFrame) -> DataFrame:
    """Field totals per month across all wells."""
    return current.groupBy("field", month_text().alias("month")).agg(
        F.count_distinct("well").alias("wells"),
        F.count(F.lit(1)).alias("well_days"),
        xsum("gross_production_bopd").alias("total_gross_bbls"),
        xsum("net_oil_bopd").alias("total_net_oil_bbls"),
        xsum("gas_production_mscf_d").alias("total_gas_mscf"),
        xsum("opex_usd").alias("total_opex_usd"),
        xsum("capex_usd").alias("total_capex_usd"),
        F.sum("downtime_hours").cast("long").alias("total_downtime_hours"),
        F.count_if(F.col("downtime_hours") > 0).alias("downtime_well_days"),
    )


def operator_monthly_totals(current: DataFrame, price: int = 85) -> DataFrame:
    """Totals per operating company and month, with net oil revenue at ``price``."""
    # Distinct counts multiply the rows that they see, so daily rows become well-months first.
    totals = {"net_oil_bopd": "total_net_oil_bbls", "opex_usd": "total_opex_usd", "capex_usd": "total_capex_usd"}
    well_months = current.groupBy("operator", month_text().alias("month"), "field", "well").agg(
        *[F.sum(F.col(c).cast("decimal(18,2)")).alias(c) for c in totals])
    out = well_months.groupBy("operator", "month").agg(
        F.count_distinct("field").alias("n_fields"),
        F.count_distinct("well").alias("wells"),
        *[F.sum(c).cast("double").alias(name) for c, name in totals.items()],
    )
    return out.withColumn(f"revenue_usd_{price}bbl", F.col("total_net_oil_bbls") * F.lit(float(price)))


def capex_activity(current: DataFrame) -> DataFrame:
    """Capital-spend days, wells, spend and described days per field and month."""
    spend = current.where(F.col("capex_usd") > 0)
    return spend.groupBy("field", month_text().alias("month")).agg(
        F.count(F.lit(1)).alias("capex_days"),
        F.count_distinct("well").alias("wells"),
        xsum("capex_usd").alias("total_capex_usd"),
        F.count_if(~is_blank("capex_description")).alias("described_days"),
    )
