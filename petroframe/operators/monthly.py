"""Monthly roll-ups of daily reports and daily field volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from petroframe.functions.numeric import even, xavg, xsum

# Oil prices (USD per barrel) of the revenue scenarios on the monthly summary.
SUMMARY_PRICES = (75, 85, 95)
# Oil prices (USD per barrel) of the revenue columns on monthly field volumes.
VOLUME_PRICES = (70, 80, 90)

WELL_KEYS = ("field", "well")


def month_text(date_col: str = "date"):
    """Calendar month of a date as 'yyyy-MM' text, which sorts by time."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def monthly_rollup(daily: DataFrame, keys: Sequence[str] = WELL_KEYS) -> DataFrame:
    """Unrounded monthly measures per key and calendar month.

    Means and sums skip NULL and are exact over the reported decimals. A sum
    of a daily rate gives barrels only when there is one row per key and day,
    so feed this current reports, not raw submissions.
    """
    return daily.groupBy(*keys, month_text().alias("month")).agg(
        F.count(F.lit(1)).alias("days_in_month"),
        xavg("gross_production_bopd").alias("avg_gross_bopd"),
        xavg("net_oil_bopd").alias("avg_net_oil_bopd"),
        xsum("net_oil_bopd").alias("total_net_oil_bbls"),
        xavg("water_cut_pct").alias("avg_water_cut_pct"),
        xavg("gas_production_mscf_d").alias("avg_gas_mscf_d"),
        xsum("opex_usd").alias("total_opex_usd"),
        xsum("capex_usd").alias("total_capex_usd"),
        xavg("lifting_cost_usd_bbl").alias("avg_lifting_cost"),
        F.sum("downtime_hours").cast("long").alias("total_downtime_hours"),
        F.count_if(F.col("downtime_hours") > 0).alias("downtime_events"),
    )


def revenue_scenarios(df: DataFrame, volume: str, prices: Sequence[int], name: str = "revenue_usd_{price}bbl",
                      digits: int | None = None) -> DataFrame:
    """Add volume x price for each price, optionally rounded half to even."""
    cols = {}
    for price in prices:
        value = F.col(volume) * F.lit(float(price))
        cols[name.format(price=price)] = even(value, digits) if digits is not None else value
    return df.withColumns(cols)


def deferred_production(df: DataFrame) -> DataFrame:
    """Barrels lost to downtime: hours / 24 x the mean net rate, at 0 dp.

    The mean rate already includes the downtime days, so a fully shut-in
    month defers nothing.
    """
    deferred = F.col("total_downtime_hours").cast("double") / F.lit(24.0) * F.col("avg_net_oil_bopd")
    return df.withColumn("production_deferred_bbls", even(deferred, 0))


def round_doubles(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every double column half to even; integer columns are unchanged."""
    return df.withColumns(
        {f.name: even(f.name, digits) for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    )


def monthly_summary(current: DataFrame, keys: Sequence[str] = WELL_KEYS,
                    prices: Sequence[int] = SUMMARY_PRICES) -> DataFrame:
    """The stored monthly summary: roll-up, revenue scenarios, deferral, rounding.

    The order matters: revenue is rounded to 2 dp from the unrounded total,
    deferral uses the unrounded mean rate, and every double is rounded to 2 dp
    last.
    """
    return summary_from_rollup(monthly_rollup(current, keys), prices)


def summary_from_rollup(rollup: DataFrame, prices: Sequence[int] = SUMMARY_PRICES) -> DataFrame:
    """Revenue scenarios, deferral and storage rounding on unrounded monthly measures."""
    return (
        rollup.transform(lambda d: revenue_scenarios(d, "total_net_oil_bbls", prices, digits=2))
        .transform(deferred_production)
        .transform(round_doubles)
    )


def volume_monthly_summary(volumes: DataFrame, keys: Sequence[str] = ("field",),
                           prices: Sequence[int] = VOLUME_PRICES) -> DataFrame:
    """Monthly totals of daily field volumes, month being its first day.

    Exact repeated rows count once. Oil is in whole barrels, so its sum and
    the revenue columns are integers.
    """
    distinct_rows = volumes.dropDuplicates()
    out = distinct_rows.groupBy(*keys, F.trunc("date", "month").alias("month")).agg(
        F.sum("oil_bbl").alias("total_oil_bbl"),
        xsum("gas_mmscf").alias("total_gas_mmscf"),
        xavg("water_cut_pct").alias("avg_water_cut"),
        xavg("opex_per_bbl").alias("avg_opex_per_bbl"),
        F.count_if(F.col("downtime")).alias("downtime_days"),
        F.count(F.lit(1)).alias("production_days"),
    )
    return out.withColumns({f"revenue_{p}": F.col("total_oil_bbl") * F.lit(p) for p in prices})
