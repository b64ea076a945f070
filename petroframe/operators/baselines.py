"""Expected production profiles from decline-curve parameters.

A field's life is expanded to one row per calendar day, and the expected
gross rate, water cut, net oil and gas-oil ratio are column arithmetic on the
elapsed time, so nothing but the expansion itself depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroframe.functions.numeric import xsum
from petroframe.operators.fits import DAYS_PER_YEAR

# Highest expected water cut (fraction) of the linear water-cut trend.
WATER_CUT_CAP = 0.85
# Base operating cost per barrel (USD) and its rise per point of water cut.
OPEX_BASE_USD_BBL = 12.0
OPEX_PER_WATER_CUT_PCT = 0.3


def field_calendar(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per field and day from start_date to end_date, both included.

    A field whose end is before its start gives no rows. The small parameter
    table is spread over the shuffle partitions by field first, so the
    expansion, which can be thousands of days per field, runs in parallel.
    """
    # With a number of its own, adaptive execution leaves the tiny input spread out.
    parts = int(fields.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    live = fields.where(F.col("start_date") <= F.col("end_date")).repartition(parts, "field")
    day = F.explode(F.sequence(F.col("start_date"), F.col("end_date"))).alias("date")
    return live.select("field", *keep, day)


def years_since(date: Column, start: Column) -> Column:
    """Elapsed time in years of 365.25 days, counted from dates, not row positions."""
    return F.datediff(date, start).cast("double") / F.lit(DAYS_PER_YEAR)


def elapsed_time(calendar: DataFrame, start: str = "start_date") -> DataFrame:
    """Add ``days_elapsed`` (0 on the start date) and ``years_elapsed``."""
    days = F.datediff(F.col("date"), F.col(start))
    return calendar.withColumns({"days_elapsed": days, "years_elapsed": days.cast("double") / F.lit(DAYS_PER_YEAR)})


def decline_rate(initial: Column, rate: Column, t: Column) -> Column:
    """initial * exp(-rate * t): continuous exponential decline."""
    return initial * F.exp(-rate * t)


def water_cut_trend(initial: Column, slope: Column, t: Column, cap: float = WATER_CUT_CAP) -> Column:
    """min(cap, initial + slope * t); a missing parameter stays NULL."""
    raw = initial + slope * t
    return F.when(raw.isNotNull(), F.least(F.lit(cap), raw))


def gor_trend(initial: Column, growth: Column, t: Column) -> Column:
    """initial * (1 + growth * t): simple, not compound, growth."""
    return initial * (F.lit(1.0) + growth * t)


def expected_profile(fields: DataFrame) -> DataFrame:
    """Expected gross rate, water cut, net oil and GOR per field and day of life."""
    params = ("start_date", "initial_bopd", "annual_decline", "initial_water_cut", "water_cut_per_year",
              "initial_gor", "gor_growth_per_year")
    cal = field_calendar(fields, keep=params)
    t = years_since(F.col("date"), F.col("start_date"))
    gross = decline_rate(F.col("initial_bopd"), F.col("annual_decline"), t)
    wc = water_cut_trend(F.col("initial_water_cut"), F.col("water_cut_per_year"), t)
    return cal.select(
        "field",
        "date",
        t.alias("years_elapsed"),
        gross.alias("expected_gross_bopd"),
        wc.alias("expected_water_cut"),
        (gross * (F.lit(1.0) - wc)).alias("expected_net_oil_bopd"),
        gor_trend(F.col("initial_gor"), F.col("gor_growth_per_year"), t).alias("expected_gor_scf_bbl"),
    )


def opex_baseline(volumes: DataFrame, base: float = OPEX_BASE_USD_BBL,
                  slope: float = OPEX_PER_WATER_CUT_PCT) -> DataFrame:
    """Expected opex per barrel = base + slope x water cut in percent."""
    return volumes.select(
        "field",
        "date",
        "water_cut_pct",
        "opex_per_bbl",
        (F.lit(base) + F.lit(slope) * F.col("water_cut_pct")).alias("expected_opex_per_bbl"),
    )


def production_vs_baseline(current: DataFrame, fields: DataFrame) -> DataFrame:
    """Reported gross production per field-day against its expected decline rate.

    Daily rows are summed to one row per field-day before the join, so the
    join moves one small row per field-day whatever the number of wells, and
    a hot field cannot skew it. The parameter table is not assumed small;
    adaptive execution broadcasts it only when its measured size allows.
    """
    actual = current.groupBy("field", "date").agg(
        F.count(F.lit(1)).alias("wells"),
        xsum("gross_production_bopd").alias("actual_gross_bopd"),
    )
    params = fields.select("field", "start_date", "end_date", "initial_bopd", "annual_decline")
    joined = actual.join(params, "field").where(F.col("date").between(F.col("start_date"), F.col("end_date")))
    t = years_since(F.col("date"), F.col("start_date"))
    expected = decline_rate(F.col("initial_bopd"), F.col("annual_decline"), t)
    out = joined.select("field", "date", "wells", "actual_gross_bopd", expected.alias("expected_gross_bopd"))
    variance = F.when(
        F.col("expected_gross_bopd") != 0,
        (F.col("actual_gross_bopd") - F.col("expected_gross_bopd")) / F.col("expected_gross_bopd") * F.lit(100.0),
    )
    return out.withColumn("variance_pct", variance)
