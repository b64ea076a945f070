"""Derive daily production from raw field readings.

The steps run in this order: hold the measures within physical ranges,
derate the potential rate for downtime, compute net oil, associated gas and
lifting cost, and round last. Every step is a narrow projection, so the whole
derivation fuses into one code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroframe.functions.numeric import even
from petroframe.functions.text import blank_to_null

# Physical ranges of the raw readings: (lowest, highest); None is unbounded.
READING_BOUNDS: Mapping[str, tuple[float | None, float | None]] = {
    "potential_gross_bopd": (0.0, None),
    "water_cut": (0.05, 0.90),
}

# Label put on days with capital spend when deriving daily production.
CAPEX_LABEL = "Infill drilling / workover"


def bounded(x: Column, lo: float | None, hi: float | None) -> Column:
    """Hold ``x`` within [lo, hi]; a NULL stays NULL instead of becoming a bound."""
    out = x
    if lo is not None:
        out = F.greatest(F.lit(lo), out)
    if hi is not None:
        out = F.least(F.lit(hi), out)
    return F.when(x.isNotNull(), out)


Bounds = Mapping[str, tuple[float | None, float | None]]


def clamp_measures(df: DataFrame, bounds: Bounds = READING_BOUNDS) -> DataFrame:
    """Hold each named column within its bounds; other columns pass through."""
    return df.withColumns({c: bounded(F.col(c), lo, hi) for c, (lo, hi) in bounds.items()})


def derated_rate(potential: Column, hours: Column) -> Column:
    """potential * max(0, (24 - hours) / 24); -0.0 becomes 0.0."""
    share = F.greatest(F.lit(0.0), (F.lit(24.0) - hours.cast("double")) / F.lit(24.0))
    return potential * share + F.lit(0.0)


def derate_for_downtime(df: DataFrame, potential: str = "potential_gross_bopd", hours: str = "downtime_hours",
                        out: str = "gross_production_bopd", factor: float | None = None,
                        flag: str = "downtime") -> DataFrame:
    """Add the gross rate left after the day's downtime.

    By default the rate is cut by the share of the day lost, from ``hours``.
    Tables that only flag down days (a boolean ``flag``) pass ``factor``
    instead: flagged days keep ``factor`` of the potential, others all of it.
    """
    if factor is None:
        return df.withColumn(out, derated_rate(F.col(potential), F.col(hours)))
    kept = F.when(F.col(flag), F.lit(float(factor))).otherwise(F.lit(1.0))
    return df.withColumn(out, F.col(potential) * kept + F.lit(0.0))


def net_oil(gross: Column, water_cut_fraction: Column) -> Column:
    """Net oil rate from gross liquid and water cut as a fraction."""
    return gross * (F.lit(1.0) - water_cut_fraction)


def associated_gas(oil: Column, gor: Column) -> Column:
    """Gas from oil and gas-oil ratio: bbl/d x scf/bbl / 1000 = Mscf/d."""
    return oil * gor / F.lit(1000.0)


def lifting_cost(opex: Column, net: Column) -> Column:
    """Opex per net barrel; 0, not NULL, when net oil is not positive."""
    return F.when(net > 0, opex / net).when(net <= 0, F.lit(0.0))


def derive_daily(readings: DataFrame) -> DataFrame:
    """The 15-column daily production table from raw readings."""
    clamped = clamp_measures(readings)
    gross = derated_rate(F.col("potential_gross_bopd"), F.col("downtime_hours"))
    net = net_oil(gross, F.col("water_cut"))
    return clamped.select(
        "date",
        "field",
        "block",
        "operator",
        even(gross, 1).alias("gross_production_bopd"),
        even(F.col("water_cut") * 100.0, 2).alias("water_cut_pct"),
        even(net, 1).alias("net_oil_bopd"),
        even(associated_gas(net, F.col("gor_scf_bbl")), 1).alias("gas_production_mscf_d"),
        even(F.col("gor_scf_bbl"), 1).alias("gor_scf_bbl"),
        even(F.col("opex_usd"), 2).alias("opex_usd"),
        even(F.col("capex_usd"), 2).alias("capex_usd"),
        even(lifting_cost(F.col("opex_usd"), net), 2).alias("lifting_cost_usd_bbl"),
        "downtime_hours",
        blank_to_null("downtime_cause").alias("downtime_cause"),
        F.when(F.col("capex_usd") > 0, F.lit(CAPEX_LABEL)).alias("capex_description"),
    )
