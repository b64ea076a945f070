"""Least-squares line fits per group, built from Spark's moment aggregates.

``covar_pop``, ``var_pop`` and ``avg`` keep running central moments that
merge across partitions, so a fit is one partial-and-final aggregation: no
group is ever collected into one task, however many points it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroframe.functions.numeric import xsum

DAYS_PER_YEAR = 365.25


def line_fit(df: DataFrame, keys: Sequence[str], x: Column, y: Column, intercept_at_first_x: bool = False,
             extra: Sequence[Column] = ()) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group.

    Columns: keys, ``n_points``, ``intercept``, ``slope``, ``r_squared`` and
    any ``extra`` aggregates. Rows where x or y is NULL are not points, but
    ``extra`` aggregates see them. The slope does not depend on where x starts, so
    a group's own origin needs no window: with ``intercept_at_first_x`` the
    intercept is the line's value at the group's smallest x instead of at 0.
    For a least-squares line, 1 - RSS / TSS equals cov(x, y)^2 / (var x var y).
    With fewer than two distinct x the fit is NULL. When every y is equal, the
    slope is exactly 0 and r_squared is NULL.
    """
    # A point counts only when both coordinates are present; the moment
    # aggregates skip NULLs, so rows outside the fit can share the pass.
    pair = df.select("*", x.alias("_x0_"), y.alias("_y0_")).select(
        "*",
        F.when(F.col("_y0_").isNotNull(), F.col("_x0_")).alias("_x"),
        F.when(F.col("_x0_").isNotNull(), F.col("_y0_")).alias("_y"),
    )
    stats = pair.groupBy(*keys).agg(
        F.count("_x").alias("n_points"),
        F.avg("_x").alias("_mx"),
        F.avg("_y").alias("_my"),
        F.min("_x").alias("_x0"),
        # Merged moments of equal values can leave a tiny variance; only the range tells.
        (F.min("_x") < F.max("_x")).alias("_x_varies"),
        (F.min("_y") < F.max("_y")).alias("_y_varies"),
        F.var_pop("_x").alias("_vx"),
        F.var_pop("_y").alias("_vy"),
        F.covar_pop("_x", "_y").alias("_cxy"),
        *extra,
    )
    fitted = F.col("_x_varies")
    slope = F.when(fitted, F.when(F.col("_y_varies"), F.col("_cxy") / F.col("_vx")).otherwise(0.0))
    origin = F.col("_x0") if intercept_at_first_x else F.lit(0.0)
    intercept = F.col("_my") - slope * (F.col("_mx") - origin)
    r2 = F.when(fitted & F.col("_y_varies"), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    extra_names = [c for c in stats.columns if c not in {*keys, "n_points"} and not c.startswith("_")]
    return stats.select(
        *keys,
        "n_points",
        *extra_names,
        intercept.alias("intercept"),
        slope.alias("slope"),
        r2.alias("r_squared"),
    )


def day_number(date: str = "date") -> Column:
    """Days since 1970-01-01 as a double; whole numbers, so every value is exact."""
    return F.unix_date(F.col(date)).cast("double")


def per_year(slope_per_day: Column) -> Column:
    return slope_per_day * F.lit(DAYS_PER_YEAR)


def decline_fit(current: DataFrame, keys: Sequence[str] = ("field", "well")) -> DataFrame:
    """Exponential decline q(t) = qi * exp(-D t) fitted to positive net rates.

    t is years since the well's first positive day; ln q is fitted as a line
    in whole day numbers (exact doubles), so qi = exp(intercept at the first
    day) and D = -slope per day x 365.25 (positive when the rate falls).
    One aggregation per well, combined map-side: no window and no second
    shuffle of daily rows.
    """
    positive = current.where(F.col("net_oil_bopd") > 0)
    fit = line_fit(positive, keys, day_number(), F.log(F.col("net_oil_bopd")), intercept_at_first_x=True,
                   extra=[F.min("date").alias("first_date")])
    return fit.select(
        *keys,
        "n_points",
        "first_date",
        F.exp("intercept").alias("initial_rate_bopd"),
        (-per_year(F.col("slope")) + F.lit(0.0)).alias("decline_per_year"),
        "r_squared",
    )


def decline_forecast(current: DataFrame, steps: int = 12, step_days: int = 30,
                     keys: Sequence[str] = ("field", "well")) -> DataFrame:
    """Rate and volume for each of ``steps`` periods of ``step_days`` past the last report.

    The fit over positive days and the last date over all days come from one
    aggregation per well: no join and no second pass over daily rows.
    """
    positive = F.col("net_oil_bopd") > 0
    fit = line_fit(
        current,
        keys,
        F.when(positive, day_number()),
        F.when(positive, F.log(F.col("net_oil_bopd"))),
        intercept_at_first_x=True,
        extra=[F.min(F.when(positive, F.col("date"))).alias("first_date"), F.max("date").alias("last_date")],
    ).where(F.col("slope").isNotNull())
    step = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    out = fit.select(*keys, "first_date", "last_date", F.exp("intercept").alias("initial_rate_bopd"),
                     (-per_year(F.col("slope"))).alias("decline_per_year"), step)
    forecast_date = F.date_add("last_date", F.col("step") * F.lit(step_days))
    t = F.datediff(forecast_date, F.col("first_date")).cast("double") / F.lit(DAYS_PER_YEAR)
    rate = F.col("initial_rate_bopd") * F.exp(-F.col("decline_per_year") * t)
    return out.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        forecast_date.alias("forecast_date"),
        rate.alias("forecast_net_bopd"),
        (F.lit(float(step_days)) * rate).alias("forecast_bbls_30d"),
    )


def opex_water_cut_fit(volumes: DataFrame, keys: Sequence[str] = ("field",)) -> DataFrame:
    """Opex per barrel as a straight line in water cut (percent) per key."""
    points = volumes.dropDuplicates().where(F.col("water_cut_pct").isNotNull() & F.col("opex_per_bbl").isNotNull())
    fit = line_fit(points, keys, F.col("water_cut_pct"), F.col("opex_per_bbl"))
    return fit.select(
        *keys,
        "n_points",
        F.col("intercept").alias("base_usd_bbl"),
        F.col("slope").alias("slope_usd_bbl_per_pct"),
        "r_squared",
    )


def field_decline_fit(current: DataFrame, fields: DataFrame) -> DataFrame:
    """Exponential decline fitted to each field's daily gross production,
    beside the decline its parameters state.

    Wells are summed to field-days first (map-side, so a large field costs
    one partial row per task and day); the fit then runs on positive daily
    totals as one more map-side-combined aggregation. The stated rate is
    moved to the first fitted day so that both rates refer to the same date.
    """
    daily = current.groupBy("field", "date").agg(xsum("gross_production_bopd").alias("gross"))
    positive = daily.where(F.col("gross") > 0)
    fit = line_fit(positive, ["field"], day_number(), F.log(F.col("gross")), intercept_at_first_x=True,
                   extra=[F.min("date").alias("first_date")])
    stated = fields.select("field", "start_date", "initial_bopd", "annual_decline")
    since_start = F.datediff("first_date", "start_date").cast("double") / F.lit(DAYS_PER_YEAR)
    return fit.join(stated, "field", "left").select(
        "field",
        "n_points",
        "first_date",
        F.exp("intercept").alias("fitted_rate_bopd"),
        (-per_year(F.col("slope")) + F.lit(0.0)).alias("fitted_decline_per_year"),
        "r_squared",
        (F.col("initial_bopd") * F.exp(-F.col("annual_decline") * since_start)).alias("stated_rate_bopd"),
        F.col("annual_decline").alias("stated_decline_per_year"),
    )


def water_cut_trend(current: DataFrame, fields: DataFrame) -> DataFrame:
    """Linear rise of each well's water cut (points per year), beside the
    rise its field's parameters state (fraction per year x 100)."""
    points = current.where(F.col("water_cut_pct").isNotNull())
    fit = line_fit(points, ["field", "well"], day_number(), F.col("water_cut_pct"), intercept_at_first_x=True,
                   extra=[F.min("date").alias("first_date")])
    stated = fields.select("field", (F.col("water_cut_per_year") * F.lit(100.0)).alias("stated_pct_per_year"))
    return fit.join(stated, "field", "left").select(
        "field",
        "well",
        "n_points",
        "first_date",
        F.col("intercept").alias("fitted_start_pct"),
        per_year(F.col("slope")).alias("fitted_pct_per_year"),
        "r_squared",
        "stated_pct_per_year",
    )
