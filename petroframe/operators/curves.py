"""Decline curves beyond a single exponential: two-part and hyperbolic declines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroframe.operators.fits import DAYS_PER_YEAR

#: Points that each part of a two-part decline needs.
LEAST_POINTS = 30
#: What is summed over points to fit a line.
_SUMS = {"n": "1D", "t": "t", "y": "y", "tt": "t * t", "ty": "t * y", "yy": "y * y"}


def _line(sums: dict[str, Column]) -> tuple[Column, Column]:
    """Slope and squared error of the least-squares line through points, from their sums."""
    n, t, y, tt, ty, yy = sums.values()
    spread, joint = tt - t * t / n, ty - t * y / n
    return F.try_divide(joint, spread), F.greatest(F.lit(0.0), yy - y * y / n - F.try_divide(joint * joint, spread))


def decline_regimes(current: DataFrame, least_points: int = LEAST_POINTS) -> DataFrame:
    """The day on which each well's decline changed most clearly, and the decline before and after.

    Running sums give the squared error of a line through all points before a day, and of
    one through the rest, for every day at once. The day with the smallest total wins, the
    earliest on ties. Points are centred first, which keeps the sums small and exact enough.
    """
    well = Window.partitionBy("well")
    points = current.where("net_oil_bopd > 0").select(
        "field", "well", "date", "net_oil_bopd", (F.unix_date("date") / F.lit(DAYS_PER_YEAR)).alias("t"), F.log("net_oil_bopd").alias("y"))
    points = points.withColumns({c: F.col(c) - F.avg(c).over(well) for c in ("t", "y")})
    before = well.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    summed = points.select("field", "well", "date", "net_oil_bopd",
                           *[F.sum(F.expr(x)).over(well).alias(f"{c}_all") for c, x in _SUMS.items()],
                           *[F.coalesce(F.sum(F.expr(x)).over(before), F.lit(0.0)).alias(f"{c}_left") for c, x in _SUMS.items()])
    slope_left, error_left = _line({c: F.col(f"{c}_left") for c in _SUMS})
    slope_right, error_right = _line({c: F.col(f"{c}_all") - F.col(f"{c}_left") for c in _SUMS})
    splits = (F.col("n_left") >= least_points) & (F.col("n_all") - F.col("n_left") >= least_points)
    split = F.struct((error_left + error_right).alias("error"), "date", slope_left.alias("before"), slope_right.alias("after"))
    best = summed.withColumn("whole", _line({c: F.col(f"{c}_all") for c in _SUMS})[1]).groupBy("field", "well").agg(
        F.count("*").alias("n_points"), F.min(F.when(splits, split)).alias("best"), F.max("whole").alias("whole"),
        (F.min("net_oil_bopd") < F.max("net_oil_bopd")).alias("varies"))
    best = best.withColumn("best", F.when(F.col("varies"), F.col("best")))
    return best.select(
        "field", "well", "n_points", F.col("best.date").alias("break_date"), (-F.col("best.before")).alias("decline_before_per_year"),
        (-F.col("best.after")).alias("decline_after_per_year"), F.try_divide("best.error", "whole").alias("error_share"))


def fit_hyperbolic(years: np.ndarray, log_rates: np.ndarray) -> tuple[float, float, float, float]:
    """Initial rate, yearly decline, exponent and error of the best curve q / (1 + b D t)^(1/b), 0 <= b <= 1.

    A curve is searched by its exponent and by its total drop in log rate over the period, as
    the data settle the drop almost alone. A grid around the best curve so far moves while
    its edge is best, and shrinks otherwise.
    """
    part = years / years.max()

    def drops(b: np.ndarray, drop: np.ndarray) -> np.ndarray:
        b, drop = b[:, None], drop[:, None]
        bent = np.log1p(np.expm1(b * drop) * part) / np.where(b > 0, b, 1.0)
        return np.where(b > 0, bent, drop * part)

    def best(bs: np.ndarray, all_drops: np.ndarray) -> tuple[float, float, float]:
        b, drop = (x.ravel() for x in np.meshgrid(np.clip(bs, 0, 1), np.maximum(all_drops, 0)))
        level = log_rates + drops(b, drop)
        error = level.var(1)
        k = int(error.argmin())
        return float(error[k]), float(b[k]), float(drop[k])

    steps = np.array([1 / 12, (2 * np.ptp(log_rates) + 1) / 24])
    error, b, drop = best(steps[0] * np.arange(13), steps[1] * np.arange(25))
    around = np.arange(-2, 3)
    for _ in range(200):
        found = best(b + steps[0] * around, drop + steps[1] * around)
        moved = np.abs(np.array(found[1:]) - (b, drop)) > 1.5 * steps
        if found[0] < error:
            error, b, drop = found
        steps = np.where(moved, steps, steps / 2)
        if steps.max() < 1e-8:
            break
    decline = (np.expm1(b * drop) / b if b > 0 else drop) / years.max()
    rate = np.exp((log_rates + drops(np.array([b]), np.array([drop]))[0]).mean())
    return float(rate), float(decline), b if drop > 0 else 0.0, float(np.sqrt(error))


def hyperbolic_decline_fit(current: DataFrame) -> DataFrame:
    """A hyperbolic decline per well, fitted to the logarithm of its positive net oil rates.

    Spark has no non-linear fit, so each well's points, at most one a day, are fitted in one
    task with NumPy. With fewer than three points the curve is NULL.
    """
    def fit(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        days, rates = rows.column("day").to_numpy(), rows.column("net_oil_bopd").to_numpy()
        found = fit_hyperbolic((days - days.min()) / DAYS_PER_YEAR, np.log(rates)) if len(days) >= 3 else (None,) * 4
        values = [[k] for k in (key[0].as_py(), key[1].as_py(), len(days), int(days.min()), *found)]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int32(), *[pa.float64()] * 4]
        return pa.table([pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)], names)

    names = ["field", "well", "n_points", "first_day", "initial_rate_bopd", "initial_decline_per_year", "exponent", "fit_error"]
    schema = "field string, well string, n_points long, first_day int, " + ", ".join(f"{c} double" for c in names[4:])
    points = current.where("net_oil_bopd > 0").select("field", "well", F.unix_date("date").alias("day"), "net_oil_bopd")
    fitted = points.groupBy("field", "well").applyInArrow(fit, schema)
    return fitted.select("field", "well", "n_points", F.date_from_unix_date("first_day").alias("first_date"), *names[4:])
