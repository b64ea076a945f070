"""Why a field's oil changed from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petroframe.operators.derive import clamp_measures, derated_rate, net_oil
from petroframe.operators.monthly import month_text


def production_change_drivers(readings: DataFrame) -> DataFrame:
    """Split each month's change in net oil into potential, downtime and water cut.

    Net oil is potential x uptime x oil share. Changing one factor after the other gives
    effects that add up to the whole change. Exactly repeated readings count once. The
    month before is the field's previous row, even across missing months.
    """
    whole = clamp_measures(readings.dropDuplicates().where("potential_gross_bopd is not null and water_cut is not null"))
    gross = derated_rate(F.col("potential_gross_bopd"), F.col("downtime_hours"))
    monthly = whole.groupBy("field", month_text().alias("month")).agg(
        F.avg("potential_gross_bopd").alias("avg_potential_bopd"), F.avg(gross).alias("gross"),
        F.avg(net_oil(gross, F.col("water_cut"))).alias("avg_net_oil_bopd"))
    factors = monthly.withColumns({"uptime": F.try_divide("gross", "avg_potential_bopd"), "oil": F.try_divide("avg_net_oil_bopd", "gross")})
    months = Window.partitionBy("field").orderBy("month")
    names = ("avg_potential_bopd", "avg_net_oil_bopd", "uptime", "oil")
    both = factors.select("*", *[F.lag(c).over(months).alias(f"{c}_0") for c in names])
    p, n, u, s, p0, n0, u0, s0 = (F.col(c + end) for end in ("", "_0") for c in names)
    return both.select(
        "field", "month", "avg_potential_bopd", "avg_net_oil_bopd", (n - n0).alias("change_bopd"),
        # Without oil in one of the months no factor can be told, and `s` or `s0` is NULL.
        F.when(s.isNotNull(), (p - p0) * u0 * s0).alias("potential_effect_bopd"),
        F.when(s.isNotNull(), p * (u - u0) * s0).alias("downtime_effect_bopd"),
        (p * u * (s - s0)).alias("water_cut_effect_bopd"))
