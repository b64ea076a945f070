"""What wells earn: spend earned back, payout and economic life."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroframe.functions.numeric import xavg
from petroframe.operators.fits import DAYS_PER_YEAR, day_number, line_fit, per_year
from petroframe.operators.monthly import SUMMARY_PRICES, month_text

PRICE = 85
#: Calendar days compared on either side of a day of spend.
PAYBACK_DAYS = 30


def workover_payback(current: DataFrame, days: int = PAYBACK_DAYS, price: float = PRICE) -> DataFrame:
    """Each day of capital spend with the well's mean net oil rate before and after it.

    Frames cover calendar days, so missing days shorten a mean and are not filled. Sums are
    taken in whole hundredths of a barrel, so equal means differ by exactly 0.
    """
    cents = F.round(F.col("net_oil_bopd") * 100).cast("long")
    day = F.unix_date("date")

    def mean(start: int, end: int) -> Column:
        frame = Window.partitionBy("well").orderBy(day).rangeBetween(start, end)
        return F.try_divide(F.sum(cents).over(frame).cast("double"), F.count("net_oil_bopd").over(frame).cast("double")) / F.lit(100.0)

    rates = current.select("field", "well", "date", "capex_usd", "capex_description",
                           mean(-days, -1).alias("rate_before_bopd"), mean(1, days).alias("rate_after_bopd"))
    spent = rates.where("capex_usd > 0").withColumn("uplift_bopd", F.col("rate_after_bopd") - F.col("rate_before_bopd"))
    payback = F.when(F.col("uplift_bopd") > 0, F.col("capex_usd") / (F.col("uplift_bopd") * F.lit(float(price))))
    return spent.withColumn("payback_days", payback)


def economic_life(current: DataFrame, price: float = PRICE) -> DataFrame:
    """Years and barrels until a well's declining revenue no longer pays its daily operating cost.

    The exponential decline of ``fits.decline_fit``, the last reported day and the mean cost
    come from one aggregation per well. Wells without a fit are left out. The limit is NULL
    or never reached when there is no positive cost or no decline.
    """
    positive = F.col("net_oil_bopd") > 0
    fit = line_fit(
        current, ["field", "well"], F.when(positive, day_number()), F.when(positive, F.log("net_oil_bopd")), intercept_at_first_x=True,
        extra=[F.min(F.when(positive, F.col("date"))).alias("first_date"), F.max("date").alias("last_date"),
               (xavg("opex_usd") / F.lit(float(price))).alias("limit_rate_bopd")],
    ).where("slope is not null")
    decline, rate, limit = -per_year(F.col("slope")), F.col("current_rate_bopd"), F.col("limit_rate_bopd")
    years = F.datediff("last_date", "first_date") / F.lit(DAYS_PER_YEAR)
    known = fit.withColumn("current_rate_bopd", F.exp(F.col("intercept")) * F.exp(-decline * years))

    def left(value: Column) -> Column:
        return F.when(rate <= limit, F.lit(0.0)).when((decline > 0) & (limit > 0), value)

    return known.select("field", "well", "last_date", "current_rate_bopd", "limit_rate_bopd",
                        left(F.log(rate / limit) / decline).alias("remaining_years"),
                        left(F.lit(DAYS_PER_YEAR) * (rate - limit) / decline).alias("remaining_bbls"))


def well_payout(current: DataFrame, prices: Sequence[int] = SUMMARY_PRICES) -> DataFrame:
    """Whether and when each well has earned back all its cost, at each oil price.

    Daily rows become months first; running cash and everything after it works on those.
    """
    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.col(column).cast("decimal(18,2)")), F.lit(0)).cast("decimal(28,2)")

    monthly = current.groupBy("field", "well", month_text().alias("month")).agg(
        total("net_oil_bopd").alias("oil"), (total("opex_usd") + total("capex_usd")).alias("cost"))
    priced = monthly.withColumn("price_usd_bbl", F.explode(F.array(*[F.lit(p) for p in prices])))
    well = Window.partitionBy("field", "well", "price_usd_bbl")
    cash = F.sum(F.col("oil") * F.col("price_usd_bbl") - F.col("cost")).over(well.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    running = priced.withColumn("cash", cash)
    last_short = F.max(F.when(F.col("cash") < 0, F.col("month"))).over(well)
    paid = running.withColumn("paid", F.coalesce(F.col("month") > last_short, F.lit(True)))
    out = paid.groupBy("field", "well", "price_usd_bbl").agg(
        F.max_by("cash", "month").cast("double").alias("total_cash_usd"),
        F.greatest(F.lit(0.0), -F.min("cash").cast("double")).alias("peak_funding_usd"),
        F.min(F.when(F.col("paid"), F.col("month"))).alias("payout_month"),
        F.sum("cost").cast("double").alias("cost"), F.sum("oil").cast("double").alias("oil"))
    return out.select("field", "well", "price_usd_bbl", "total_cash_usd", "peak_funding_usd", "payout_month",
                      F.when(F.col("oil") > 0, F.col("cost") / F.col("oil")).alias("break_even_usd_bbl"))
