"""Monthly sums per well that follow every batch of reports.

The sums are counts and exact decimal totals, from which the published measures follow:
a mean is a total over its count of non-NULL values, and a total is NULL while that count
is 0. Each batch adds a new version of the well-months that it touches. ``received``, the
number of reports known for the well-month by then, tells versions apart: the newest has
seen the most reports, and versions that have seen equally many are equal. Many batches can
be added in one run. Only the last version that a run adds can be the newest, so it is
marked, and readers of the newest leave out all others before they compare versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, StringType, StructType

from petroframe.operators.monthly import summary_from_rollup
from petroframe.operators.ranking import top_k
from petroframe.operators.tasks import deal

MEASURES = ("gross_production_bopd", "net_oil_bopd", "water_cut_pct", "gas_production_mscf_d", "opex_usd", "capex_usd",
            "lifting_cost_usd_bbl", "downtime_hours")
#: Measures that the field totals add up.
FIELD_MEASURES = ("net_oil_bopd", "opex_usd", "capex_usd", "downtime_hours")
TOTAL_TYPE = DecimalType(28, 2)


def _counts(measures: Sequence[str]) -> list[str]:
    return ["well_days", "downtime_events", *[f"n_{c}" for c in measures]]


def _totals(measures: Sequence[str]) -> list[str]:
    return [f"s_{c}" for c in measures]


def sums_schema(measures: Sequence[str] = MEASURES) -> StructType:
    """Columns of the stored sums; ``batch`` names the batch after which they hold.

    ``last_of_run`` tells whether no later batch of the same run touched the well-month.
    """
    out = StructType()
    for c in ("field", "well", "batch"):
        out = out.add(c, StringType())
    for c in ("received", *_counts(measures)):
        out = out.add(c, LongType())
    for c in _totals(measures):
        out = out.add(c, TOTAL_TYPE)
    return out.add("last_of_run", BooleanType()).add("month", StringType())


def _parts(measures: Sequence[str], prefix: str = "") -> dict[str, Column]:
    """What one report adds to each sum: nothing if the report is NULL."""
    counts = {
        "well_days": F.col(f"{prefix}report_id").isNotNull(),
        "downtime_events": F.col(f"{prefix}downtime_hours") > 0,
        **{f"n_{c}": F.col(prefix + c).isNotNull() for c in measures},
    }
    parts = {name: holds.cast("long") for name, holds in counts.items()}
    parts |= {f"s_{c}": F.col(prefix + c).cast(TOTAL_TYPE) for c in measures}
    return {name: F.coalesce(part, F.lit(0)) for name, part in parts.items()}


def month_sums(known: DataFrame, new: DataFrame, n_new: int, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sums of each well-month after every batch of ``new`` that touches it.

    ``known`` holds all earlier reports of these well-months, and may hold others, which
    change nothing. ``measures`` must name downtime_hours. A report replaces the
    version before it only if it is newer, so it adds the difference between the two, and
    a running sum over batches gives every state without building any of them again.
    Reports are dealt over tasks by well-month once, for about ``n_new`` new ones, and
    every step happens in place.
    """
    columns = ["field", "well", "date", "month", "report_id", "reported_at", *measures]
    reports = new.select(*columns, "batch").union(known.select(*columns, F.lit(None).cast("string")))
    reports = deal(reports, n_new, "well", "month").distinct()
    before = Window.partitionBy("well", "month", "date").orderBy(F.col("batch").asc_nulls_first(), "reported_at", "report_id")
    newest = F.max(F.struct("reported_at", "report_id", *measures)).over(before.rowsBetween(Window.unboundedPreceding, -1))
    replaces = F.col("_old").isNull() | (
        F.struct("reported_at", "report_id") > F.struct("_old.reported_at", "_old.report_id"))
    old = _parts(measures, "_old.")
    differences = reports.withColumn("_old", newest).select(
        "field", "well", "month", "batch", F.lit(1).cast("long").alias("received"),
        *[F.when(replaces, part - old[name]).otherwise(0).alias(name) for name, part in _parts(measures).items()])
    names = ("received", *_counts(measures), *_totals(measures))
    per_batch = differences.groupBy("field", "well", "month", "batch").agg(*[F.sum(c).alias(c) for c in names])
    batches = Window.partitionBy("field", "well", "month").orderBy(F.col("batch").asc_nulls_first())
    so_far = batches.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = per_batch.select("field", "well", "month", "batch", *[F.sum(c).over(so_far).alias(c) for c in names],
                            F.lead("batch").over(batches).isNull().alias("last_of_run"))
    return sums.where("batch is not null").select(*[F.col(f.name).cast(f.dataType) for f in sums_schema(measures)])


def reports_of_months(reports: DataFrame, touched: DataFrame) -> DataFrame:
    """``reports`` of the well-months in ``touched``, and a few others.

    Well-months are told apart by one of 2^24 bits, kept as 2^18 numbers. However many there
    are, that is small enough to send to every task, so reports are not shuffled for it.
    """
    key = F.xxhash64("well", "month")
    place, bit = F.shiftrightunsigned(key, 64 - 18), key.bitwiseAND(63)
    marks = touched.select(place.alias("_place"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")).alias("_bit"))
    marks = marks.groupBy("_place").agg(F.bit_or("_bit").alias("_bits"))
    found = reports.join(F.broadcast(marks), place == F.col("_place"))
    return found.where(F.getbit("_bits", bit.cast("int")) == 1).select(*reports.columns)


def newest_sums(sums: DataFrame) -> DataFrame:
    """The newest version of each well-month."""
    return top_k(sums.drop("last_of_run"), ["well", "month"], [F.desc("received")], 1).drop("rank")


def _total(measure: str) -> Column:
    return F.when(F.col(f"n_{measure}") > 0, F.col(f"s_{measure}").cast("double"))


def _mean(measure: str) -> Column:
    return F.try_divide(F.col(f"s_{measure}").cast("double"), F.col(f"n_{measure}").cast("double"))


def rollup_from_sums(sums: DataFrame) -> DataFrame:
    """Unrounded monthly measures per well, as ``monthly.monthly_rollup`` gives them."""
    return sums.select(
        "field",
        "well",
        "month",
        F.col("well_days").alias("days_in_month"),
        _mean("gross_production_bopd").alias("avg_gross_bopd"),
        _mean("net_oil_bopd").alias("avg_net_oil_bopd"),
        _total("net_oil_bopd").alias("total_net_oil_bbls"),
        _mean("water_cut_pct").alias("avg_water_cut_pct"),
        _mean("gas_production_mscf_d").alias("avg_gas_mscf_d"),
        _total("opex_usd").alias("total_opex_usd"),
        _total("capex_usd").alias("total_capex_usd"),
        _mean("lifting_cost_usd_bbl").alias("avg_lifting_cost"),
        _total("downtime_hours").cast("long").alias("total_downtime_hours"),
        "downtime_events",
    )


def summary_from_sums(sums: DataFrame) -> DataFrame:
    """The monthly summary per well, as ``monthly.monthly_summary`` gives it."""
    return summary_from_rollup(rollup_from_sums(sums))


def field_totals(sums: DataFrame) -> DataFrame:
    """Wells, well-days, oil, costs and downtime per field over all months."""
    names = [*_counts(FIELD_MEASURES), *_totals(FIELD_MEASURES)]
    wells = sums.groupBy("field", "well").agg(*[F.sum(c).alias(c) for c in names])
    fields = wells.groupBy("field").agg(F.count("*").alias("wells"), *[F.sum(c).alias(c) for c in names])
    return fields.select(
        "field",
        "wells",
        "well_days",
        _total("net_oil_bopd").alias("total_net_oil_bbls"),
        _total("opex_usd").alias("total_opex_usd"),
        _total("capex_usd").alias("total_capex_usd"),
        _total("downtime_hours").cast("long").alias("total_downtime_hours"),
    )
