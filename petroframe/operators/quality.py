"""Data-quality checks: physical-limit validation, resend and correction
counts, and days without a report."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroframe.operators.tasks import deal

Rule = tuple[str, Callable[[], Column]]


def _outside(c: str, lo: float, hi: float) -> Callable[[], Column]:
    return lambda: (F.col(c) < lo) | (F.col(c) > hi)


def _negative(*cols: str) -> Callable[[], Column]:
    def cond() -> Column:
        out = F.col(cols[0]) < 0
        for c in cols[1:]:
            out = out | (F.col(c) < 0)
        return out

    return cond


# Physical-limit rules for daily reports, in reporting order: (code, failing condition).
DAILY_RULES: tuple[Rule, ...] = (
    ("negative_gross", _negative("gross_production_bopd")),
    ("negative_net", _negative("net_oil_bopd")),
    ("water_cut_range", _outside("water_cut_pct", 0, 100)),
    ("downtime_range", _outside("downtime_hours", 0, 24)),
    ("negative_cost", _negative("opex_usd", "capex_usd")),
)

# Physical-limit rules for raw field readings, in reporting order.
READING_RULES: tuple[Rule, ...] = (
    ("negative_potential", _negative("potential_gross_bopd")),
    ("water_cut_range", _outside("water_cut", 0, 1)),
    ("downtime_range", _outside("downtime_hours", 0, 24)),
    ("negative_cost", _negative("opex_usd", "capex_usd")),
)

# Measures of a daily report that may be missing.
DAILY_MEASURES = (
    "gross_production_bopd",
    "water_cut_pct",
    "net_oil_bopd",
    "gas_production_mscf_d",
    "gor_scf_bbl",
    "opex_usd",
    "capex_usd",
    "lifting_cost_usd_bbl",
)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Codes of the failed rules in rule order; a NULL value fails no rule."""
    codes = F.array(*[F.when(cond(), F.lit(code)) for code, cond in rules])
    return F.filter(codes, lambda c: c.isNotNull())


def validate(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``valid`` and the array of failed rule ``reasons``."""
    return df.select(*keep, failed_rules(rules).alias("reasons")).select(
        *keep, (F.size("reasons") == 0).alias("valid"), "reasons"
    )


def utc_day(ts: str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def arrived_late(date: str = "date", ts: str = "reported_at", days: int = 2) -> Column:
    """True when the report came at or after 00:00 UTC of ``days`` after its date."""
    return F.unix_seconds(F.col(ts)) >= F.unix_date(F.date_add(F.col(date), days)).cast("long") * F.lit(86400)


def report_quality_audit(daily: DataFrame) -> DataFrame:
    """Per-field counts of resends, corrections, late and incomplete reports.

    Three aggregation levels: report (copies collapse), well-day
    (corrections), field. Well-days are dealt over tasks once, as a few narrow
    columns, and the first two levels follow in place. Fields combine map-side,
    so a large one sends one partial row per task.
    """
    has_null = F.greatest(*[F.col(c).isNull() for c in DAILY_MEASURES])
    rows = daily.select("field", "well", "date", "report_id", arrived_late().alias("late"), has_null.alias("has_null"))
    reports = deal(rows, daily.count(), "well", "date").groupBy("field", "well", "date", "report_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("late").alias("late"),
        F.max("has_null").alias("has_null"),
    )
    well_days = reports.groupBy("field", "well", "date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if("late").alias("late"),
        F.count_if("has_null").alias("has_null"),
    )
    out = well_days.groupBy("field").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("reports").cast("long").alias("n_reports"),
        F.count(F.lit(1)).alias("well_days"),
        F.count_if(F.col("reports") >= 2).alias("corrected_well_days"),
        F.sum("late").cast("long").alias("late_reports"),
        F.sum("has_null").cast("long").alias("null_measure_reports"),
    )
    return out.select(
        "field",
        "n_rows",
        "n_reports",
        (F.col("n_rows") - F.col("n_reports")).alias("resent_rows"),
        "well_days",
        "corrected_well_days",
        "late_reports",
        "null_measure_reports",
    )


def missing_report_days(daily: DataFrame, series: Sequence[str] = ("field", "well")) -> DataFrame:
    """Days strictly inside a well's reported span that have no row.

    Each well's distinct dates are sorted once; a jump of more than one day
    to the next date yields the days in between. Only missing days are generated, so
    the output never materialises a full calendar.
    """
    w = Window.partitionBy(*series).orderBy("date")
    # Reported days first collapse map-side, so repeated reports of one day
    # never reach the per-well sort.
    gaps = (
        daily.select(*series, "date")
        .distinct()
        .withColumn("_next", F.lead("date").over(w))
        .where(F.datediff("_next", "date") > 1)
    )
    return gaps.select(
        *series, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date")
    )
