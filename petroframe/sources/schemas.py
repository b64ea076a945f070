"""Declared schemas of the input tables and of the tables the jobs store."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, D, I, L, B = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType()

# Daily production reports: one submission per row.
DAILY_REPORTS = _schema(
    ("report_id", L),
    ("date", DateType()),
    ("field", S),
    ("well", S),
    ("block", S),
    ("operator", S),
    ("gross_production_bopd", D),
    ("water_cut_pct", D),
    ("net_oil_bopd", D),
    ("gas_production_mscf_d", D),
    ("gor_scf_bbl", D),
    ("opex_usd", D),
    ("capex_usd", D),
    ("lifting_cost_usd_bbl", D),
    ("downtime_hours", I),
    ("downtime_cause", S),
    ("capex_description", S),
    ("reported_at", TimestampType()),
)

# Daily field measurements before derivation.
FIELD_READINGS = _schema(
    ("date", DateType()),
    ("field", S),
    ("block", S),
    ("operator", S),
    ("potential_gross_bopd", D),
    ("water_cut", D),
    ("gor_scf_bbl", D),
    ("opex_usd", D),
    ("capex_usd", D),
    ("downtime_hours", I),
    ("downtime_cause", S),
)

# Compact daily field volumes.
FIELD_VOLUMES = _schema(
    ("date", DateType()),
    ("field", S),
    ("oil_bbl", L),
    ("gas_mmscf", D),
    ("water_cut_pct", D),
    ("opex_per_bbl", D),
    ("downtime", B),
)

# One row per field with its decline-curve parameters.
OIL_FIELDS = _schema(
    ("field", S),
    ("field_name", S),
    ("block", S),
    ("operator", S),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("initial_bopd", D),
    ("annual_decline", D),
    ("initial_water_cut", D),
    ("water_cut_per_year", D),
    ("initial_gor", D),
    ("gor_growth_per_year", D),
)

# Derived daily production, as written from field readings.
DERIVED_DAILY = _schema(
    ("date", DateType()),
    ("field", S),
    ("block", S),
    ("operator", S),
    ("gross_production_bopd", D),
    ("water_cut_pct", D),
    ("net_oil_bopd", D),
    ("gas_production_mscf_d", D),
    ("gor_scf_bbl", D),
    ("opex_usd", D),
    ("capex_usd", D),
    ("lifting_cost_usd_bbl", D),
    ("downtime_hours", I),
    ("downtime_cause", S),
    ("capex_description", S),
)

# Stored monthly summary per well; month is 'yyyy-MM' text.
MONTHLY_SUMMARY = _schema(
    ("field", S),
    ("well", S),
    ("month", S),
    ("days_in_month", L),
    ("avg_gross_bopd", D),
    ("avg_net_oil_bopd", D),
    ("total_net_oil_bbls", D),
    ("avg_water_cut_pct", D),
    ("avg_gas_mscf_d", D),
    ("total_opex_usd", D),
    ("total_capex_usd", D),
    ("avg_lifting_cost", D),
    ("total_downtime_hours", L),
    ("downtime_events", L),
    ("revenue_usd_75bbl", D),
    ("revenue_usd_85bbl", D),
    ("revenue_usd_95bbl", D),
    ("production_deferred_bbls", D),
)

# Flat daily dataset for BI tools.
BI_DATASET = _schema(
    ("date", DateType()),
    ("field", S),
    ("block", S),
    ("well", S),
    ("gross_production_bopd", D),
    ("net_oil_bopd", D),
    ("water_cut_pct", D),
    ("gas_production_mscf_d", D),
    ("gor_scf_bbl", D),
    ("opex_usd", D),
    ("capex_usd", D),
    ("lifting_cost_usd_bbl", D),
    ("downtime_hours", I),
    ("downtime_cause", S),
    ("revenue_usd_75bbl", D),
    ("revenue_usd_85bbl", D),
    ("revenue_usd_95bbl", D),
)

# Monthly field totals from compact daily volumes; month is the first day.
VOLUME_MONTHLY = _schema(
    ("field", S),
    ("month", DateType()),
    ("total_oil_bbl", L),
    ("total_gas_mmscf", D),
    ("avg_water_cut", D),
    ("avg_opex_per_bbl", D),
    ("downtime_days", L),
    ("production_days", L),
    ("revenue_70", L),
    ("revenue_80", L),
    ("revenue_90", L),
)

REASONS = ArrayType(S, True)

TABLES = {
    "daily_production": DAILY_REPORTS,
    "field_readings": FIELD_READINGS,
    "field_volumes": FIELD_VOLUMES,
    "oil_fields": OIL_FIELDS,
}
