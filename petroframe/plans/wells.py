"""Jobs over the daily production reports of wells.

All of them start from the current version of each well-day (see
``operators.current``), except where a job is about the raw submissions
themselves. Monthly reports start from the stored monthly summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroframe.functions.numeric import xavg, xsum
from petroframe.functions.text import blank_to_null
from petroframe.operators import (
    current as cur,
    downtime,
    fits,
    monthly,
    portfolio,
    reports,
    trends,
)
from petroframe.operators.derive import associated_gas, lifting_cost
from petroframe.operators.ranking import top_k
from petroframe.sources import storage, tables


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily reports (newest version per well-day) read from ``data_dir``."""
    return cur.current_reports(tables.daily_reports(spark, data_dir))


def stored_monthly(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """The monthly summary per well, as it is stored (2-dp values).

    Pass ``current`` if the current reports are at hand; else they are read from ``data_dir``.
    """
    return monthly.monthly_summary(current_rows(spark, data_dir) if current is None else current)


def production_analytics(daily: DataFrame, monthly_table: DataFrame | None = None,
                         current: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven classic production reports by name, as lazy DataFrames.

    Six of them read the monthly summary. When it is not given it is built
    from the current reports and checkpointed once into the session's
    checkpoint folder, so the six reports read stored rows instead of each
    re-running the daily roll-up. Likewise, pass ``current`` if the current
    reports are at hand; else they are picked from ``daily``.
    """
    if current is None:
        current = cur.current_reports(daily)
    if monthly_table is None:
        storage.shared_dir(daily.sparkSession)
        monthly_table = monthly.monthly_summary(current).checkpoint()
    return {
        "monthly_production": reports.monthly_production(monthly_table),
        "decline_analysis": trends.decline_analysis(monthly_table),
        "lifting_costs": reports.lifting_costs(monthly_table),
        "revenue_forecast": reports.revenue_forecast(monthly_table),
        "downtime_analysis": reports.downtime_analysis(monthly_table),
        "downtime_causes": downtime.downtime_causes(current),
        "well_kpis": reports.well_kpis(monthly_table),
    }


def daily_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current report per well and day, all 18 columns unchanged."""
    return current_rows(spark, data_dir)


def monthly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded monthly measures per well."""
    return monthly.monthly_rollup(current_rows(spark, data_dir))


def production_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-weighted mean rates, downtime days and capex days per well."""
    return portfolio.production_stats(current_rows(spark, data_dir))


def coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported days and months and the first and last date per well."""
    return portfolio.coverage(current_rows(spark, data_dir))


def monthly_production_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rates, net barrels and water cut per well, rounded for reporting."""
    return reports.monthly_production(stored_monthly(spark, data_dir))


def decline_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each well's mean net oil rate."""
    return trends.decline_analysis(stored_monthly(spark, data_dir))


def lifting_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean lifting cost and operating, capital and total cost per well."""
    return reports.lifting_costs(stored_monthly(spark, data_dir))


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well's monthly net oil repriced at 75, 85 and 95 USD against its costs."""
    return reports.revenue_forecast(stored_monthly(spark, data_dir))


def downtime_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly downtime events, hours, deferred barrels and their value at 85 USD per well."""
    return reports.downtime_analysis(stored_monthly(spark, data_dir))


def well_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period KPIs per well from its monthly rows, rounded for reporting."""
    return reports.well_kpis(stored_monthly(spark, data_dir))


def headline_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight unrounded dashboard KPIs per well."""
    return reports.headline_kpis(stored_monthly(spark, data_dir))


def dashboard_kpi_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard KPIs per well as eight formatted display cards."""
    return reports.kpi_cards(reports.headline_kpis(stored_monthly(spark, data_dir)))


def metric_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long monthly series per well behind the production, financial and downtime charts."""
    return reports.metric_series(stored_monthly(spark, data_dir))


def revenue_scenario_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per well at each scenario price, in USD and millions of USD."""
    return reports.scenario_series(stored_monthly(spark, data_dir))


def lifting_cost_vs_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lifting cost per well beside the 20 USD per barrel benchmark."""
    return reports.cost_vs_benchmark(stored_monthly(spark, data_dir), "avg_lifting_cost")


def cumulative_production_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running cumulative net oil per well by month."""
    m = stored_monthly(spark, data_dir).select("field", "well", "month", "total_net_oil_bbls")
    return trends.running_total(m, "total_net_oil_bbls", ["well"], "month", "cum_net_oil_bbls")


def attributed_downtime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current well-days with downtime that carry a stated cause."""
    return downtime.attributed_downtime(current_rows(spark, data_dir)).select(
        "field", "well", "date", "downtime_hours", "downtime_cause"
    )


def downtime_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downtime per field and exact cause text, largest total first."""
    return downtime.downtime_causes(current_rows(spark, data_dir))


def downtime_cause_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio-wide downtime per cause, robust to case, edge spaces and accent forms."""
    return downtime.downtime_cause_summary(current_rows(spark, data_dir))


def field_monthly_production_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly field totals across all wells."""
    return portfolio.field_monthly_production(current_rows(spark, data_dir))


def operator_monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per operating company, with net oil revenue at 85 USD."""
    return portfolio.operator_monthly_totals(current_rows(spark, data_dir))


def capex_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly capital-spend days, wells, spend and described days per field."""
    return portfolio.capex_activity(current_rows(spark, data_dir))


def net_oil_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported net oil beside gross x (1 - water cut / 100), recomputed."""
    c = current_rows(spark, data_dir)
    computed = F.col("gross_production_bopd") * (F.lit(1.0) - F.col("water_cut_pct") / F.lit(100.0))
    return c.select("field", "well", "date", "gross_production_bopd", "water_cut_pct", "net_oil_bopd",
                    computed.alias("computed_net_oil_bopd"))


def associated_gas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported gas beside net oil x GOR / 1000, recomputed (Mscf/d)."""
    c = current_rows(spark, data_dir)
    return c.select("field", "well", "date", "net_oil_bopd", "gor_scf_bbl", "gas_production_mscf_d",
                    associated_gas(F.col("net_oil_bopd"), F.col("gor_scf_bbl")).alias("computed_gas_mscf_d"))


def daily_lifting_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported lifting cost beside opex / net oil, recomputed (0 without oil)."""
    c = current_rows(spark, data_dir)
    return c.select("field", "well", "date", "opex_usd", "net_oil_bopd", "lifting_cost_usd_bbl",
                    lifting_cost(F.col("opex_usd"), F.col("net_oil_bopd")).alias("computed_lifting_cost"))


def top_deferred_wells_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` wells with the most deferred production in each field."""
    per_well = stored_monthly(spark, data_dir).groupBy("field", "well").agg(
        xsum("production_deferred_bbls").alias("deferred_bbls")
    )
    ranked = top_k(per_well, ["field"], [F.col("deferred_bbls").desc_nulls_last(), F.col("well").asc()], k)
    return ranked.select("field", F.col("rank").cast("int"), "well", "deferred_bbls")


def top_lifting_cost_wells_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` wells with the highest mean monthly lifting cost in each field."""
    per_well = (
        stored_monthly(spark, data_dir)
        .groupBy("field", "well")
        .agg(xavg("avg_lifting_cost").alias("avg_lifting_cost_usd_bbl"))
        .where(F.col("avg_lifting_cost_usd_bbl").isNotNull())
    )
    ranked = top_k(per_well, ["field"], [F.col("avg_lifting_cost_usd_bbl").desc(), F.col("well").asc()], k)
    return ranked.select(
        "field",
        F.col("rank").cast("int"),
        "well",
        "avg_lifting_cost_usd_bbl",
        (F.col("avg_lifting_cost_usd_bbl") > F.lit(reports.BENCHMARK_USD_BBL)).alias("above_benchmark"),
    )


def decline_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential decline fitted to each well's positive daily net oil rates."""
    return fits.decline_fit(current_rows(spark, data_dir))


def decline_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve 30-day forecast steps per well from its exponential decline fit."""
    return fits.decline_forecast(current_rows(spark, data_dir))


def lifting_cost_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily lifting cost per field.

    ``percentile_approx`` keeps a mergeable sketch per task, so a field with
    a large share of all rows is summarised map-side like any other.
    """
    c = current_rows(spark, data_dir).where(F.col("lifting_cost_usd_bbl").isNotNull())
    q = F.percentile_approx("lifting_cost_usd_bbl", [0.5, 0.9], 1000)
    out = c.groupBy("field").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return out.select("field", "n_values", F.col("_q")[0].alias("p50_lifting_cost"),
                      F.col("_q")[1].alias("p90_lifting_cost"))


def approx_active_wells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting wells per field and month, within the allowed error.

    A field has few wells, so there are many (field, month) groups with small
    counts. A HyperLogLog++ sketch at 1% error is about 16 KB per group,
    larger than the rows it summarises, in memory and in the shuffle. Counting
    exactly in two levels is cheaper here and has no error: distinct
    (field, month, well) rows are combined map-side first (keyed by well, so
    a large field is spread over many tasks), then counted per field-month.
    """
    d = tables.daily_reports(spark, data_dir)
    well_months = d.select("field", monthly.month_text().alias("month"), "well").distinct()
    return well_months.groupBy("field", "month").agg(F.count(F.lit(1)).alias("active_wells"))


def bi_dataset(current: DataFrame, prices=monthly.SUMMARY_PRICES) -> DataFrame:
    """The flat daily dataset for BI tools, with unrounded revenue per price."""
    base = current.select(
        "date", "field", "block", "well", "gross_production_bopd", "net_oil_bopd", "water_cut_pct",
        "gas_production_mscf_d", "gor_scf_bbl", "opex_usd", "capex_usd", "lifting_cost_usd_bbl",
        "downtime_hours", blank_to_null("downtime_cause").alias("downtime_cause"),
    )
    return monthly.revenue_scenarios(base, "net_oil_bopd", prices)
