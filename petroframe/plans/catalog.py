"""Every job by name, for the command line and for scheduling tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from petroframe.plans import exports, fields, incremental, readings, reviews, volumes, wells

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "load_daily_reports": exports.load_daily_reports_job,
    "production_analytics": exports.production_analytics_job,
    "daily_current": wells.daily_current_job,
    "validate_daily_reports": exports.validate_daily_reports_job,
    "derive_daily_production": exports.derive_daily_production_job,
    "monthly_summary": exports.monthly_summary_job,
    "production_stats": wells.production_stats_job,
    "bi_dataset_export": exports.bi_dataset_export_job,
    "dashboard_kpi_cards": wells.dashboard_kpi_cards_job,
    "monthly_production": wells.monthly_production_job,
    "decline_analysis": wells.decline_analysis_job,
    "lifting_costs": wells.lifting_costs_job,
    "revenue_forecast": wells.revenue_forecast_job,
    "downtime_analysis": wells.downtime_analysis_job,
    "downtime_causes": wells.downtime_causes_job,
    "well_kpis": wells.well_kpis_job,
    "headline_kpis": wells.headline_kpis_job,
    "monthly_rollup": wells.monthly_rollup_job,
    "attributed_downtime": wells.attributed_downtime_job,
    "volume_monthly_summary": exports.volume_monthly_summary_job,
    "rolling_oil_mean": volumes.rolling_oil_mean_job,
    "decline_chart_data": volumes.decline_chart_data_job,
    "downtime_days": volumes.downtime_days_job,
    "period_findings": volumes.period_findings_job,
    "opex_baseline": volumes.opex_baseline_job,
    "cost_water_series": volumes.cost_water_series_job,
    "opex_vs_benchmark": volumes.opex_vs_benchmark_job,
    "coverage": wells.coverage_job,
    "first_days_per_field": volumes.first_days_per_field_job,
    "field_calendar": fields.field_calendar_job,
    "elapsed_time": fields.elapsed_time_job,
    "decline_baseline": fields.decline_baseline_job,
    "water_cut_baseline": fields.water_cut_baseline_job,
    "gor_baseline": fields.gor_baseline_job,
    "expected_profile": fields.expected_profile_job,
    "clamp_readings": readings.clamp_readings_job,
    "derate_for_downtime": readings.derate_for_downtime_job,
    "net_oil_rates": wells.net_oil_rates_job,
    "associated_gas": wells.associated_gas_job,
    "daily_lifting_cost": wells.daily_lifting_cost_job,
    "metric_series": wells.metric_series_job,
    "revenue_scenario_series": wells.revenue_scenario_series_job,
    "lifting_cost_vs_benchmark": wells.lifting_cost_vs_benchmark_job,
    "load_monthly_summary": exports.load_monthly_summary_job,
    "write_csv_export": exports.write_csv_export_job,
    "validate_field_readings": exports.validate_field_readings_job,
    "field_monthly_production": wells.field_monthly_production_job,
    "operator_monthly_totals": wells.operator_monthly_totals_job,
    "production_vs_baseline": fields.production_vs_baseline_job,
    "report_quality_audit": exports.report_quality_audit_job,
    "missing_report_days": exports.missing_report_days_job,
    "top_deferred_wells": wells.top_deferred_wells_job,
    "top_lifting_cost_wells": wells.top_lifting_cost_wells_job,
    "downtime_cause_summary": wells.downtime_cause_summary_job,
    "capex_activity": wells.capex_activity_job,
    "cumulative_production": wells.cumulative_production_job,
    "decline_fit": wells.decline_fit_job,
    "decline_forecast": wells.decline_forecast_job,
    "opex_water_cut_fit": volumes.opex_water_cut_fit_job,
    "lifting_cost_quantiles": wells.lifting_cost_quantiles_job,
    "approx_active_wells": wells.approx_active_wells_job,
    "readings_monthly_summary": readings.readings_monthly_summary_job,
    "field_decline_fit": fields.field_decline_fit_job,
    "well_water_cut_trend": fields.well_water_cut_trend_job,
    "restatement_history": reviews.restatement_history_job,
    "outage_episodes": reviews.outage_episodes_job,
    "allocate_field_production": reviews.allocate_field_production_job,
    "workover_payback": reviews.workover_payback_job,
    "economic_life": reviews.economic_life_job,
    "well_payout": reviews.well_payout_job,
    "fill_report_gaps": reviews.fill_report_gaps_job,
    "decline_regimes": reviews.decline_regimes_job,
    "hyperbolic_decline_fit": reviews.hyperbolic_decline_fit_job,
    "outlying_readings": readings.outlying_readings_job,
    "production_change_drivers": readings.production_change_drivers_job,
    "merge_daily_corrections": incremental.merge_daily_corrections_job,
    "refresh_monthly_summary": incremental.refresh_monthly_summary_job,
}
