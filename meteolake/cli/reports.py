"""Registry of read-only report queries, keyed by name."""

from __future__ import annotations

import inspect
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meteolake.models import (
    calibration,
    change_points,
    climate_types,
    clipping,
    daily_cycle,
    faults,
    feels_like,
    forecast,
    stand_ins,
)
from meteolake.plans import (
    batch_layer,
    climate,
    dashboard,
    estimates,
    heat_maps,
    ingest_health,
    label_audits,
    lake_imports,
    messages,
    positions,
    previews,
    repairs,
    rule_backtest,
    sensor_health,
    series,
    view_upkeep,
)

REPORTS = {
    query.__name__: query
    for query in (
        dashboard.daily_report,
        dashboard.daily_sample,
        dashboard.daily_row_count,
        dashboard.recent_temperature_panel,
        dashboard.reading_count,
        dashboard.reading_city_coverage,
        previews.job_input_preview,
        batch_layer.daily_stats_local_zone,
        batch_layer.topic_daily_stats,
        view_upkeep.view_reconciliation,
        view_upkeep.merged_batch_speed_view,
        messages.decode_measurements,
        messages.flat_message_recovery,
        messages.payload_field_census,
        lake_imports.label_by_boxes,
        label_audits.city_spelling_variants,
        label_audits.box_list_audit,
        repairs.reading_corrections,
        rule_backtest.alert_rule_backtest,
        ingest_health.offset_gaps,
        ingest_health.ingest_stalls,
        ingest_health.replayed_batch_audit,
        ingest_health.ingest_lag_report,
        sensor_health.site_outages,
        sensor_health.site_completeness,
        sensor_health.stuck_sensor_runs,
        sensor_health.temperature_spikes,
        sensor_health.neighbour_check,
        positions.nearest_site_match,
        positions.merge_wobbling_sites,
        series.latest_city_conditions,
        series.hourly_city_series,
        series.rolling_hour_temperature,
        series.panel_downsample,
        series.pressure_tendency,
        climate.monthly_rollup,
        climate.daily_anomaly,
        climate.heat_spells,
        climate.hottest_cities,
        climate.daily_comfort,
        heat_maps.grid_heat_map,
        heat_maps.heat_regions,
        estimates.approx_temperature_quantiles,
        estimates.approx_active_sites,
        estimates.approx_heavy_sites,
        clipping.clipped_daily_means,
        calibration.sensor_bias_calibration,
        change_points.sensor_change_points,
        daily_cycle.daily_cycle_fit,
        feels_like.feels_like_model,
        forecast.next_day_forecast,
        climate_types.city_climate_clusters,
        faults.sensor_fault_classifier,
        stand_ins.silent_site_estimates,
    )
}


def format_report_list() -> str:
    """Format each report's name and docstring summary for the CLI help."""
    summaries = {
        name: inspect.getdoc(query).partition("\n")[0]
        for name, query in REPORTS.items()
    }
    return "reports:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in summaries.items()
    )


def run(
    spark: SparkSession,
    name: str,
    data_dir: str,
    now: datetime | None,
    zone: str | None,
) -> DataFrame:
    """Run the named report as of ``now``. Models train on earlier data and score the rest."""
    now = (now or datetime.now(UTC)).astimezone(UTC)
    candidate_kwargs = {
        "now": now,
        "learn_before": now,
        "first_day": now.date(),
        "zone": zone,
    }
    report_params = inspect.signature(REPORTS[name]).parameters
    kwargs = {
        key: value
        for key, value in candidate_kwargs.items()
        if value and key in report_params
    }
    return REPORTS[name](spark, data_dir, **kwargs)
