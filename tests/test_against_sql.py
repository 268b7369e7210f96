"""Compare every query that has a SQL equivalent with DuckDB on sample, edge-case and empty data."""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

import pytest

from meteolake.plans import (
    climate,
    heat_maps,
    ingest_health,
    label_audits,
    lake_imports,
    lake_upkeep,
    messages,
    positions,
    repairs,
    revisions,
    rule_backtest,
    sensor_health,
    series,
    view_upkeep,
)
from meteolake.streaming import alerts, episodes, live_views
from tests.support import LARGE_SCALE_CONF, assert_results_equal, run_sql, settings

REFERENCE_SQL = {
    revisions.corrected_daily_stats: revisions.CORRECTED_DAILY_STATS_SQL,
    revisions.faulty_reading_withdrawal: revisions.FAULTY_READING_WITHDRAWAL_SQL,
    messages.decode_measurements: messages.DECODE_MEASUREMENTS_SQL,
    messages.reject_messages: messages.REJECT_MESSAGES_SQL,
    messages.flat_message_recovery: messages.FLAT_MESSAGE_RECOVERY_SQL,
    messages.payload_field_census: messages.PAYLOAD_FIELD_CENSUS_SQL,
    view_upkeep.incremental_daily_refresh: view_upkeep.INCREMENTAL_DAILY_REFRESH_SQL,
    view_upkeep.scheduled_daily_backfill: view_upkeep.SCHEDULED_DAILY_BACKFILL_SQL,
    view_upkeep.daily_stats_upsert: view_upkeep.DAILY_STATS_UPSERT_SQL,
    view_upkeep.view_reconciliation: view_upkeep.VIEW_RECONCILIATION_SQL,
    view_upkeep.merged_batch_speed_view: view_upkeep.MERGED_BATCH_SPEED_VIEW_SQL,
    lake_imports.label_by_boxes: lake_imports.LABEL_BY_BOXES_SQL,
    lake_imports.archive_migration: lake_imports.ARCHIVE_MIGRATION_SQL,
    lake_imports.topic_catch_up: lake_imports.TOPIC_CATCH_UP_SQL,
    lake_upkeep.lake_compaction: lake_upkeep.DATE_MANIFEST_SQL,
    lake_upkeep.lake_retention: lake_upkeep.LAKE_RETENTION_SQL,
    lake_upkeep.lake_relabel: lake_upkeep.LAKE_RELABEL_SQL,
    lake_upkeep.lake_deduplicate: lake_upkeep.LAKE_DEDUPLICATE_SQL,
    lake_upkeep.reading_validation: lake_upkeep.READING_VALIDATION_SQL,
    label_audits.city_spelling_variants: label_audits.CITY_SPELLING_VARIANTS_SQL,
    label_audits.box_list_audit: label_audits.BOX_LIST_AUDIT_SQL,
    repairs.reading_repairs: repairs.READING_REPAIRS_SQL,
    repairs.reading_corrections: repairs.READING_CORRECTIONS_SQL,
    rule_backtest.alert_rule_backtest: rule_backtest.ALERT_RULE_BACKTEST_SQL,
    ingest_health.offset_gaps: ingest_health.OFFSET_GAPS_SQL,
    ingest_health.ingest_stalls: ingest_health.INGEST_STALLS_SQL,
    ingest_health.replayed_batch_audit: ingest_health.REPLAYED_BATCH_AUDIT_SQL,
    ingest_health.ingest_lag_report: ingest_health.INGEST_LAG_REPORT_SQL,
    sensor_health.site_outages: sensor_health.SITE_OUTAGES_SQL,
    sensor_health.site_completeness: sensor_health.SITE_COMPLETENESS_SQL,
    sensor_health.stuck_sensor_runs: sensor_health.STUCK_SENSOR_RUNS_SQL,
    sensor_health.temperature_spikes: sensor_health.TEMPERATURE_SPIKES_SQL,
    sensor_health.neighbour_check: sensor_health.NEIGHBOUR_CHECK_SQL,
    positions.nearest_site_match: positions.NEAREST_SITE_MATCH_SQL,
    positions.merge_wobbling_sites: positions.MERGE_WOBBLING_SITES_SQL,
    series.latest_city_conditions: series.LATEST_CITY_CONDITIONS_SQL,
    series.hourly_city_series: series.HOURLY_CITY_SERIES_SQL,
    series.rolling_hour_temperature: series.ROLLING_HOUR_TEMPERATURE_SQL,
    series.panel_downsample: series.PANEL_DOWNSAMPLE_SQL,
    series.pressure_tendency: series.PRESSURE_TENDENCY_SQL,
    climate.monthly_rollup: climate.MONTHLY_ROLLUP_SQL,
    climate.daily_anomaly: climate.DAILY_ANOMALY_SQL,
    climate.heat_spells: climate.HEAT_SPELLS_SQL,
    climate.hottest_cities: climate.HOTTEST_CITIES_SQL,
    climate.daily_comfort: climate.DAILY_COMFORT_SQL,
    heat_maps.grid_heat_map: heat_maps.GRID_HEAT_MAP_SQL,
    heat_maps.heat_regions: heat_maps.HEAT_REGIONS_SQL,
    live_views.stream_daily_stats: live_views.STREAM_DAILY_STATS_SQL,
    live_views.stream_deduplicate: live_views.STREAM_DEDUPLICATE_SQL,
    live_views.stream_sliding_panel: live_views.STREAM_SLIDING_PANEL_SQL,
    live_views.stream_site_status: live_views.STREAM_SITE_STATUS_SQL,
    live_views.stream_topic_health: live_views.STREAM_TOPIC_HEALTH_SQL,
    alerts.stream_threshold_alerts: alerts.STREAM_THRESHOLD_ALERTS_SQL,
    alerts.stream_history_anomalies: alerts.STREAM_HISTORY_ANOMALIES_SQL,
    episodes.stream_alert_episodes: episodes.STREAM_ALERT_EPISODES_SQL,
}

# Nondeterministic columns, which are only checked for nulls.
UNCHECKED_COLUMNS = {
    lake_upkeep.lake_compaction: "file_count",
}

# Queries that switch execution strategy for large join inputs or skewed groups.
SIZE_AWARE_JOBS = [
    lake_imports.label_by_boxes,
    lake_imports.archive_migration,
    lake_imports.topic_catch_up,
    view_upkeep.incremental_daily_refresh,
    lake_upkeep.lake_relabel,
    label_audits.box_list_audit,
    repairs.reading_repairs,
    revisions.faulty_reading_withdrawal,
    ingest_health.ingest_lag_report,
    sensor_health.neighbour_check,
    positions.nearest_site_match,
    positions.merge_wobbling_sites,
    heat_maps.heat_regions,
    live_views.stream_daily_stats,
    alerts.stream_threshold_alerts,
    alerts.stream_history_anomalies,
    episodes.stream_alert_episodes,
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run a test's selected queries concurrently, since no single query saturates the cores."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    @functools.cache
    def run_selected_queries(test_func, data_dir):
        cases = [item for item in request.session.items if item.function is test_func]
        queries = [case.callspec.params["query"] for case in cases]
        with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
            return {query: pool.submit(run_query, query, data_dir) for query in queries}

    return run_selected_queries


@pytest.fixture
def compare(request, results, query):
    """Provide a function that checks the query against its reference SQL and returns the result."""

    def assert_matches_reference(data_dir):
        result = results(request.function, data_dir)[query].result()
        if column := UNCHECKED_COLUMNS.get(query):
            assert result[column].null_count == 0
            result = result.drop_columns(column)
        assert_results_equal(result, run_sql(data_dir, REFERENCE_SQL[query]))
        return result

    return assert_matches_reference


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(compare, sample_dir):
    compare(sample_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(compare, odd_dir):
    assert compare(odd_dir).num_rows


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_empty_tables(compare, empty_dir):
    compare(empty_dir)


@pytest.mark.parametrize("query", SIZE_AWARE_JOBS)
def test_matches_sql_with_large_scale_config(spark, compare, odd_dir):
    with settings(spark, LARGE_SCALE_CONF):
        compare(odd_dir)
