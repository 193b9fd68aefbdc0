"""Tests comparing the metric sample, scheduler event and alert queries with their reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from stockyard.queries import alerts, alerts_sql, metrics, metrics_sql
from tests.support import assert_approx_matches_sql, assert_matches_sql, database, rows

CASES = {
    metrics.relabel_series: metrics_sql.RELABELLED_SERIES,
    metrics.select_series: metrics_sql.SELECTED_SAMPLES,
    metrics.samples_at_steps: metrics_sql.LATEST_SAMPLES,
    metrics.counter_rate: metrics_sql.RATES,
    metrics.counter_increase: metrics_sql.INCREASES,
    metrics.instant_rate: metrics_sql.INSTANT_RATES,
    metrics.aggregate_by_labels: metrics_sql.TOTALS_BY_JOB,
    metrics.combine_series: metrics_sql.RESOURCE_USAGE,
    metrics.stale_containers: metrics_sql.STALE_CONTAINERS,
    metrics.series_summary: metrics_sql.SERIES_SUMMARIES,
    metrics.web_traffic_panels: metrics_sql.WEB_PANELS,
    metrics.target_availability: metrics_sql.AVAILABILITY,
    metrics.disk_fill_forecast: metrics_sql.DISK_TRENDS,
    metrics.map_statsd_names: metrics_sql.MAPPED_EVENTS,
    metrics.map_statsd_names_short: metrics_sql.MAPPED_NAMES,
    metrics.statsd_export: metrics_sql.EXPORTED_SERIES,
    metrics.task_outcome_report: metrics_sql.TASK_OUTCOMES,
    alerts.node_alerts: alerts_sql.NODE_ALERTS,
    alerts.container_alerts: alerts_sql.CONTAINER_ALERTS,
    alerts.service_alerts: alerts_sql.SERVICE_ALERTS,
    alerts.host_alerts: alerts_sql.HOST_ALERTS,
    alerts.alert_states: alerts_sql.TARGET_DOWN_TRANSITIONS,
    alerts.route_alerts: alerts_sql.ROUTED_EVENTS,
    alerts.inhibit_alerts: alerts_sql.UNMUTED_ALERTS,
    alerts.alert_dispatch: alerts_sql.NOTIFICATION_GROUPS,
    alerts.resolved_alert_groups: alerts_sql.RESOLVED_GROUPS,
    alerts.alert_episodes: alerts_sql.EPISODES,
    alerts.alert_log_context: alerts_sql.LOGS_AROUND_ALERTS,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, CASES[query])


def test_combined_rule_evaluation_matches_individual_rule_sets(spark, data_dir):
    history_df = alerts.alert_rule_evaluation(spark, data_dir)
    breaches_df = history_df.filter(F.col("state") != "resolved")
    assert_matches_sql(
        breaches_df,
        data_dir,
        alerts_sql.ALL_BREACHES,
        without=["summary", "description"],
    )
    assert all(
        text and "{" not in text
        for annotations in rows(history_df, "summary", "description")
        for text in annotations
    )


def test_every_firing_alert_is_routed_to_one_notification_group(spark, data_dir):
    groups_df = alerts.alerting_end_to_end(spark, data_dir)
    annotation_cols = ["common_summary", "common_description"]
    assert_matches_sql(
        groups_df, data_dir, alerts_sql.GROUPED_BREACHES, without=annotation_cols
    )


def test_anomalies_exceed_score_threshold_and_do_not_overlap_series_breaches(
    spark, data_dir
):
    anomalies = metrics.metric_anomalies(spark, data_dir).collect()
    assert anomalies and all(
        row.peak_score > 4 and row.started_at < row.ended_at for row in anomalies
    )
    assert all(
        (row.peak_value > row.normal_value) == (row.direction == "high")
        for row in anomalies
    )

    high_cpu_sql = f"SELECT labels, ts FROM ({alerts_sql.CONTAINER_ALERTS}) WHERE alertname = 'HighContainerCPU'"
    cpu_anomalies = [
        row for row in anomalies if row.metric == "container_cpu_usage_seconds_total"
    ]
    for labels, ts in database(data_dir).sql(high_cpu_sql).fetchall():
        assert not any(
            row.labels == labels and row.started_at <= ts <= row.ended_at
            for row in cpu_anomalies
        )


def test_approx_label_cardinality_is_close_to_exact_counts(spark, data_dir):
    result_df = metrics.approx_series_cardinality(spark, data_dir)
    assert_approx_matches_sql(
        result_df, data_dir, metrics_sql.EXACT_LABEL_CARDINALITY, estimated=2
    )


def test_timer_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    result_df = metrics.statsd_timer_quantiles(spark, data_dir)
    totals_sql = f"SELECT * EXCLUDE (sorted_values) FROM ({metrics_sql.SORTED_TIMINGS})"
    assert_matches_sql(result_df, data_dir, totals_sql, without=["p50", "p90", "p99"])

    timings_by_key = {
        row[:3]: row[-1]
        for row in database(data_dir).sql(metrics_sql.SORTED_TIMINGS).fetchall()
    }
    for row in rows(result_df):
        values = timings_by_key[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:]):
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
