"""Queries on alert rules and alert events. The `labels` output column holds the label set as a string."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.labels import label, label_text
from stockyard.operators.telemetry import dispatch, incidents
from stockyard.operators.telemetry.alerts import (
    RESOLVED,
    AlertRule,
    evaluate_rules,
    filter_state_transitions,
)
from stockyard.operators.telemetry.series import get_latest_sample_time
from stockyard.plans import monitoring
from stockyard.presets import alerts as presets
from stockyard.presets.labels import LOG_NODE_ID_LABEL
from stockyard.queries import format_labels
from stockyard.sources.store import Store
from stockyard.sources.tables import InputTables

type Rules = Sequence[AlertRule]


def alert_rule_evaluation(
    spark: SparkSession, data_dir: str, rules: Rules = presets.ALL_RULES
) -> DataFrame:
    """Return the stored alert history: every pending, firing and resolved step, with severity and annotations."""
    samples = InputTables(spark, data_dir).read("metric_samples")
    return format_labels(
        monitoring.evaluate_alerts(Store.fresh(spark), samples, rules)
    ).drop("changed")


def node_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = presets.NODE_RULES
) -> DataFrame:
    """Return the evaluation steps where a node was down, had high CPU usage, or was low on memory or disk space."""
    return _evaluate_breaching_steps(spark, data_dir, rules).drop("summary")


def container_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = presets.CONTAINER_RULES
) -> DataFrame:
    """Return the evaluation steps where a container was down or had high CPU usage."""
    return _evaluate_breaching_steps(spark, data_dir, rules)


def service_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = presets.SERVICE_RULES
) -> DataFrame:
    """Return the evaluation steps where Airflow or a database was down, or too many tasks had failed."""
    return _evaluate_breaching_steps(spark, data_dir, rules).drop("summary")


def host_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = presets.HOST_RULES
) -> DataFrame:
    """Return the evaluation steps where a target was down, or load, fleet memory usage or storage usage was high."""
    return _evaluate_breaching_steps(spark, data_dir, rules).drop("summary")


def alert_states(
    spark: SparkSession,
    data_dir: str,
    rule: AlertRule = presets.RULES_BY_NAME["monitor_service_down"],
) -> DataFrame:
    """Return the pending, firing and resolved state transitions for one rule's alerts."""
    samples = InputTables(spark, data_dir).read("metric_samples")
    transitions = filter_state_transitions(
        evaluate_rules(samples, [rule], get_latest_sample_time(samples))
    )
    return format_labels(transitions).select("labels", "ts", "state", "active_since")


def route_alerts(
    spark: SparkSession,
    data_dir: str,
    routes: Sequence[dispatch.Route] = presets.TEAM_ROUTING_POLICY.routes,
) -> DataFrame:
    """Return each alert event with the receiver it is routed to."""
    routed = dispatch.route_alerts(_read_alert_events(spark, data_dir), routes)
    return routed.select(
        "alertname", label_text().alias("labels"), "ts", "state", "severity", "receiver"
    )


def inhibit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firing alerts at each timestamp, excluding warnings inhibited by a critical alert."""
    uninhibited = dispatch.inhibit_alerts(
        _read_alert_events(spark, data_dir), presets.TEAM_ROUTING_POLICY.inhibitions
    )
    labels = label_text().alias("labels")
    cluster = label("cluster").alias("cluster")
    return uninhibited.select("alertname", "severity", labels, "ts", cluster).distinct()


def alert_dispatch(
    spark: SparkSession,
    data_dir: str,
    policy: dispatch.DispatchPolicy = presets.TEAM_ROUTING_POLICY,
) -> DataFrame:
    """Return the stored notification groups at each evaluation time."""
    return monitoring.dispatch_alerts(
        Store.fresh(spark), _read_alert_events(spark, data_dir), policy
    )


def resolved_alert_groups(
    spark: SparkSession,
    data_dir: str,
    policy: dispatch.DispatchPolicy = presets.TEAM_ROUTING_POLICY,
) -> DataFrame:
    """Return the stored alert groups that require a resolved notification."""
    return monitoring.dispatch_resolved_alerts(
        Store.fresh(spark), _read_alert_events(spark, data_dir), policy
    )


def alerting_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each monitor's rules, labels and routes to the metric samples and return the notification groups."""
    return monitoring.run_alerting(
        Store.fresh(spark), InputTables(spark, data_dir).read("metric_samples")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert episode with its firing time, peak value and time to resolve."""
    return format_labels(
        incidents.summarize_alert_episodes(_read_alert_events(spark, data_dir))
    )


def alert_log_context(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count the lines and errors a node logged during each of its alerts and the preceding `lookback` window."""
    tables = InputTables(spark, data_dir)
    return incidents.correlate_alerts_with_logs(
        tables.read("alert_events"),
        tables.read("log_lines"),
        LOG_NODE_ID_LABEL,
        lookback,
    )


def _read_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("alert_events")


def _evaluate_breaching_steps(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    return (
        alert_rule_evaluation(spark, data_dir, rules)
        .filter(F.col("state") != RESOLVED)
        .drop("description")
    )
