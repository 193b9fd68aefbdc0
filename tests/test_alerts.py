"""Tests for alert states, message templates, dispatch and log correlation."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from stockyard.operators.telemetry import dispatch
from stockyard.operators.telemetry.alerts import (
    AlertRule,
    Threshold,
    evaluate_rules,
    filter_state_transitions,
)
from stockyard.operators.telemetry.formulas import Formula, latest
from stockyard.plans import monitoring
from stockyard.presets.alerts import (
    ALL_RULES,
    TEAM_ROUTING_POLICY,
    SINGLE_CHANNEL_POLICY,
)
from stockyard.presets.labels import LOG_NODE_ID_LABEL
from stockyard.queries import alerts, alerts_sql
from tests.support import (
    assert_matches_sql,
    time_at,
    rows,
    seconds,
    make_series,
    table,
    write_table,
)

HEAT_RULE = AlertRule(
    "Hot",
    Formula([latest("heat")]),
    Threshold(">", 1),
    seconds(60),
    "warning",
    "{room} at {value}{floor}",
)


def make_event(
    name: str,
    severity: str | None,
    offset_seconds: float = 0,
    state: str = "firing",
    text: str = "t",
    **labels,
) -> dict:
    fields = {
        "ts": time_at(offset_seconds),
        "active_since": time_at(0),
        "state": state,
        "summary": text,
    }
    return {"alertname": name, "severity": severity, "labels": labels} | fields


def test_alert_is_pending_for_hold_duration_and_resolves_only_after_firing(spark):
    samples = make_series(
        "heat", {0: 2, 30: 2, 60: 2.5, 90: 3, 120: 1, 150: 2, 180: 0}, room="Lab"
    )
    history_df = evaluate_rules(
        table(spark, "metric_samples", samples), [HEAT_RULE], time_at(180)
    )
    assert rows(
        history_df, "ts", "state", "active_since", "changed", "value", "summary"
    ) == [
        (time_at(0), "pending", time_at(0), True, 2, "Lab at 2"),
        (time_at(30), "pending", time_at(0), False, 2, "Lab at 2"),
        (time_at(60), "firing", time_at(0), True, 2.5, "Lab at 2.5"),
        (time_at(90), "firing", time_at(0), False, 3, "Lab at 3"),
        (time_at(120), "resolved", time_at(0), True, None, "Lab at 3"),
        (time_at(150), "pending", time_at(150), True, 2, "Lab at 2"),
    ]


@pytest.mark.parametrize(
    "until, states", [(299, ["firing"]), (300, ["firing", "resolved"])]
)
def test_zero_hold_alert_fires_immediately_and_resolves_when_series_is_stale(
    spark, until, states
):
    samples_df = table(spark, "metric_samples", make_series("heat", {0: 2}))
    transitions_df = filter_state_transitions(
        evaluate_rules(
            samples_df, [replace(HEAT_RULE, hold=seconds(0))], time_at(until)
        )
    )
    assert [state for _, state in rows(transitions_df, "ts", "state")] == states


def test_all_rules_fire_and_are_routed_for_unhealthy_node(spark, store):
    labels = {
        "node_name": "n1",
        "instance": "n1:9100",
        "job": "node-exporter",
        "container_name": "web.1",
    }
    labels |= {"mountpoint": "/", "fstype": "aufs", "mode": "idle"}
    metric_values = {
        "pg_up": 0,
        "redis_up": 0,
        "node_load1": 1.75,
        "container_last_seen": 0,
        "node_cpu_seconds_total": 5,
        "node_memory_MemTotal_bytes": 900,
        "node_filesystem_size_bytes": 900,
    }
    metric_values |= {
        f"node_memory_{kind}_bytes": 10
        for kind in ("MemAvailable", "MemFree", "Buffers", "Cached")
    }
    metric_values |= {f"node_filesystem_{kind}_bytes": 9 for kind in ("avail", "free")}
    offsets = range(0, 600, 15)
    samples = [
        row
        for metric, value in metric_values.items()
        for row in make_series(metric, dict.fromkeys(offsets, value), **labels)
    ]
    for metric in ("container_cpu_usage_seconds_total", "airflow_task_instance_failed"):
        samples += make_series(
            metric,
            {offset: 3 * offset for offset in offsets},
            service="airflow",
            **labels,
        )
    for service in ("airflow-webserver", "airflow-scheduler"):
        samples += make_series(
            "up", dict.fromkeys(offsets, 0), service=service, **labels
        )

    history_df = monitoring.evaluate_alerts(
        store, table(spark, "metric_samples", samples)
    )
    groups_df = monitoring.dispatch_alerts(store, history_df).filter(
        F.minute("ts") == 9
    )
    notifications = {
        name: fields
        for name, *fields in rows(
            groups_df, "alertname", "receiver", "common_description"
        )
    }
    assert (
        set(notifications) == {rule.name for rule in ALL_RULES}
        and len(notifications) == 15
    )
    assert notifications["NodeDown"] == [
        "critical-receiver",
        "Node n1 has been down for more than 2 minutes",
    ]
    assert notifications["TooManyFailedTasks"][0] == "airflow-receiver"
    assert (
        "is at 1.75. Reported by instance n1:9100 of job node-exporter."
        in notifications["high_cpu_load"][1]
    )
    assert (
        "usage is 96.67%." in notifications["high_memory_load"][1]
        and "usage is 99%." in notifications["high_storage_load"][1]
    )


def test_rejects_invalid_rules(spark):
    with pytest.raises(ValueError):
        Threshold("=>", 1)
    with pytest.raises(ValueError):
        evaluate_rules(
            table(spark, "metric_samples", []), [HEAT_RULE, HEAT_RULE], time_at(0)
        )


def test_warnings_are_inhibited_only_by_matching_critical_alert(spark):
    events = [
        make_event("A", "critical", service="airflow"),
        make_event("A", "warning", cluster=""),
        make_event("A", "warning", cluster="edge", service="airflow"),
        make_event("A", "warning", 30, node="1"),
        make_event("A", "warning", 30, node="1"),
        make_event("A", None, 30, text="other", node="1"),
        make_event("A", "critical", 30, "pending"),
    ]
    events = table(spark, "alert_events", events)
    assert rows(dispatch.notification_groups(events, TEAM_ROUTING_POLICY)) == [
        (time_at(0), "airflow-receiver", "A", "edge", 1, "t", None),
        (time_at(0), "critical-receiver", "A", "", 1, "t", None),
        (time_at(30), "default-receiver", "A", "", 2, None, None),
    ]
    assert rows(
        dispatch.notification_groups(events, SINGLE_CHANNEL_POLICY),
        "receiver",
        "alert_count",
    ) == [
        ("slack", 2),
        ("slack", 3),
    ]


def test_alert_matching_source_and_target_does_not_inhibit_itself(spark):
    events_df = table(
        spark,
        "alert_events",
        [make_event("Down", "critical", node="1"), make_event("Slow", None, node="1")],
    )
    uninhibited_df = dispatch.inhibit_alerts(
        events_df, [dispatch.Inhibition({"alertname": "Down"}, {}, ["node"])]
    )
    assert rows(uninhibited_df, "alertname") == [("Down",)]


def test_log_context_matches_naive_range_join_at_boundaries(spark, tmp_path):
    rng = random.Random(5)

    def random_timestamp():
        return time_at(rng.randrange(60) * 30 + rng.choice([0, 0, 0.000001, -0.000001]))

    events = [
        make_event(
            rng.choice("AB"),
            "warning",
            node_id=rng.choice(["1", "2", "silent", "", None]),
        )
        | {"active_since": random_timestamp(), "ts": random_timestamp()}
        for _ in range(200)
    ]
    messages = ["ok"] * 20 + ["", "an ERROR\n", "terror"]
    log_lines = [
        (
            random_timestamp(),
            rng.choice(messages),
            {LOG_NODE_ID_LABEL: rng.choice(["1", "2", "3", ""])},
        )
        for _ in range(800)
    ]
    write_table(tmp_path, "alert_events", events)
    write_table(tmp_path, "log_lines", log_lines)
    assert_matches_sql(
        alerts.alert_log_context(spark, str(tmp_path)),
        str(tmp_path),
        alerts_sql.LOGS_AROUND_ALERTS,
    )


def test_failed_task_alert_routes_to_airflow_receiver_by_job_label_and_resolves(
    spark, store
):
    failures = {offset: min(offset, 600) / 10 for offset in range(0, 1500, 30)}
    samples = make_series(
        "airflow_task_instance_failed", failures, job="airflow"
    ) + make_series("node_load1", {0: 2, 45: 0})
    groups_df = monitoring.run_alerting(store, table(spark, "metric_samples", samples))
    expected = [
        ("airflow-receiver", "TooManyFailedTasks", "main"),
        ("slack", None, None),
    ]
    assert (
        rows(groups_df.select("receiver", "alertname", "cluster").distinct())
        == expected
    )
    assert (
        rows(
            store.read(monitoring.RESOLVED_GROUPS_TABLE),
            "receiver",
            "alertname",
            "cluster",
        )
        == expected
    )


def test_resolved_notification_is_emitted_once_and_only_for_notified_alerts(spark):
    alert_specs = [
        ("A", "critical", {}),
        ("A", "warning", {"service": "airflow"}),
        ("B", "warning", {}),
    ]
    steps = [(0, "firing"), (30, "resolved"), (30, "resolved"), (60, "resolved")]
    events = [
        make_event(name, severity, *step, **labels)
        for name, severity, labels in alert_specs
        for step in steps
    ]
    events += [
        make_event("A", "critical", 30, node="other"),
        make_event("C", "critical", 30, "resolved"),
    ]
    groups_df = dispatch.resolved_groups(
        table(spark, "alert_events", events), TEAM_ROUTING_POLICY
    )
    assert rows(groups_df) == [
        (time_at(30), "critical-receiver", "A", "", 1, time_at(0), 1, "t", None)
    ]


def test_preserves_labels_with_commas_and_equals_signs(spark):
    labels = {"room": "a,floor=b", "x=y": "z"}
    history_df = evaluate_rules(
        table(spark, "metric_samples", make_series("heat", {0: 2}, **labels, empty="")),
        [HEAT_RULE],
        time_at(0),
    )
    assert [(row.labels, row.summary) for row in history_df.collect()] == [
        (labels, "a,floor=b at 2")
    ]
