"""Writes the exported series, alert history and notification group tables."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.joins import union_by_name
from stockyard.operators.telemetry.alerts import AlertRule, evaluate_rules
from stockyard.operators.telemetry.dispatch import (
    DispatchPolicy,
    notification_groups,
    resolved_groups,
)
from stockyard.operators.telemetry.events import export_series
from stockyard.operators.telemetry.monitors import Monitor
from stockyard.operators.telemetry.names import NameRule
from stockyard.operators.telemetry.series import get_latest_sample_time
from stockyard.presets.alerts import ALL_RULES, TEAM_ROUTING_POLICY, MONITORS
from stockyard.presets.event_names import FULL_RULES
from stockyard.sources.store import Store

EXPORTED_SERIES_TABLE = "exported_series"
ALERT_HISTORY_TABLE = "alert_history"
NOTIFICATION_GROUPS_TABLE = "notification_groups"
RESOLVED_GROUPS_TABLE = "resolved_groups"


def export_event_series(
    store: Store,
    events_df: DataFrame,
    rules: Sequence[NameRule] = FULL_RULES,
    interval: timedelta = timedelta(seconds=15),
) -> DataFrame:
    """Convert scheduler events to labelled time series, then overwrite and return the exported series table."""
    return store.replace(
        EXPORTED_SERIES_TABLE, export_series(events_df, rules, interval)
    )


def evaluate_alerts(
    store: Store,
    samples_df: DataFrame,
    rules: Sequence[AlertRule] = ALL_RULES,
    until: datetime | None = None,
) -> DataFrame:
    """Evaluate the rules up to `until` (default: the latest sample), then overwrite and return the alert history."""
    return store.replace(
        ALERT_HISTORY_TABLE,
        evaluate_rules(samples_df, rules, until or get_latest_sample_time(samples_df)),
    )


def dispatch_alerts(
    store: Store, events_df: DataFrame, policy: DispatchPolicy = TEAM_ROUTING_POLICY
) -> DataFrame:
    """Overwrite and return the pending notification groups. `events_df` may be the alert history."""
    return store.replace(
        NOTIFICATION_GROUPS_TABLE, notification_groups(events_df, policy)
    )


def dispatch_resolved_alerts(
    store: Store, events_df: DataFrame, policy: DispatchPolicy = TEAM_ROUTING_POLICY
) -> DataFrame:
    """Overwrite and return the pending notification groups for resolved alerts."""
    return store.replace(RESOLVED_GROUPS_TABLE, resolved_groups(events_df, policy))


def run_alerting(
    store: Store, samples_df: DataFrame, monitors: Sequence[Monitor] = MONITORS
) -> DataFrame:
    """Write the alert history, notification groups and resolved groups, and return the notification groups.

    Each monitor applies its own labels and routes to its alerts. Labels that a monitor does not group by are null.
    """
    end_time = get_latest_sample_time(samples_df)

    def union_across_monitors(build_fn: Callable[[Monitor], DataFrame]) -> DataFrame:
        return union_by_name(
            build_fn(monitor).withColumn("monitor", F.lit(monitor.name))
            for monitor in monitors
        )

    with store.update() as txn:
        txn.replace(
            ALERT_HISTORY_TABLE,
            union_across_monitors(
                lambda monitor: monitor.history(samples_df, end_time)
            ),
        )
        alerts_by_monitor = {
            m.name: txn.read(ALERT_HISTORY_TABLE).filter(F.col("monitor") == m.name)
            for m in monitors
        }
        txn.replace(
            NOTIFICATION_GROUPS_TABLE,
            union_across_monitors(
                lambda m: notification_groups(alerts_by_monitor[m.name], m.policy)
            ),
        )
        txn.replace(
            RESOLVED_GROUPS_TABLE,
            union_across_monitors(
                lambda m: resolved_groups(alerts_by_monitor[m.name], m.policy)
            ),
        )
    return store.read(NOTIFICATION_GROUPS_TABLE)
