"""Build notification groups from alert events through inhibition, routing and grouping.

Matchers and grouping labels can reference `alertname` and `severity` like any other alert label.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.aggregates import value_if_all_equal
from stockyard.functions.columns import ColumnOrName, first_match
from stockyard.functions.labels import Matchers, label, label_text, matches_labels
from stockyard.operators.joins import join_lookup
from stockyard.operators.telemetry.alerts import FIRING, RESOLVED

_ANNOTATION_COLUMNS = ("summary", "description")


@dataclass(frozen=True)
class Route:
    """Sends matching alerts to a receiver. A route without matchers matches all alerts."""

    receiver: str
    matchers: Matchers = field(default_factory=dict)


@dataclass(frozen=True)
class Inhibition:
    """Inhibits `target` alerts while a `source` alert with the same `equal` labels is firing."""

    source: Matchers
    target: Matchers
    equal: Sequence[str]


@dataclass(frozen=True)
class DispatchPolicy:
    """Routes in priority order, grouping labels, inhibition rules, and the receivers of resolved notifications."""

    routes: Sequence[Route]
    group_by: Sequence[str] = ()
    inhibitions: Sequence[Inhibition] = ()
    send_resolved: Sequence[str] = ()


def alert_label(name: str) -> Column:
    return (
        F.coalesce(name, F.lit(""))
        if name in ("alertname", "severity")
        else label(name)
    )


def filter_firing(events: DataFrame) -> DataFrame:
    return events.filter(F.col("state") == FIRING)


def route_alerts(events: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add the `receiver` of the first matching route, or null if no route matches."""
    receiver = first_match(
        (matches_labels(route.matchers, alert_label), route.receiver)
        for route in routes
    )
    return events.withColumn("receiver", receiver.cast("string"))


def inhibit_alerts(events: DataFrame, inhibitions: Sequence[Inhibition]) -> DataFrame:
    """Return the firing events that are not inhibited at their timestamp. An inhibited alert can still inhibit others."""
    uninhibited = filter_firing(events)
    for rule in inhibitions:
        is_source = matches_labels(rule.source, alert_label)
        is_target = matches_labels(rule.target, alert_label)
        scope = F.struct(
            "ts",
            *(
                alert_label(name).alias(f"label_{i}")
                for i, name in enumerate(rule.equal)
            ),
        )
        role = first_match([(~is_target, "bystander"), (is_source, "both")], "target")
        # To prevent self-inhibition, an alert that matches both sides is inhibited only by sources that are not targets.
        inhibited_roles = F.explode(
            F.when(is_target, F.lit(["target"])).otherwise(F.lit(["target", "both"]))
        )
        inhibited_keys = (
            filter_firing(events)
            .filter(is_source)
            .select(scope.alias("scope"), inhibited_roles.alias("role"))
            .distinct()
        )
        keyed_events = uninhibited.withColumns({"scope": scope, "role": role})
        uninhibited = join_lookup(
            keyed_events, inhibited_keys, ["scope", "role"], "left_anti"
        ).select(events.columns)
    return uninhibited


def build_group_members(
    events: DataFrame, policy: DispatchPolicy, *period_columns: ColumnOrName
) -> DataFrame:
    """Return one row per period, group and distinct `alert`, keeping each annotation only if it is constant."""
    alert = F.struct("alertname", "severity", label_text().alias("labels")).alias(
        "alert"
    )
    group_labels = (alert_label(name).alias(name) for name in policy.group_by)
    return merge_group_members(
        route_alerts(events, policy.routes).select(
            *period_columns, "receiver", *group_labels, alert, *_ANNOTATION_COLUMNS
        )
    )


def merge_group_members(members: DataFrame) -> DataFrame:
    """Merge rows from `build_group_members` that are identical apart from their annotations."""
    return members.groupBy(members.drop(*_ANNOTATION_COLUMNS).columns).agg(
        *(value_if_all_equal(name).alias(name) for name in _ANNOTATION_COLUMNS)
    )


def group_alerts(members: DataFrame) -> DataFrame:
    """Aggregate the output of `build_group_members` to one row per group, with `alert_count` and common annotations."""
    return members.groupBy(members.drop("alert", *_ANNOTATION_COLUMNS).columns).agg(
        F.count("*").alias("alert_count"),
        *(
            value_if_all_equal(name).alias(f"common_{name}")
            for name in _ANNOTATION_COLUMNS
        ),
    )


def notification_groups(events: DataFrame, policy: DispatchPolicy) -> DataFrame:
    """Group the uninhibited firing alerts at each evaluation time."""
    return group_alerts(
        build_group_members(inhibit_alerts(events, policy.inhibitions), policy, "ts")
    )


def resolved_groups(events: DataFrame, policy: DispatchPolicy) -> DataFrame:
    """Group the episodes that resolve at each evaluation time and require a resolved notification.

    An episode requires one if its receiver is in `send_resolved` and was notified through an earlier uninhibited
    firing row. `still_firing` counts the alerts in the same group that are still firing.
    """
    group_keys = ["receiver", *policy.group_by]
    episode_keys = ["alert", "active_since"]
    should_send_resolved = F.col("receiver").isin(list(policy.send_resolved))
    notified = build_group_members(
        inhibit_alerts(events, policy.inhibitions), policy, "ts", "active_since"
    ).filter(should_send_resolved)
    first_notified = notified.groupBy(episode_keys).agg(F.min("ts").alias("heard_at"))
    firing_counts = notified.groupBy("ts", *group_keys).agg(
        F.count_distinct("alert").alias("still_firing")
    )

    resolved = build_group_members(
        events.filter(F.col("state") == RESOLVED), policy, "ts", "active_since"
    )
    first_resolved = resolved.groupBy(*group_keys, *episode_keys).agg(
        F.min(F.struct("ts", *_ANNOTATION_COLUMNS)).alias("first")
    )
    to_notify = (
        first_resolved.select(*group_keys, *episode_keys, "first.*")
        .join(first_notified, episode_keys)
        .filter("heard_at < ts")
    )
    groups = to_notify.groupBy("ts", *group_keys).agg(
        F.count_distinct("alert").alias("resolved_count"),
        F.min("active_since").alias("first_active_since"),
        *(
            value_if_all_equal(name).alias(f"common_{name}")
            for name in _ANNOTATION_COLUMNS
        ),
    )
    stat_columns = ["resolved_count", "first_active_since", "still_firing"]
    annotation_columns = [f"common_{name}" for name in _ANNOTATION_COLUMNS]
    return (
        groups.join(firing_counts, ["ts", *group_keys], "left")
        .fillna(0, "still_firing")
        .select("ts", *group_keys, *stat_columns, *annotation_columns)
    )
