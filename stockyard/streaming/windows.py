"""Tumbling-window aggregations over scheduler events and alert events.

Each micro-batch is aggregated independently and merged into the stored time partitions it affects. The output
tables are therefore the only state, and rows can arrive arbitrarily late.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockyard.functions.times import window_end
from stockyard.operators.telemetry.dispatch import (
    DispatchPolicy,
    filter_firing,
    group_alerts,
    build_group_members,
    merge_group_members,
)
from stockyard.operators.telemetry.events import merge_rollups, roll_up
from stockyard.operators.telemetry.names import NameRule
from stockyard.presets.alerts import TEAM_ROUTING_POLICY
from stockyard.presets.event_names import SHORT_RULES
from stockyard.sources.store import Store, Update
from stockyard.streaming.batches import SLICE, publish_batches, with_slice
from stockyard.streaming.lateness import admit

METRIC_ROLLUP = "metric_rollup"
ALERT_GROUPS = "alert_groups"
ALERT_GROUP_MEMBERS = "alert_group_members"


def start_metric_rollup(
    events: DataFrame,
    store: Store,
    rules: Sequence[NameRule] = SHORT_RULES,
    interval: timedelta = timedelta(seconds=30),
    lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the count and the sum or latest gauge value for each event series and window."""

    def merge_partitions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return with_slice(merge_rollups(existing_df.unionByName(new_df)), "window_end")

    def write_batch(txn: Update, batch_df: DataFrame) -> None:
        rollup_df = roll_up(
            admit(txn, METRIC_ROLLUP, batch_df, lateness).rows, rules, interval
        )
        txn.merge(
            METRIC_ROLLUP, with_slice(rollup_df, "window_end"), SLICE, merge_partitions
        )

    return publish_batches(events, store, METRIC_ROLLUP, write_batch, every)


def start_alert_groups(
    events: DataFrame,
    store: Store,
    policy: DispatchPolicy = TEAM_ROUTING_POLICY,
    interval: timedelta = timedelta(minutes=5),
    lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the routed groups of all alerts that fired in each window. No alerts are suppressed.

    Membership is stored in a second table with one row per alert rather than one set per group, so groups can be
    arbitrarily large.
    """

    def write_batch(txn: Update, batch_df: DataFrame) -> None:
        firing_df = filter_firing(admit(txn, ALERT_GROUPS, batch_df, lateness).rows)
        window_end_col = window_end("ts", interval).alias("window_end")
        members_df = with_slice(
            build_group_members(firing_df, policy, window_end_col), "window_end"
        )
        affected_partitions = txn.merge(
            ALERT_GROUP_MEMBERS,
            members_df,
            SLICE,
            lambda existing_df, new_df: merge_group_members(
                existing_df.unionByName(new_df)
            ),
        )
        if ALERT_GROUPS in txn:
            txn.drop_partitions(ALERT_GROUPS, affected_partitions)
        txn.append(
            ALERT_GROUPS,
            group_alerts(txn.read(ALERT_GROUP_MEMBERS, affected_partitions)),
            SLICE,
        )

    return publish_batches(events, store, ALERT_GROUPS, write_batch, every)
