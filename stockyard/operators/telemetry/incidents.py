"""Post-incident analysis: alert episode summaries and their correlation with node logs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.labels import label, label_text
from stockyard.functions.times import (
    MICROS_PER_SECOND,
    floor_to,
    from_micros,
    as_micros,
    to_micros,
)
from stockyard.operators.joins import join_lookup, union_by_name
from stockyard.operators.telemetry.alerts import FIRING, RESOLVED
from stockyard.operators.telemetry.dispatch import filter_firing

# Each node's logs are aggregated in time buckets of this length, so a noisy node is spread across many tasks.
_BUCKET_DURATION = timedelta(minutes=1)


def summarize_alert_episodes(events: DataFrame) -> DataFrame:
    """Return one row per alert and episode with its firing and resolution times, firing step count and peak value."""

    def ts_if_state(state: str) -> Column:
        return F.when(F.col("state") == state, F.col("ts"))

    return (
        events.groupBy(
            "alertname", "severity", label_text().alias("label_text"), "active_since"
        )
        .agg(
            F.min(ts_if_state(FIRING)).alias("fired_at"),
            F.min(ts_if_state(RESOLVED)).alias("resolved_at"),
            F.count_distinct(ts_if_state(FIRING)).alias("firing_steps"),
            F.max(F.when(~F.isnan("value"), F.col("value"))).alias("peak_value"),
        )
        .withColumn(
            "seconds_to_resolve",
            (to_micros("resolved_at") - to_micros("fired_at")) / MICROS_PER_SECOND,
        )
    )


def correlate_alerts_with_logs(
    events: DataFrame,
    logs: DataFrame,
    log_node_label: str,
    lead_time: timedelta,
    error_pattern: str = "(?i)error",
) -> DataFrame:
    """Count a node's log lines and errors per firing episode, from `lead_time` before the episode to its end.

    Episodes overlap, so a range join with the log lines would be quadratic on a busy node. Instead, this computes
    reverse cumulative counts at each episode's start and end boundaries and takes the difference.
    """
    episode_cols = ["alertname", "active_since", "last_ts"]
    episodes = (
        filter_firing(events)
        .groupBy("alertname", label("node_id").alias("node_id"), "active_since")
        .agg(F.max("ts").alias("last_ts"))
    )
    start = to_micros("active_since") - as_micros(lead_time)
    boundary_cols = F.posexplode(
        F.array(start, F.greatest(start, to_micros("last_ts") + 1))
    ).alias("edge", "at")
    boundaries = episodes.select(
        "node_id", F.struct(*episode_cols).alias("episode"), boundary_cols
    )
    log_lines = logs.select(
        label(log_node_label).alias("node_id"),
        to_micros("ts").alias("at"),
        F.col("line").rlike(error_pattern).alias("is_error"),
    )
    timeline = (
        union_by_name([boundaries, log_lines])
        .filter(F.col("node_id") != "")
        .groupBy("node_id", "at", "episode", "edge")
        .agg(F.count("is_error").alias("lines"), F.count_if("is_error").alias("errors"))
    )

    def count_between_boundaries(cumulative_col: str) -> Column:
        return F.sum(
            F.when(F.col("edge") == 0, F.col(cumulative_col)).otherwise(
                -F.col(cumulative_col)
            )
        )

    return (
        _accumulate_logs_from_boundaries(timeline)
        .groupBy(
            "episode.alertname", "node_id", "episode.active_since", "episode.last_ts"
        )
        .agg(
            count_between_boundaries("lines").alias("line_count"),
            count_between_boundaries("errors").alias("error_count"),
            F.when(
                count_between_boundaries("errors") > 0,
                from_micros(F.min("first_error")),
            ).alias("first_error_ts"),
        )
    )


def _accumulate_logs_from_boundaries(timeline: DataFrame) -> DataFrame:
    """Aggregate the node's `lines`, `errors` and `first_error` over the rest of each boundary's bucket and later ones."""
    timeline = timeline.withColumns(
        {
            "slice": floor_to("at", as_micros(_BUCKET_DURATION)),
            "first_error": F.when(F.col("errors") > 0, F.col("at")),
        }
    )
    aggs = {
        "lines": F.sum("lines"),
        "errors": F.sum("errors"),
        "first_error": F.min("first_error"),
    }
    rest_of_bucket = Window.partitionBy("node_id", "slice").orderBy(F.desc("at"))
    later_buckets = (
        Window.partitionBy("node_id")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = timeline.withColumns(
        {name: agg.over(rest_of_bucket) for name, agg in aggs.items()}
    )
    later_totals = (
        timeline.groupBy("node_id", "slice")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(
            "node_id",
            "slice",
            *(
                agg.over(later_buckets).alias(f"far_{name}")
                for name, agg in aggs.items()
            ),
        )
    )
    return join_lookup(
        bucket_totals.filter(F.col("edge").isNotNull()),
        later_totals,
        ["node_id", "slice"],
    ).withColumns(
        {
            "lines": F.col("lines") + F.coalesce("far_lines", F.lit(0)),
            "errors": F.col("errors") + F.coalesce("far_errors", F.lit(0)),
            "first_error": F.least("first_error", "far_first_error"),
        }
    )
