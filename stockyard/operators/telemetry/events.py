"""Aggregate scheduler events: counter increments, gauge values and observer durations.

Events with a NaN or infinite value, or an unknown kind, are ignored. Events are not deduplicated.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of, prepend_key_hash, is_finite
from stockyard.functions.labels import anchor_pattern, label
from stockyard.functions.times import window_end
from stockyard.operators.telemetry.names import NameRule, map_metric_names

COUNTER = "counter"
GAUGE = "gauge"
OBSERVER = "observer"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Limits the relative rank error of approximate quantiles to 0.1%.
_QUANTILE_ACCURACY = 1000

_SEGMENT_PATTERN = "([^.]+)"
_TASK_LABELS = {"airflow_id": "{1}", "dag_id": "{2}", "task_id": "{3}"}
_OUTCOME_LABELS = _TASK_LABELS | {"state": "{4}"}
_TASK_EVENT_RULES = (
    NameRule(
        rf"{_SEGMENT_PATTERN}\.ti\.start\.{_SEGMENT_PATTERN}\.{_SEGMENT_PATTERN}",
        "start",
        _TASK_LABELS,
        COUNTER,
        regex=True,
    ),
    NameRule(
        rf"{_SEGMENT_PATTERN}\.ti\.finish\.{_SEGMENT_PATTERN}\.{_SEGMENT_PATTERN}\.{_SEGMENT_PATTERN}",
        "finish",
        _OUTCOME_LABELS,
        COUNTER,
        regex=True,
    ),
    NameRule(
        rf"{_SEGMENT_PATTERN}\.dag\.{_SEGMENT_PATTERN}\.{_SEGMENT_PATTERN}\.duration",
        "duration",
        _TASK_LABELS,
        OBSERVER,
        regex=True,
    ),
)


def filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(
        is_finite("value") & F.col("kind").isin(COUNTER, GAUGE, OBSERVER)
    )


def roll_up(
    events: DataFrame, rules: Sequence[NameRule], interval: timedelta
) -> DataFrame:
    """Compute `event_count` and `value` per series, kind and interval: the latest value for gauges, otherwise the sum.

    For gauge events with the same timestamp, the highest value wins. Events are pre-aggregated before names are mapped.
    """
    is_gauge = F.col("kind") == GAUGE
    time_keys = window_end("ts", interval).alias("window_end"), F.when(
        is_gauge, F.col("ts")
    ).alias("last_at")
    value = F.when(is_gauge, F.max("value")).otherwise(F.sum("value")).alias("value")
    per_name = (
        filter_valid_events(events)
        .groupBy("name", "kind", *time_keys)
        .agg(F.count("*").alias("event_count"), value)
    )
    return merge_rollups(map_metric_names(per_name, rules))


def merge_rollups(rollups: DataFrame) -> DataFrame:
    """Merge `roll_up` rows that share a series, kind and interval. `last_at` is the timestamp of a gauge's value."""
    latest_value = F.max(F.struct("last_at", "value"))["value"]
    return (
        rollups.groupBy(*prepend_key_hash("metric", "label_text", "kind"), "window_end")
        .agg(
            F.first("labels").alias("labels"),
            F.sum("event_count").alias("event_count"),
            F.when(F.col("kind") == GAUGE, latest_value)
            .otherwise(F.sum("value"))
            .alias("value"),
            F.max("last_at").alias("last_at"),
        )
        .drop("fingerprint")
    )


def export_series(
    events: DataFrame, rules: Sequence[NameRule], interval: timedelta
) -> DataFrame:
    """Return what a scrape would report at the end of each non-empty interval: running totals, or a gauge's latest value.

    Running totals are computed over one row per series and interval rather than over the raw events.
    """
    cumulative_window = Window.partitionBy(
        *prepend_key_hash("metric", "label_text", "kind")
    ).orderBy("window_end")
    return roll_up(events, rules, interval).select(
        "metric",
        "labels",
        "kind",
        "window_end",
        F.sum("event_count").over(cumulative_window).alias("total_events"),
        F.when(F.col("kind") == GAUGE, F.col("value"))
        .otherwise(F.sum("value").over(cumulative_window))
        .alias("value"),
    )


def compute_timer_quantiles(
    events: DataFrame,
    rules: Sequence[NameRule],
    window: timedelta,
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Compute the count, sum and approximate quantiles per observer series and window, using sketches merged map-side."""
    timings = map_metric_names(
        filter_valid_events(events).filter(F.col("kind") == OBSERVER), rules
    )
    aggregated = (
        timings.withColumn("window_end", window_end("ts", window))
        .groupBy(*prepend_key_hash("metric", "label_text", "window_end"))
        .agg(
            F.count("*").alias("event_count"),
            F.sum("value").alias("value_sum"),
            F.percentile_approx(
                "value", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_columns = {name: F.col("quantiles")[i] for i, name in enumerate(quantiles)}
    return aggregated.withColumns(quantile_columns).drop("fingerprint", "quantiles")


def summarize_task_outcomes(events: DataFrame) -> DataFrame:
    """Count starts, successes, failures and other outcomes per scheduled task, and compute its mean duration."""
    metric, state = F.col("metric"), label("state")

    def sum_where(condition: Column, column: str = "total") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0.0))

    is_task_event = any_of(
        (F.col("kind") == r.kind) & F.col("name").rlike(anchor_pattern(r.pattern))
        for r in _TASK_EVENT_RULES
    )
    per_name = filter_valid_events(events).filter(is_task_event).groupBy("name", "kind")
    succeeded = sum_where(state == "success")
    failed = sum_where(state == "failed")
    is_duration = metric == "duration"
    return (
        map_metric_names(
            per_name.agg(F.sum("value").alias("total"), F.count("*").alias("events")),
            _TASK_EVENT_RULES,
        )
        .groupBy(*(label(name).alias(name) for name in _TASK_LABELS))
        .agg(
            sum_where(metric == "start").alias("started"),
            succeeded.alias("succeeded"),
            failed.alias("failed"),
            sum_where(~state.isin("", "success", "failed")).alias("other_finishes"),
            F.try_divide(failed, succeeded + failed).alias("failure_share"),
            F.try_divide(
                sum_where(is_duration), sum_where(is_duration, "events")
            ).alias("mean_duration"),
        )
    )
