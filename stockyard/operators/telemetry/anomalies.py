"""Detect intervals in which a series deviates from its own baseline.

A fixed threshold treats all machines alike, so a container that triples its usual CPU usage goes undetected
while it stays below 200%. This module uses a per-series baseline instead.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.labels import label_map, label_text, select_labels
from stockyard.functions.times import as_micros, to_micros
from stockyard.operators.joins import join_lookup, union_by_name
from stockyard.operators.partitions import make_partitioner
from stockyard.operators.telemetry.alerts import (
    AlertRule,
    find_breaches,
    is_used_by_rules,
)
from stockyard.operators.telemetry.counters import counter_growth
from stockyard.operators.telemetry.series import (
    SERIES_KEY,
    age,
    with_series_key,
    get_latest_sample_time,
    sample_at_steps,
)
from stockyard.session import materialize

# Quantiles are computed in 5% increments.
_QUANTILE_GRID_SIZE = 20

# Lower bound on the spread of a series, as a fraction of its absolute median.
_MIN_SPREAD = 0.02


def find_anomalies(
    samples: DataFrame,
    rules: Sequence[AlertRule],
    is_counter: Column,
    is_timestamp: Column,
    step: timedelta,
    min_duration: timedelta,
) -> DataFrame:
    """Return anomalous intervals of at least `min_duration` that no alert rule detected.

    `is_counter` matches monotonic counters, and `is_timestamp` matches samples whose value is a time in epoch seconds.
    """
    until = get_latest_sample_time(samples)
    matcher_labels = {
        name
        for rule in rules
        for reading in rule.formula.readings
        for name in reading.selector.matchers
    }
    required_labels = sorted(
        matcher_labels.union(*(rule.formula.by or () for rule in rules))
    )
    points = materialize(
        to_stationary_series(
            with_series_key(samples, required_labels),
            is_counter,
            is_timestamp,
            step,
            until,
        )
    )
    # Partition by row count: points compress so well that a task sized by bytes would sort millions for the baseline join.
    partition_by_series = make_partitioner(*SERIES_KEY, n_rows=points.count())
    outliers = find_outliers(
        partition_by_series(points), compute_baselines(points), step
    )
    return find_unalerted_anomalies(
        outliers, find_breaches(samples, rules, until), rules, min_duration
    )


def to_stationary_series(
    samples: DataFrame,
    is_counter: Column,
    is_timestamp: Column,
    step: timedelta,
    until: datetime,
) -> DataFrame:
    """Convert each series to a normally stationary signal: a counter's rate, a timestamp's age, or the raw value.

    Samples are forward-filled for at most two steps, so a single outlier before a gap does not become an anomaly.
    """
    gauges = sample_at_steps(
        samples.filter(~is_counter), step, until, lookback=2 * step
    )
    rates = counter_growth(samples.filter(is_counter), 3 * step, step, until)
    value = F.when(is_timestamp, age(F.col("value"))).otherwise(F.col("value"))
    combined = union_by_name(
        [
            gauges.withColumn("value", value),
            rates.withColumnRenamed("instant_rate", "value"),
        ]
    )
    return combined.select(*SERIES_KEY, "labels", "ts", "value")


def compute_baselines(points: DataFrame) -> DataFrame:
    """Compute each series' median (`normal_value`) and a robust estimate of its standard deviation (`spread`).

    The spread is based on the shortest interval containing 50% of the values, so incidents do not inflate it
    unless they cover half of the time. If that interval has zero width, as with small counts, the 80% interval
    is used. A series that is almost always zero falls back to its standard deviation.
    """
    quantiles = F.col("ranks")
    median = quantiles[_QUANTILE_GRID_SIZE // 2]

    def estimate_spread(coverage: float) -> Column:
        offset = round(coverage * _QUANTILE_GRID_SIZE)
        widths = F.zip_with(
            F.slice(quantiles, offset + 1, _QUANTILE_GRID_SIZE),
            quantiles,
            lambda high, low: high - low,
        )
        return F.nullifzero(F.array_min(widths)) / (
            2 * NormalDist().inv_cdf((1 + coverage) / 2)
        )

    spread = F.greatest(
        F.coalesce(estimate_spread(0.5), estimate_spread(0.8)),
        _MIN_SPREAD * F.abs(median),
    )
    return (
        points.groupBy(*SERIES_KEY)
        .agg(
            F.percentile_approx(
                "value",
                [i / _QUANTILE_GRID_SIZE for i in range(_QUANTILE_GRID_SIZE + 1)],
                1000,
            ).alias("ranks"),
            F.stddev_pop("value").alias("deviation"),
        )
        .select(
            *SERIES_KEY,
            median.alias("normal_value"),
            F.coalesce(F.nullifzero(spread), "deviation").alias("spread")
        )
    )


def find_outliers(
    points: DataFrame, baselines: DataFrame, step: timedelta, threshold: float = 4.0
) -> DataFrame:
    """Return the points whose robust z-score (`score`) exceeds `threshold` in absolute value.

    Consecutive outliers on the same side of the baseline share a `stretch` id and `direction`.
    """
    score = F.try_divide(F.col("value") - F.col("normal_value"), "spread")
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*SERIES_KEY, "direction").orderBy("ts"))
        .cast("long")
    )
    return (
        join_lookup(points, baselines, list(SERIES_KEY))
        .withColumns(
            {"score": score, "direction": F.when(score > 0, "high").otherwise("low")}
        )
        .filter(F.abs("score") > threshold)
        .withColumn("stretch", to_micros("ts") - row_number * as_micros(step))
    )


def find_unalerted_anomalies(
    outliers: DataFrame,
    breaches: DataFrame,
    rules: Sequence[AlertRule],
    min_duration: timedelta,
) -> DataFrame:
    """Return outlier intervals of at least `min_duration` during which no rule was breached for that series."""
    label_text_by_grouping = {
        by: F.col("label_text") if by is None else label_text(select_labels(by))
        for by in {r.formula.by for r in rules}
    }
    alerts = label_map(
        {
            rule.name: F.when(
                is_used_by_rules([rule]), label_text_by_grouping[rule.formula.by]
            )
            for rule in rules
        }
    )
    candidate_alerts = F.map_filter(alerts, lambda _, text: F.isnotnull(text))
    breach_flags = breaches.selectExpr(
        "alertname", "label_text AS alert_labels", "ts", "true AS seen"
    )
    return (
        outliers.select(
            "*", F.explode_outer(candidate_alerts).alias("alertname", "alert_labels")
        )
        .join(breach_flags, ["alertname", "alert_labels", "ts"], "left")
        .groupBy(*SERIES_KEY, "direction", "stretch", "normal_value")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.max_by("value", F.abs("score")).alias("peak_value"),
            F.max(F.abs("score")).alias("peak_score"),
            F.count("seen").alias("seen"),
        )
        .filter(
            (F.col("seen") == 0)
            & (
                to_micros("ended_at") - to_micros("started_at")
                >= as_micros(min_duration)
            )
        )
        .select(
            *SERIES_KEY,
            "started_at",
            "ended_at",
            "direction",
            "normal_value",
            "peak_value",
            "peak_score"
        )
    )
