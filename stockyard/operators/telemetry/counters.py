"""Counter increase and rate over a trailing time range.

Samples are pre-aggregated per series and time bucket, using the largest bucket size that aligns with every range
boundary. This distributes a hot series across as many tasks as there are buckets, and the per-series window
processes only one row per bucket. Times are epoch microseconds until the final projection.
"""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.times import (
    MICROS_PER_SECOND,
    ceil_to,
    from_micros,
    as_micros,
    to_micros,
)
from stockyard.operators.partitions import (
    Spread,
    make_partitioner,
    make_scan_partitioner,
)
from stockyard.operators.telemetry.series import (
    SERIES_KEY,
    distinct_samples,
    with_series_key,
    step_sequence_sql,
)


def counter_growth(
    samples: DataFrame,
    lookback: timedelta,
    step: timedelta,
    until: datetime,
    extra_columns: Sequence[str] = (),
    partitioner: Spread | None = None,
    n_samples: int | None = None,
) -> DataFrame:
    """Compute each series' growth at every step up to `until` that has at least two samples in (ts - lookback, ts].

    `increase` is the growth over the range, `rate` is the increase per second, and `instant_rate` is the slope
    between the last two samples. A decrease in value is treated as a counter reset to zero.
    `partitioner` and `n_samples` control partitioning, as in `sample_at_steps`.
    """
    n_samples = samples.count() if n_samples is None else n_samples
    partitioner = partitioner or make_partitioner(*SERIES_KEY, n_rows=n_samples)
    buckets = _summarise_buckets(
        samples,
        math.gcd(as_micros(lookback), as_micros(step)),
        extra_columns,
        n_samples,
    )
    return _extrapolate(
        _summarise_ranges(partitioner(buckets), lookback, step, until, extra_columns)
    ).select(
        *SERIES_KEY,
        *extra_columns,
        "labels",
        from_micros("step").alias("ts"),
        "increase",
        F.expr(f"increase / {lookback.total_seconds()}D AS rate"),
        "instant_rate",
    )


def _slope_sql(value_column: str, time_column: str) -> str:
    """Return SQL for the per-second rate since the sample with value `previous` at time `previous_at`."""
    return f"if({value_column} < previous, {value_column}, {value_column} - previous) / (({time_column} - previous_at) / {MICROS_PER_SECOND})"


def _summarise_buckets(
    samples: DataFrame, bucket_micros: int, extra_columns: Sequence[str], n_samples: int
) -> DataFrame:
    """Aggregate per series and bucket: the first and last samples, the amount `lost` to resets, and the last `slope`.

    Duplicate samples fall into the same bucket, so deduplication and aggregation share a single shuffle.
    """
    keys = ("bucket_hash", *SERIES_KEY, "bucket")
    window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY at)"
    aggregates = (
        "first(labels) AS labels",
        "count(*) AS samples",
        "min(at) AS first_at",
        "max(at) AS last_at",
        "min_by(value, at) AS opening",
        "max_by(value, at) AS closing",
        "sum(if(value < previous, previous, 0)) AS lost",
        f"max_by({_slope_sql('value', 'at')}, at) AS slope",
    )
    bucketed = (
        with_series_key(samples)
        .withColumn("bucket", ceil_to(to_micros("ts"), bucket_micros))
        .selectExpr("*", "xxhash64(series_hash, bucket) AS bucket_hash")
    )
    return (
        distinct_samples(
            bucketed,
            ("bucket_hash", "bucket", *extra_columns),
            make_scan_partitioner("bucket_hash", n_rows=n_samples),
        )
        .withColumn("at", to_micros("ts"))
        .selectExpr(
            "*",
            f"lag(value) {window_sql} AS previous",
            f"lag(at) {window_sql} AS previous_at",
        )
        .groupBy(*keys, *extra_columns)
        .agg(*map(F.expr, aggregates))
    )


def _summarise_ranges(
    buckets: DataFrame,
    lookback: timedelta,
    step: timedelta,
    until: datetime,
    extra_columns: Sequence[str],
) -> DataFrame:
    """Aggregate buckets into one row per series and step.

    A range depends only on its first bucket, its last bucket and buckets with a reset, so only those are exploded into it.
    """
    lookback_micros = as_micros(lookback)
    window_sql = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY bucket)"
    last_bucket_steps = step_sequence_sql(
        "bucket", "least(latest, next_bucket - 1)", step
    )
    first_bucket_steps = step_sequence_sql(
        f"greatest(bucket, previous_at + {lookback_micros})", "latest", step
    )
    all_steps = step_sequence_sql("bucket", "latest", step)
    aggregates = (
        "first(labels) AS labels",
        "max(samples_so_far) - min(samples_so_far - samples) - 1 AS intervals",
        "max(last_at) - min(first_at) AS span",
        f"min(first_at) - (step - {lookback_micros}) AS gap_before",
        "step - max(last_at) AS gap_after",
        "min_by(opening, bucket) AS opening",
        "max_by(closing, bucket) AS closing",
        f"sum(lost + if(opening < previous AND previous_at > step - {lookback_micros}, previous, 0)) AS lost",
        f"max_by(coalesce(slope, {_slope_sql('opening', 'first_at')}), bucket) AS instant_rate",
    )
    return (
        buckets.selectExpr(
            "*",
            f"sum(samples) {window_sql} AS samples_so_far",
            f"lag(closing) {window_sql} AS previous",
            f"lag(last_at) {window_sql} AS previous_at",
            f"lead(bucket) {window_sql} AS next_bucket",
            f"least(bucket + {lookback_micros - 1}, {as_micros(until)}) AS latest",
        )
        .selectExpr("*", "lost != 0 OR opening < previous AS restarted")
        .selectExpr(
            "*",
            f"explode(if(restarted, {all_steps}, concat({last_bucket_steps}, {first_bucket_steps}))) AS step",
        )
        .groupBy(*SERIES_KEY, *extra_columns, "step")
        .agg(*map(F.expr, aggregates))
        .filter("intervals > 0")
    )


def _extrapolate(ranges: DataFrame) -> DataFrame:
    """Compute `increase` by extrapolating the growth between the first and last samples to the range boundaries.

    A gap of at least 1.1 times the mean sample interval suggests that the series starts or ends inside the range,
    and counts as half an interval. Backward extrapolation stops where the counter would have been zero.
    """

    def effective_gap_sql(gap: str) -> str:
        return f"if(10 * {gap} * intervals >= 11 * span, span / intervals / 2, {gap})"

    start_gap = f"least({effective_gap_sql('gap_before')}, if(rise > 0 AND opening >= 0, span * opening / rise, NULL))"
    with_rise = ranges.selectExpr("*", "closing - opening + lost AS rise")
    return with_rise.selectExpr(
        "*",
        f"try_divide(rise * (span + {start_gap} + {effective_gap_sql('gap_after')}), span) AS increase",
    )
