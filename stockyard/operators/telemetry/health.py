"""Reports on the monitored fleet and on the metric store itself."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.aggregates import estimate_distinct
from stockyard.functions.labels import label_text, present_labels
from stockyard.functions.times import (
    MICROS_PER_SECOND,
    floor_to,
    as_micros,
    timestamp_literal,
    to_micros,
)
from stockyard.operators.telemetry.series import SERIES_KEY, distinct_samples

# Each series is sorted within time buckets of this length, so a high-volume series is spread across many tasks.
_BUCKET_DURATION = timedelta(minutes=2)


def target_availability(samples: DataFrame) -> DataFrame:
    """Compute availability, outage count and longest sample gap per health series, where 0 means down."""
    ts_micros = to_micros("ts")
    is_down = F.col("value") == 0
    sample_runs = distinct_samples(samples).select(
        *SERIES_KEY,
        floor_to(ts_micros, as_micros(_BUCKET_DURATION)).alias("stretch"),
        ts_micros.alias("first_at"),
        ts_micros.alias("last_at"),
        is_down.alias("starts_down"),
        is_down.alias("ends_down"),
        F.lit(1).alias("samples"),
        (~is_down).cast("int").alias("samples_up"),
        is_down.cast("int").alias("outages"),
        F.lit(None).cast("long").alias("longest_gap"),
    )
    return _merge_run_summaries(
        _merge_run_summaries(sample_runs, *SERIES_KEY, "stretch"), *SERIES_KEY
    ).select(
        *SERIES_KEY,
        F.col("samples").alias("sample_count"),
        (F.col("samples_up") / F.col("samples")).alias("availability"),
        F.col("outages").alias("outage_count"),
        (F.col("longest_gap") / MICROS_PER_SECOND).alias("longest_gap_seconds"),
    )


def _merge_run_summaries(runs: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries of consecutive runs of samples into one summary per key, with the same summary columns."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    boundary_cols = {
        "gap": F.col("first_at") - F.lag("last_at").over(window),
        "same_outage": F.col("starts_down") & F.lag("ends_down").over(window),
    }
    return (
        runs.withColumns(boundary_cols)
        .groupBy(*keys)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min_by("starts_down", "first_at").alias("starts_down"),
            F.max_by("ends_down", "first_at").alias("ends_down"),
            F.sum("samples").alias("samples"),
            F.sum("samples_up").alias("samples_up"),
            (F.sum("outages") - F.count_if("same_outage")).alias("outages"),
            F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )


def forecast_disk_fill(available_bytes: DataFrame, origin: datetime) -> DataFrame:
    """Fit a least-squares line to each file system's available space and estimate when it reaches zero.

    Time is measured from `origin`, which only preserves numerical precision. Any time near the samples works.
    """
    seconds = (
        to_micros("ts") - to_micros(timestamp_literal(origin))
    ) / MICROS_PER_SECOND
    slope = F.when(F.min("value") == F.max("value"), 0.0).otherwise(
        F.regr_slope("value", "seconds")
    )
    trends = (
        distinct_samples(available_bytes)
        .withColumn("seconds", seconds)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.max("ts").alias("last_ts"),
            slope.alias("bytes_per_second"),
            (F.avg("value") + slope * (F.max("seconds") - F.avg("seconds"))).alias(
                "fitted_bytes"
            ),
        )
        .filter(F.col("sample_count") > 1)
    )
    remaining_bytes = F.greatest("fitted_bytes", F.lit(0.0))
    fill_rate = -F.col("bytes_per_second")
    return trends.withColumn(
        "seconds_to_full", F.when(fill_rate > 0, remaining_bytes / fill_rate)
    )


def summarize_label_sets(samples: DataFrame) -> DataFrame:
    """Return the sample count and time range for each metric and raw (unnormalized) label map.

    Comparing maps entry by entry is cheap and leaves only a few rows per series, so downstream label processing
    runs once per series instead of once per sample.
    """
    return (
        samples.groupBy(
            "metric",
            F.map_keys("labels").alias("keys"),
            F.map_values("labels").alias("values"),
        )
        .agg(
            F.count("*").alias("sample_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("labels", F.map_from_arrays("keys", "values"))
        .drop("keys", "values")
    )


def build_series_inventory(label_sets: DataFrame) -> DataFrame:
    """Roll up the output of `summarize_label_sets` to one row per series, merging equivalent label maps."""
    return label_sets.groupBy("metric", label_text().alias("label_text")).agg(
        F.sum("sample_count").alias("sample_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def estimate_label_cardinality(label_sets: DataFrame) -> DataFrame:
    """Count samples and estimate distinct series and values per metric and label, from `summarize_label_sets`."""
    entries = F.explode(present_labels()).alias("label_key", "label_value")
    return (
        label_sets.withColumn("label_text", label_text())
        .select("metric", "label_text", "sample_count", entries)
        .groupBy("metric", "label_key")
        .agg(
            F.sum("sample_count").alias("sample_count"),
            estimate_distinct("label_text").alias("series_count"),
            estimate_distinct("label_value").alias("value_count"),
        )
    )
