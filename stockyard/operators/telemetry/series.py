"""Selecting series, aligning them to evaluation steps and summarizing them.

A samples table has `metric`, `labels`, `ts` and `value` columns, and a series is a metric with one label set.
Results have the same columns, plus `label_text` and `series_hash` as grouping and join keys. Spark prunes the
label map from every shuffle when the caller does not use it. Aggregating a map forces a sort, so callers should
precompute what they need and pass it as `attribute_cols`: plain columns that are constant within a series.

NaN and infinite samples are ignored, and samples with the same series and timestamp are deduplicated to the
maximum value. Steps are aligned to the epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of, prepend_key_hash, is_finite
from stockyard.functions.labels import (
    Matchers,
    label,
    label_text,
    matches_labels,
    select_labels,
)
from stockyard.functions.times import (
    EPOCH,
    ceil_to,
    epoch_seconds,
    from_micros,
    as_micros,
    to_micros,
)
from stockyard.operators.partitions import (
    Spread,
    make_partitioner,
    make_scan_partitioner,
)

SERIES_KEY = ("series_hash", "metric", "label_text")

LOOKBACK = timedelta(minutes=5)


@dataclass(frozen=True)
class Selector:
    """Selects the series of one metric whose labels satisfy the matchers."""

    metric: str
    matchers: Matchers = field(default_factory=dict)

    def selects(self) -> Column:
        metric_matches = F.col("metric") == self.metric
        return (
            metric_matches & matches_labels(self.matchers)
            if self.matchers
            else metric_matches
        )


def get_latest_sample_time(samples: DataFrame) -> datetime:
    """Return the latest sample timestamp, the upper bound for evaluation, or the epoch if there are no samples."""
    return samples.agg(F.max("ts")).first()[0] or EPOCH


def with_series_key(
    samples: DataFrame, keep_labels: Sequence[str] | None = None
) -> DataFrame:
    """Return the finite samples with their `SERIES_KEY` columns, pruning `labels` to `keep_labels` if given."""
    if "label_text" not in samples.columns:
        samples = samples.filter(is_finite("value")).withColumn(
            "label_text", label_text()
        )
        samples = samples.withColumn("series_hash", F.xxhash64("metric", "label_text"))
    return (
        samples
        if keep_labels is None
        else samples.withColumn("labels", select_labels(keep_labels))
    )


def distinct_samples(
    samples: DataFrame, attribute_cols: Sequence[str] = (), spread: Spread | None = None
) -> DataFrame:
    """Deduplicate to one finite sample per series and timestamp.

    `spread` repartitions the samples first. The default partitions by series and timestamp, sized by row count.
    """
    spread = spread or make_scan_partitioner(
        "series_hash", "ts", n_rows=samples.count()
    )
    return (
        spread(with_series_key(samples))
        .groupBy(*prepend_key_hash(*SERIES_KEY, "ts"), *attribute_cols)
        .agg(F.max("value").alias("value"), F.first("labels").alias("labels"))
        .drop("fingerprint")
    )


def select_series(samples: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Return the deduplicated samples that match each named `selector`, using a single scan."""
    matcher_labels = {
        name for selector in selectors.values() for name in selector.matchers
    }
    filtered = samples.filter(
        any_of(selector.selects() for selector in selectors.values())
    )
    names = F.array(
        *(F.when(selector.selects(), name) for name, selector in selectors.items())
    )
    tagged = distinct_samples(
        with_series_key(filtered, sorted(matcher_labels))
    ).withColumn("selector", F.explode(names))
    return tagged.dropna(subset="selector")


def step_sequence_sql(first: str, last: str, step: timedelta) -> str:
    """Build SQL for the array of steps from `first` to `last` inclusive, all in epoch microseconds."""
    start = f"({first}) + pmod(-({first}), {as_micros(step)})"
    return (
        f"if({start} <= {last}, sequence({start}, {last}, {as_micros(step)}L), array())"
    )


def sample_at_steps(
    samples: DataFrame,
    step: timedelta,
    until: datetime,
    lookback: timedelta = LOOKBACK,
    attribute_cols: Sequence[str] = (),
    spread: Spread | None = None,
    n_samples: int | None = None,
) -> DataFrame:
    """Return each series' latest sample within `lookback`, and its `sample_ts`, at every step up to `until`.

    Steps without such a sample are omitted. This as-of lookup needs no join. Samples are first reduced to one per
    series and step, so the window size is bounded by the time range regardless of sample rate. Each sample is then
    forward-filled until the next one, after `spread` repartitions the series. The partition count is derived from
    `n_samples`, which is counted if not given.
    """
    n_samples = samples.count() if n_samples is None else n_samples
    spread = spread or make_partitioner(*SERIES_KEY, n_rows=n_samples)
    next_step_sql = (
        f"lead(step) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY step)"
    )
    last_valid_sql = f"least(replaced - 1, sample.at + {as_micros(lookback) - 1}, {as_micros(until)})"
    return (
        with_series_key(samples)
        .withColumn("at", to_micros("ts"))
        .withColumn("step", ceil_to("at", as_micros(step)))
        .transform(make_scan_partitioner("series_hash", "step", n_rows=n_samples))
        .groupBy(*prepend_key_hash(*SERIES_KEY, "step"), *attribute_cols)
        .agg(
            F.expr("max(struct(at, value)) AS sample"),
            F.expr("first(labels) AS labels"),
        )
        .transform(spread)
        .selectExpr("*", f"{next_step_sql} AS replaced")
        .selectExpr(
            "*", f"explode({step_sequence_sql('step', last_valid_sql, step)}) AS at"
        )
        .withColumns({"ts": from_micros("at"), "sample_ts": from_micros("sample.at")})
        .select(
            *SERIES_KEY, *attribute_cols, "labels", "ts", "sample.value", "sample_ts"
        )
    )


def aggregate_by_labels(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, sum and mean of each metric's series at every step, grouped by the `by` labels and overall.

    The overall rows have `scope` 'all' and empty labels. They are rolled up from the groups, not the series.
    """
    groups = points.groupBy(
        "metric", *(label(name).alias(name) for name in by), "ts"
    ).agg(F.count("*").alias("series"), F.sum("value").alias("total"))
    grouping_sets = (
        [["metric", "ts"], ["metric", *by, "ts"]] if by else [["metric", "ts"]]
    )
    return (
        groups.groupingSets(grouping_sets, "metric", *by, "ts")
        .agg(
            F.when(F.lit(bool(by)) & (F.grouping_id() == 0), ",".join(by))
            .otherwise("all")
            .alias("scope"),
            F.sum("series").alias("series_count"),
            F.sum("total").alias("value_sum"),
            (F.sum("total") / F.sum("series")).alias("value_mean"),
        )
        .fillna("", list(by))
        .select("scope", "metric", *by, "ts", "series_count", "value_sum", "value_mean")
    )


def age(last_seen: Column) -> Column:
    """Return the seconds elapsed from `last_seen`, in epoch seconds, to the row's `ts`."""
    return epoch_seconds("ts") - last_seen


def find_stale_series(last_seen: DataFrame, max_age: timedelta) -> DataFrame:
    """Return the points whose value, a timestamp in epoch seconds, is older than `max_age`, adding `age_seconds`."""
    with_age = last_seen.withColumn("age_seconds", age(F.col("value")))
    return with_age.filter(F.col("age_seconds") > max_age.total_seconds())


def summarize_series(points: DataFrame, span: timedelta) -> DataFrame:
    """Compute dashboard legend statistics per series and span. A span includes its end but not its start."""
    span_end = from_micros(ceil_to(to_micros("ts"), as_micros(span))).alias("span_end")
    return points.groupBy(*SERIES_KEY, span_end).agg(
        F.count("*").alias("point_count"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by("value", "ts").alias("last_value"),
    )
