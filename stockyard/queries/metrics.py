"""Queries on scraped metric samples and StatsD scheduler events. The output `labels` column is a serialized string."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.labels import label, label_text
from stockyard.operators.telemetry import anomalies, events, formulas, health, series
from stockyard.operators.telemetry.alerts import AlertRule
from stockyard.operators.telemetry.counters import counter_growth
from stockyard.operators.telemetry.dashboards import evaluate_panels
from stockyard.operators.telemetry.names import NameRule, map_metric_names
from stockyard.operators.telemetry.relabel import Target, relabel
from stockyard.plans.monitoring import export_event_series
from stockyard.presets import metrics
from stockyard.presets.alerts import ALL_RULES
from stockyard.presets.event_names import FULL_RULES, SHORT_RULES
from stockyard.presets.labels import SCRAPE_TARGETS, STATIC_LABELS
from stockyard.presets.metrics import STEP
from stockyard.queries import format_labels
from stockyard.sources.store import Store
from stockyard.sources.tables import InputTables


def relabel_series(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[Target] = SCRAPE_TARGETS,
    static_labels: Mapping[str, str] = STATIC_LABELS,
    honor_labels: bool = True,
) -> DataFrame:
    """Relabel each series and return its final labels, sample count and time range."""
    label_sets = health.summarize_label_sets(_read_metric_samples(spark, data_dir))
    return format_labels(
        health.build_series_inventory(
            relabel(label_sets, targets, static_labels, honor_labels)
        )
    )


def select_series(
    spark: SparkSession,
    data_dir: str,
    selectors: Mapping[str, series.Selector] = metrics.SELECTORS,
) -> DataFrame:
    """Return the samples matching each named selector."""
    matched_samples = series.select_series(
        _read_metric_samples(spark, data_dir), selectors
    )
    return format_labels(matched_samples).select(
        "selector", "metric", "labels", "ts", "value"
    )


def samples_at_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest sample within the lookback window at each evaluation step."""
    return format_labels(_resample_to_steps(_read_metric_samples(spark, data_dir)))


def counter_rate(
    spark: SparkSession, data_dir: str, lookback: timedelta = metrics.RATE_RANGE
) -> DataFrame:
    """Compute each counter's per-second rate over a trailing window."""
    return _compute_counter_growth(spark, data_dir, lookback, "rate")


def counter_increase(
    spark: SparkSession, data_dir: str, lookback: timedelta = metrics.INCREASE_RANGE
) -> DataFrame:
    """Compute each counter's total increase over a trailing window."""
    return _compute_counter_growth(spark, data_dir, lookback, "increase")


def instant_rate(
    spark: SparkSession, data_dir: str, lookback: timedelta = metrics.RATE_RANGE
) -> DataFrame:
    """Compute each counter's per-second rate from its last two samples at each step."""
    return _compute_counter_growth(
        spark, data_dir, lookback, "instant_rate"
    ).withColumnRenamed("instant_rate", "rate")


def aggregate_by_labels(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("job",)
) -> DataFrame:
    """Compute the count, sum and mean of each metric's series at each step, per label value and overall."""
    return series.aggregate_by_labels(
        _resample_to_steps(_read_metric_samples(spark, data_dir), keep=by), by
    )


def combine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute memory and disk usage from series with matching labels."""
    samples = _read_metric_samples(spark, data_dir)
    usage = formulas.evaluate_formulas(
        samples, metrics.RESOURCE_USAGE, STEP, series.get_latest_sample_time(samples)
    )
    return format_labels(usage).select(
        F.col("formula").alias("expression"), "labels", "ts", "value"
    )


def stale_containers(
    spark: SparkSession, data_dir: str, max_age: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return the containers last seen more than `max_age` before each step."""
    samples = _read_metric_samples(spark, data_dir)
    last_seen = series.with_series_key(
        samples.filter(F.col("metric") == metrics.LAST_SEEN_METRIC), ["container_name"]
    )
    stale = series.find_stale_series(
        series.sample_at_steps(last_seen, STEP, series.get_latest_sample_time(samples)),
        max_age,
    )
    containers = stale.withColumn("container_name", label("container_name"))
    return format_labels(containers).select(
        "labels", "ts", "container_name", "age_seconds"
    )


def series_summary(
    spark: SparkSession, data_dir: str, interval: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Compute the mean, minimum, maximum and latest value of each series per interval."""
    return format_labels(
        series.summarize_series(
            _resample_to_steps(_read_metric_samples(spark, data_dir)), interval
        )
    )


def web_traffic_panels(
    spark: SparkSession, data_dir: str, step: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Evaluate the web dashboard panels: requests per second, connections, connection rates and CPU share."""
    samples = _read_metric_samples(spark, data_dir)
    return evaluate_panels(
        samples, metrics.WEB_PANELS, step, series.get_latest_sample_time(samples)
    )


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the availability, outage count and longest scrape gap of each monitored target."""
    health_checks = _read_metric_samples(spark, data_dir).filter(
        F.col("metric").isin(*metrics.HEALTH_METRICS)
    )
    return format_labels(health.target_availability(health_checks))


def disk_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each file system's available space and forecast the time until it is full."""
    disk_samples = _read_metric_samples(spark, data_dir).filter(
        F.col("metric") == metrics.AVAILABLE_DISK_METRIC
    )
    return format_labels(
        health.forecast_disk_fill(
            disk_samples, series.get_latest_sample_time(disk_samples)
        )
    ).drop("metric")


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and label values per metric and label key."""
    return health.estimate_label_cardinality(
        health.summarize_label_sets(_read_metric_samples(spark, data_dir))
    )


def metric_anomalies(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[AlertRule] = ALL_RULES,
    min_duration: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Find intervals in which a series deviated strongly from its baseline without triggering an alert rule."""
    samples = _read_metric_samples(spark, data_dir)
    is_timestamp = F.col("metric") == metrics.LAST_SEEN_METRIC
    return format_labels(
        anomalies.find_anomalies(
            samples, rules, metrics.is_counter(), is_timestamp, STEP, min_duration
        )
    )


def map_statsd_names(
    spark: SparkSession, data_dir: str, rules: Sequence[NameRule] = FULL_RULES
) -> DataFrame:
    """Map each scheduler event to a metric name and labels."""
    return format_labels(map_metric_names(_read_statsd_events(spark, data_dir), rules))


def map_statsd_names_short(
    spark: SparkSession, data_dir: str, rules: Sequence[NameRule] = SHORT_RULES
) -> DataFrame:
    """Return the metric, labels and event count for each event name, using rules that ignore the event kind."""
    event_counts = (
        _read_statsd_events(spark, data_dir)
        .groupBy("name")
        .agg(F.count("*").alias("event_count"))
    )
    return format_labels(map_metric_names(event_counts, rules)).select(
        "name", "metric", "labels", "event_count"
    )


def statsd_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the series of cumulative counters, latest gauge values and cumulative timer totals."""
    return export_event_series(
        Store.fresh(spark), _read_statsd_events(spark, data_dir)
    ).withColumn("labels", label_text())


def statsd_timer_quantiles(
    spark: SparkSession, data_dir: str, window: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of each timer per window."""
    return format_labels(
        events.compute_timer_quantiles(
            _read_statsd_events(spark, data_dir), FULL_RULES, window
        )
    )


def task_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the starts, successes, failures and mean duration of each scheduled task."""
    return events.summarize_task_outcomes(_read_statsd_events(spark, data_dir))


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("metric_samples")


def _read_statsd_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("statsd_events")


def _resample_to_steps(
    samples: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    return series.sample_at_steps(
        series.with_series_key(samples, keep),
        STEP,
        series.get_latest_sample_time(samples),
    )


def _compute_counter_growth(
    spark: SparkSession, data_dir: str, lookback: timedelta, measure_col: str
) -> DataFrame:
    samples = _read_metric_samples(spark, data_dir)
    growth = counter_growth(
        samples.filter(metrics.is_counter()),
        lookback,
        STEP,
        series.get_latest_sample_time(samples),
    )
    return format_labels(growth).select("metric", "labels", "ts", measure_col)
