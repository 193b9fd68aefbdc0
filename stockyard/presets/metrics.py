"""Scraped metric definitions and the derived metrics used by reports and dashboards."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of
from stockyard.functions.labels import Not, Regex
from stockyard.operators.telemetry.dashboards import Panel
from stockyard.operators.telemetry.formulas import Formula, instant_rate, latest, rate
from stockyard.operators.telemetry.series import Selector

STEP = timedelta(seconds=30)
RATE_RANGE = timedelta(minutes=5)
INCREASE_RANGE = timedelta(minutes=10)

HEALTH_METRICS = ("up", "pg_up", "redis_up")
FAILED_TASKS_METRIC = "airflow_task_instance_failed"
LAST_SEEN_METRIC = "container_last_seen"
AVAILABLE_DISK_METRIC = "node_filesystem_avail_bytes"


def counter_filters_by_range() -> dict[timedelta, Column]:
    """Return the filters that select counter metrics, keyed by the range used for their rate or increase."""
    return {
        RATE_RANGE: F.col("metric").endswith("_total"),
        INCREASE_RANGE: F.col("metric") == FAILED_TASKS_METRIC,
    }


def is_counter() -> Column:
    return any_of(counter_filters_by_range().values())


SELECTORS = {
    "exporter_up": Selector("up", {"job": "node-exporter"}),
    "other_stages": Selector(
        "nginx_connections_processed_total", {"stage": Not("any")}
    ),
    "nginx_cpu": Selector(
        "container_cpu_usage_seconds_total", {"name": Regex("nginx")}
    ),
}

RESOURCE_USAGE = {
    "memory_used_pct": Formula(
        [
            latest("node_memory_MemAvailable_bytes"),
            latest("node_memory_MemTotal_bytes"),
        ],
        lambda available, total: (1 - F.try_divide(available, total)) * 100,
    ),
    "memory_spare_bytes": Formula(
        [
            latest("node_memory_MemFree_bytes"),
            latest("node_memory_Buffers_bytes"),
            latest("node_memory_Cached_bytes"),
        ],
        lambda free, buffers, cached: free + buffers + cached,
    ),
    "disk_avail_pct": Formula(
        [latest(AVAILABLE_DISK_METRIC), latest("node_filesystem_size_bytes")],
        lambda available, size: F.try_divide(available, size) * 100,
    ),
    "disk_used_bytes": Formula(
        [latest("node_filesystem_size_bytes"), latest("node_filesystem_free_bytes")],
        lambda size, free: size - free,
    ),
}

WEB_PANELS = {
    "requests": Panel(
        Formula(
            [
                instant_rate(
                    "nginx_connections_processed_total", RATE_RANGE, stage="any"
                )
            ],
            F.sum,
            by=("stage",),
        ),
        legend="requests",
    ),
    "connections": Panel(
        Formula([latest("nginx_connections_current")], F.sum, by=("state",)),
        legend="{state}",
    ),
    "connection_rates": Panel(
        Formula(
            [
                instant_rate(
                    "nginx_connections_processed_total", RATE_RANGE, stage=Not("any")
                )
            ],
            F.sum,
            by=("stage",),
        ),
        legend="{stage}",
    ),
    "cpu": Panel(
        Formula(
            [
                rate(
                    "container_cpu_usage_seconds_total", RATE_RANGE, name=Regex("nginx")
                ),
                latest("node_cpu_seconds_total", mode="system"),
            ],
            lambda used, cores: F.try_divide(F.sum(used), F.count(cores)) * 100,
            by=(),
        ),
        legend="nginx",
    ),
}
