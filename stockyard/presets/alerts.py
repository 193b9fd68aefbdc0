"""The fifteen alert rules (thresholds, hold durations and message templates) and their routing policies."""

from datetime import timedelta

from pyspark.sql import functions as F

from stockyard.operators.telemetry.alerts import AlertRule, Threshold
from stockyard.operators.telemetry.dispatch import DispatchPolicy, Inhibition, Route
from stockyard.operators.telemetry.formulas import Formula, increase, latest, rate
from stockyard.operators.telemetry.monitors import Monitor
from stockyard.operators.telemetry.series import age
from stockyard.presets.labels import JOB_LABELS, STATIC_LABELS
from stockyard.presets.metrics import (
    AVAILABLE_DISK_METRIC,
    FAILED_TASKS_METRIC,
    INCREASE_RANGE,
    LAST_SEEN_METRIC,
    RATE_RANGE,
    RESOURCE_USAGE,
)

_DOWN_THRESHOLD = Threshold("==", 0)

NODE_RULES = (
    AlertRule(
        "NodeDown",
        Formula([latest("up", job="node-exporter")]),
        _DOWN_THRESHOLD,
        hold=timedelta(minutes=2),
        severity="critical",
        summary="Node {node_name} is down",
        description="Node {node_name} has been down for more than 2 minutes",
    ),
    AlertRule(
        "HighCPUUsage",
        Formula(
            [rate("node_cpu_seconds_total", RATE_RANGE, mode="idle")],
            lambda idle: 100 - F.avg(idle) * 100,
            by=("node_name",),
        ),
        Threshold(">", 80),
        hold=timedelta(minutes=5),
        severity="warning",
        summary="High CPU usage on {node_name}",
        description="CPU usage is above 80% for more than 5 minutes",
    ),
    AlertRule(
        "HighMemoryUsage",
        RESOURCE_USAGE["memory_used_pct"],
        Threshold(">", 85),
        hold=timedelta(minutes=5),
        severity="warning",
        summary="High memory usage on {node_name}",
        description="Memory usage is above 85% for more than 5 minutes",
    ),
    AlertRule(
        "DiskSpaceLow",
        Formula(
            [
                latest(AVAILABLE_DISK_METRIC, mountpoint="/"),
                latest("node_filesystem_size_bytes", mountpoint="/"),
            ],
            lambda available, size: F.try_divide(available, size) * 100,
        ),
        Threshold("<", 10),
        hold=timedelta(minutes=5),
        severity="critical",
        summary="Low disk space on {node_name}",
        description="Disk space is below 10% on {node_name}",
    ),
)

CONTAINER_RULES = (
    AlertRule(
        "ContainerDown",
        Formula([latest(LAST_SEEN_METRIC)], age),
        Threshold(">", 60),
        hold=timedelta(minutes=1),
        severity="warning",
        summary="Container {container_name} is down",
        description="Container {container_name} hasn't been seen for 1 minute",
    ),
    AlertRule(
        "HighContainerCPU",
        Formula(
            [rate("container_cpu_usage_seconds_total", RATE_RANGE)],
            lambda cores: cores * 100,
        ),
        Threshold(">", 200),
        hold=timedelta(minutes=5),
        severity="warning",
        summary="High CPU usage in container {container_name}",
        description="Container CPU usage is above 200% for 5 minutes",
    ),
)

SERVICE_RULES = (
    AlertRule(
        "AirflowWebserverDown",
        Formula([latest("up", service="airflow-webserver")]),
        _DOWN_THRESHOLD,
        hold=timedelta(minutes=1),
        severity="critical",
        summary="Airflow webserver is down",
        description="Airflow webserver has been down for 1 minute",
    ),
    AlertRule(
        "AirflowSchedulerDown",
        Formula([latest("up", service="airflow-scheduler")]),
        _DOWN_THRESHOLD,
        hold=timedelta(minutes=1),
        severity="critical",
        summary="Airflow scheduler is down",
        description="Airflow scheduler has been down for 1 minute",
    ),
    AlertRule(
        "TooManyFailedTasks",
        Formula([increase(FAILED_TASKS_METRIC, INCREASE_RANGE)]),
        Threshold(">", 10),
        hold=timedelta(minutes=5),
        severity="warning",
        summary="Many failed tasks detected",
        description="More than 10 tasks have failed in the last 10 minutes",
    ),
    AlertRule(
        "PostgresDown",
        Formula([latest("pg_up")]),
        _DOWN_THRESHOLD,
        hold=timedelta(minutes=1),
        severity="critical",
        summary="PostgreSQL is down",
        description="PostgreSQL database is not responding",
    ),
    AlertRule(
        "RedisDown",
        Formula([latest("redis_up")]),
        _DOWN_THRESHOLD,
        hold=timedelta(minutes=1),
        severity="critical",
        summary="Redis is down",
        description="Redis is not responding",
    ),
)

_FAST_RULE_TIMING = {"hold": timedelta(seconds=30), "step": timedelta(seconds=15)}

HOST_RULES = (
    AlertRule(
        "monitor_service_down",
        Formula([latest("up")]),
        _DOWN_THRESHOLD,
        severity="critical",
        summary="Monitor service non-operational",
        description="Service {instance} is down.",
        **_FAST_RULE_TIMING,
    ),
    AlertRule(
        "high_cpu_load",
        Formula([latest("node_load1")]),
        Threshold(">", 1.5),
        severity="warning",
        summary="Server under high load",
        description="Docker host is under high load, the avg load 1m is at {value}. "
        "Reported by instance {instance} of job {job}.",
        **_FAST_RULE_TIMING,
    ),
    AlertRule(
        "high_memory_load",
        Formula(
            [
                latest("node_memory_MemTotal_bytes"),
                *RESOURCE_USAGE["memory_spare_bytes"].readings,
            ],
            lambda total, *available: F.try_divide(
                F.sum(total) - F.sum(sum(available)), F.sum(total)
            )
            * 100,
            by=(),
        ),
        Threshold(">", 85),
        severity="warning",
        summary="Server memory is almost full",
        description="Docker host memory usage is {short_value}%. Reported by instance {instance} of job {job}.",
        **_FAST_RULE_TIMING,
    ),
    AlertRule(
        "high_storage_load",
        Formula(
            [
                latest("node_filesystem_size_bytes", fstype="aufs"),
                latest("node_filesystem_free_bytes", fstype="aufs"),
            ],
            lambda size, free: F.try_divide(size - free, size) * 100,
        ),
        Threshold(">", 85),
        severity="warning",
        summary="Server storage is almost full",
        description="Docker host storage usage is {short_value}%. Reported by instance {instance} of job {job}.",
        **_FAST_RULE_TIMING,
    ),
)

ALL_RULES = NODE_RULES + CONTAINER_RULES + SERVICE_RULES + HOST_RULES
RULES_BY_NAME = {rule.name: rule for rule in ALL_RULES}

# Route critical alerts to the on-call engineer, Airflow alerts to the data team, and the rest to the administrators.
TEAM_ROUTING_POLICY = DispatchPolicy(
    routes=(
        Route("critical-receiver", {"severity": "critical"}),
        Route("airflow-receiver", {"service": "airflow"}),
        Route("default-receiver"),
    ),
    group_by=("alertname", "cluster"),
    inhibitions=(
        Inhibition(
            {"severity": "critical"},
            {"severity": "warning"},
            equal=("alertname", "cluster"),
        ),
    ),
    send_resolved=("critical-receiver", "airflow-receiver"),
)

# Group all alerts into a single notification to one Slack channel.
SINGLE_CHANNEL_POLICY = DispatchPolicy(
    routes=(Route("slack"),), send_resolved=("slack",)
)

MONITORS = (
    Monitor(
        "platform",
        NODE_RULES + CONTAINER_RULES + SERVICE_RULES,
        TEAM_ROUTING_POLICY,
        STATIC_LABELS,
        JOB_LABELS,
    ),
    Monitor("hosts", HOST_RULES, SINGLE_CHANNEL_POLICY, {"monitor": "docker-hosts"}),
)
