"""Relabeling rules and static labels for discovered scrape targets and log sources."""

from stockyard.functions.labels import Not, Regex
from stockyard.operators.telemetry.relabel import LabelRule, Target

LOG_NODE_ID_LABEL = "__meta_docker_container_label_com_docker_swarm_node_id"

_CONTAINER_NAME_RULE = LabelRule(
    "__meta_docker_container_name", "container_name", pattern="/(.*)"
)
_SWARM_SERVICE_RULE = LabelRule(
    "__meta_docker_container_label_com_docker_swarm_service_name", "swarm_service"
)

SCRAPE_TARGETS = (
    Target(
        {"__address__": Not("")},
        rules=(
            LabelRule("__address__", "instance"),
            LabelRule("__meta_docker_swarm_node_id", "node_id"),
            LabelRule("__meta_docker_swarm_node_hostname", "node_name"),
            _CONTAINER_NAME_RULE,
            _SWARM_SERVICE_RULE,
        ),
    ),
)

# Labels that distinguish this deployment's series from those of other deployments.
STATIC_LABELS = {"cluster": "main", "environment": "production"}

# Labels added to the series of each scrape job.
JOB_LABELS = {
    "prometheus": {"service": "prometheus", "node": "prometheus"},
    "airflow": {"service": "airflow", "component": "all"},
    "postgres": {"service": "postgres"},
    "redis": {"service": "redis"},
    "traefik": {"service": "traefik"},
    "statsd-exporter": {"service": "airflow-metrics"},
}

LOG_TARGETS = (
    Target(
        {"__path__": Regex("/var/log/[^/]*log")},
        [LabelRule("__path__", "filename")],
        labels={"job": "varlogs"},
    ),
    Target(
        {"__path__": ""},
        rules=(
            _CONTAINER_NAME_RULE,
            _SWARM_SERVICE_RULE,
            LabelRule(LOG_NODE_ID_LABEL, "node_id"),
            LabelRule(
                "__meta_docker_container_label_com_docker_swarm_task_name", "task_name"
            ),
        ),
    ),
)
