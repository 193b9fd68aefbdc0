"""Rules that map Airflow event names to metric names and labels."""

from stockyard.operators.telemetry.events import COUNTER, GAUGE, OBSERVER
from stockyard.operators.telemetry.names import NameRule


def _build_name_rule(
    metric_type: str,
    pattern: str,
    *label_names: str,
    metric: str | None = None,
    regex: bool = False,
) -> NameRule:
    """Map the first capture group to `airflow_id` and the rest to `label_names`. `metric` defaults to the pattern's literal segments."""
    metric = metric or "_".join(
        segment for segment in pattern.split(".") if segment != "*"
    )
    label_templates = {
        name: f"{{{group_index}}}"
        for group_index, name in enumerate(("airflow_id", *label_names), 1)
    }
    return NameRule(pattern, f"af_agg_{metric}", label_templates, metric_type, regex)


# One metric per event type, shared across all Airflow deployments.
FULL_RULES = (
    _build_name_rule(
        COUNTER, r"(.+)\.(.+)_start", "job_name", metric="job_start", regex=True
    ),
    _build_name_rule(
        COUNTER, r"(.+)\.(.+)_end", "job_name", metric="job_end", regex=True
    ),
    _build_name_rule(
        COUNTER,
        r"(.+)\.operator_failures_(.+)",
        "operator_name",
        metric="operator_failures",
        regex=True,
    ),
    _build_name_rule(
        COUNTER,
        r"(.+)\.operator_successes_(.+)",
        "operator_name",
        metric="operator_successes",
        regex=True,
    ),
    _build_name_rule(COUNTER, "*.ti_failures"),
    _build_name_rule(COUNTER, "*.ti_successes"),
    _build_name_rule(COUNTER, "*.zombies_killed"),
    _build_name_rule(COUNTER, "*.scheduler_heartbeat"),
    _build_name_rule(COUNTER, "*.dag_processing.processes"),
    _build_name_rule(COUNTER, "*.scheduler.tasks.killed_externally"),
    _build_name_rule(COUNTER, "*.scheduler.tasks.running"),
    _build_name_rule(COUNTER, "*.scheduler.tasks.starving"),
    _build_name_rule(COUNTER, "*.scheduler.orphaned_tasks.cleared"),
    _build_name_rule(COUNTER, "*.scheduler.orphaned_tasks.adopted"),
    _build_name_rule(COUNTER, "*.scheduler.critical_section_busy"),
    _build_name_rule(COUNTER, "*.sla_email_notification_failure"),
    _build_name_rule(COUNTER, "*.ti.start.*.*", "dag_id", "task_id"),
    _build_name_rule(COUNTER, "*.ti.finish.*.*.*", "dag_id", "task_id", "state"),
    _build_name_rule(COUNTER, "*.dag.callback_exceptions"),
    _build_name_rule(COUNTER, "*.celery.task_timeout_error"),
    _build_name_rule(GAUGE, "*.dagbag_size"),
    _build_name_rule(GAUGE, "*.dag_processing.import_errors"),
    _build_name_rule(GAUGE, "*.dag_processing.total_parse_time"),
    _build_name_rule(GAUGE, "*.dag_processing.last_runtime.*", "dag_file"),
    _build_name_rule(
        GAUGE,
        "*.dag_processing.last_run.seconds_ago.*",
        "dag_file",
        metric="dag_processing_last_run_seconds",
    ),
    _build_name_rule(GAUGE, "*.dag_processing.processor_timeouts"),
    _build_name_rule(GAUGE, "*.executor.open_slots"),
    _build_name_rule(GAUGE, "*.executor.queued_tasks"),
    _build_name_rule(GAUGE, "*.executor.running_tasks"),
    _build_name_rule(GAUGE, "*.pool.open_slots.*", "pool_name"),
    _build_name_rule(GAUGE, "*.pool.queued_slots.*", "pool_name"),
    _build_name_rule(GAUGE, "*.pool.running_slots.*", "pool_name"),
    _build_name_rule(GAUGE, "*.pool.starving_tasks.*", "pool_name"),
    _build_name_rule(GAUGE, "*.smart_sensor_operator.poked_tasks"),
    _build_name_rule(GAUGE, "*.smart_sensor_operator.poked_success"),
    _build_name_rule(GAUGE, "*.smart_sensor_operator.poked_exception"),
    _build_name_rule(GAUGE, "*.smart_sensor_operator.exception_failures"),
    _build_name_rule(GAUGE, "*.smart_sensor_operator.infra_failures"),
    _build_name_rule(
        OBSERVER,
        "*.dagrun.dependency-check.*",
        "dag_id",
        metric="dagrun_dependency_check",
    ),
    _build_name_rule(
        OBSERVER, "*.dag.*.*.duration", "dag_id", "task_id", metric="dag_task_duration"
    ),
    _build_name_rule(
        OBSERVER,
        "*.dag_processing.last_duration.*",
        "dag_file",
        metric="dag_processing_duration",
    ),
    _build_name_rule(OBSERVER, "*.dagrun.duration.success.*", "dag_id"),
    _build_name_rule(OBSERVER, "*.dagrun.duration.failed.*", "dag_id"),
    _build_name_rule(OBSERVER, "*.dagrun.schedule_delay.*", "dag_id"),
    _build_name_rule(OBSERVER, "*.scheduler.critical_section_duration"),
    _build_name_rule(OBSERVER, "*.dagrun.*.first_task_scheduling_delay", "dag_id"),
)

# Rules for a single deployment, where capture groups also form the metric name. Existing series depend on two
# quirks: the first rule shadows the second, and the operator label references a nonexistent capture group.
SHORT_RULES = (
    NameRule(
        "airflow.*.*.*.*",
        "airflow_{2}_{3}",
        {"job": "airflow", "component": "{1}", "task": "{4}"},
    ),
    NameRule("airflow.dag.*.*.*", "airflow_dag_{2}_{3}", {"dag_id": "{1}"}),
    NameRule(
        "airflow.task.*.*.*.*",
        "airflow_task_{2}_{3}",
        {"dag_id": "{1}", "task_id": "{4}"},
    ),
    NameRule(
        "airflow.*.operator_successes.*",
        "airflow_operator_successes",
        {"operator": "{3}"},
    ),
    NameRule(
        "airflow.*.operator_failures.*",
        "airflow_operator_failures",
        {"operator": "{3}"},
    ),
    NameRule("airflow.pool.*.*", "airflow_pool_{2}", {"pool": "{1}"}),
    NameRule("airflow.executor.*", "airflow_executor_{1}"),
    NameRule("airflow.celery.*", "airflow_celery_{1}"),
)
