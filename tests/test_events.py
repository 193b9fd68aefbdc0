"""Tests for mapping and aggregating scheduler events."""

import math

import pytest

from stockyard.operators.telemetry import events
from stockyard.operators.telemetry.names import NameRule, map_metric_names
from stockyard.presets.event_names import FULL_RULES, SHORT_RULES
from tests.support import time_at, rows, seconds, table

# One line per rule in FULL_RULES: StatsD name (without the Airflow ID prefix), metric (without `af_agg_`), extra labels.
ONE_NAME_PER_RULE = {
    "counter": """
        J_start job_start job_name=J
        J_end job_end job_name=J
        operator_failures_O operator_failures operator_name=O
        operator_successes_O operator_successes operator_name=O
        ti_failures ti_failures
        ti_successes ti_successes
        zombies_killed zombies_killed
        scheduler_heartbeat scheduler_heartbeat
        dag_processing.processes dag_processing_processes
        scheduler.tasks.killed_externally scheduler_tasks_killed_externally
        scheduler.tasks.running scheduler_tasks_running
        scheduler.tasks.starving scheduler_tasks_starving
        scheduler.orphaned_tasks.cleared scheduler_orphaned_tasks_cleared
        scheduler.orphaned_tasks.adopted scheduler_orphaned_tasks_adopted
        scheduler.critical_section_busy scheduler_critical_section_busy
        sla_email_notification_failure sla_email_notification_failure
        ti.start.D.T ti_start dag_id=D task_id=T
        ti.finish.D.T.S ti_finish dag_id=D task_id=T state=S
        dag.callback_exceptions dag_callback_exceptions
        celery.task_timeout_error celery_task_timeout_error""",
    "gauge": """
        dagbag_size dagbag_size
        dag_processing.import_errors dag_processing_import_errors
        dag_processing.total_parse_time dag_processing_total_parse_time
        dag_processing.processor_timeouts dag_processing_processor_timeouts
        dag_processing.last_runtime.F dag_processing_last_runtime dag_file=F
        dag_processing.last_run.seconds_ago.F dag_processing_last_run_seconds dag_file=F
        executor.open_slots executor_open_slots
        executor.queued_tasks executor_queued_tasks
        executor.running_tasks executor_running_tasks
        pool.open_slots.P pool_open_slots pool_name=P
        pool.queued_slots.P pool_queued_slots pool_name=P
        pool.running_slots.P pool_running_slots pool_name=P
        pool.starving_tasks.P pool_starving_tasks pool_name=P
        smart_sensor_operator.poked_tasks smart_sensor_operator_poked_tasks
        smart_sensor_operator.poked_success smart_sensor_operator_poked_success
        smart_sensor_operator.poked_exception smart_sensor_operator_poked_exception
        smart_sensor_operator.exception_failures smart_sensor_operator_exception_failures
        smart_sensor_operator.infra_failures smart_sensor_operator_infra_failures""",
    "observer": """
        dagrun.dependency-check.D dagrun_dependency_check dag_id=D
        dag.D.T.duration dag_task_duration dag_id=D task_id=T
        dag_processing.last_duration.F dag_processing_duration dag_file=F
        dagrun.duration.success.D dagrun_duration_success dag_id=D
        dagrun.duration.failed.D dagrun_duration_failed dag_id=D
        dagrun.schedule_delay.D dagrun_schedule_delay dag_id=D
        scheduler.critical_section_duration scheduler_critical_section_duration
        dagrun.D.first_task_scheduling_delay dagrun_first_task_scheduling_delay dag_id=D""",
}


def apply_mapping_rules(spark, rules, names, kind="counter") -> dict:
    mapped_df = map_metric_names(
        table(
            spark, "statsd_events", [(time_at(0), name, kind, 1.0) for name in names]
        ),
        rules,
    )
    return {
        row.name: (row.metric, row.labels, row.label_text)
        for row in mapped_df.collect()
    }


def assert_mapped(spark, rules, cases: dict) -> None:
    def format_labels(labels: dict) -> str:
        return ",".join(f"{key}={value}" for key, value in sorted(labels.items()))

    assert apply_mapping_rules(spark, rules, cases) == {
        name: (m, labels, format_labels(labels)) for name, (m, labels) in cases.items()
    }


@pytest.mark.parametrize("kind", ONE_NAME_PER_RULE)
def test_each_full_rule_maps_to_expected_metric_and_labels(spark, kind):
    expected = {
        f"a.{name}": (
            f"af_agg_{metric}",
            dict(pair.split("=") for pair in ["airflow_id=a", *labels]),
        )
        for name, metric, *labels in map(
            str.split, ONE_NAME_PER_RULE[kind].strip().splitlines()
        )
    }
    assert len(expected) == sum(rule.kind == kind for rule in FULL_RULES)
    assert {
        name: mapped[:2]
        for name, mapped in apply_mapping_rules(
            spark, FULL_RULES, expected, kind
        ).items()
    } == expected


def test_full_rules_handle_edge_cases(spark):
    dag_labels = {"airflow_id": "a", "dag_id": "d"}
    cases = {
        "a.ti.finish.d.t.success": (
            "af_agg_ti_finish",
            dag_labels | {"task_id": "t", "state": "success"},
        ),
        "a.ti.start.d.wait_start": (
            "af_agg_ti_start",
            dag_labels | {"task_id": "wait_start"},
        ),
        "a.ti.start.d.": ("af_agg_ti_start", dag_labels),
        "a.b.my_job_start": (
            "af_agg_job_start",
            {"airflow_id": "a.b", "job_name": "my_job"},
        ),
        "a.operator_failures_x.y": (
            "af_agg_operator_failures",
            {"airflow_id": "a", "operator_name": "x.y"},
        ),
        "a.operator_failures_x_end": (
            "af_agg_job_end",
            {"airflow_id": "a", "job_name": "operator_failures_x"},
        ),
        ".ti_failures": ("af_agg_ti_failures", {}),
        "a.dagbag_size": ("a_dagbag_size", {}),
        "a.TI_failures": ("a_TI_failures", {}),
        "a.x_start\n": ("a_x_start\n", {}),
        "." * 20: ("_" * 20, {}),
        "": ("", {}),
    }
    assert_mapped(spark, FULL_RULES, cases)


def test_full_rules_have_unique_metrics_and_no_shadowed_glob_patterns(spark):
    assert len({rule.metric for rule in FULL_RULES}) == 46
    for kind in ("counter", "gauge", "observer"):
        examples = {
            r.pattern.replace("*", "x"): r.metric
            for r in FULL_RULES
            if r.kind == kind and not r.regex
        }
        assert {
            name: mapped[0]
            for name, mapped in apply_mapping_rules(
                spark, FULL_RULES, examples, kind
            ).items()
        } == examples


def test_short_rules_map_to_expected_metrics_and_labels(spark):
    cases = {
        "airflow.dag.d.t.duration": (
            "airflow_d_t",
            {"job": "airflow", "component": "dag", "task": "duration"},
        ),
        "airflow.pool.operator_failures.x": ("airflow_operator_failures", {}),
        "airflow.pool.{2}.$1": ("airflow_pool_$1", {"pool": "{2}"}),
        "airflow.executor.": ("airflow_executor_", {}),
    }
    assert_mapped(spark, SHORT_RULES, cases)


def test_mapping_accepts_custom_rules(spark):
    assert_mapped(spark, [], {"a.b": ("a_b", {})})
    rules = [
        NameRule("a.*", "never", kind="gauge"),
        NameRule("*.*", "m", {"both": "{2}/{1}!"}),
    ]
    assert_mapped(spark, rules, {"a.b": ("m", {"both": "b/a!"})})


def test_exported_counters_accumulate_and_gauges_keep_latest_value(spark):
    values = [
        (0, 5.0),
        (14, 2.0),
        (14, 1.0),
        (14.5, math.nan),
        (15, 4.0),
        (15, 4.0),
        (100, -math.inf),
    ]
    records = [
        (time_at(second), "x", kind, value)
        for second, value in values
        for kind in ("counter", "gauge", "Gauge")
    ]
    exported_df = events.export_series(
        table(spark, "statsd_events", records), SHORT_RULES, seconds(15)
    )
    assert rows(exported_df, "kind", "window_end", "total_events", "value") == [
        ("counter", time_at(15), 3, 8),
        ("counter", time_at(30), 5, 16),
        ("gauge", time_at(15), 3, 2),
        ("gauge", time_at(30), 5, 4),
    ]


def test_timer_quantiles_merge_across_partitions(spark):
    timings = [
        (time_at(0), "t", "observer", float(value))
        for value in (*range(1, 10_001), math.nan, math.inf)
    ]
    result = events.compute_timer_quantiles(
        table(spark, "statsd_events", timings).repartition(7), [], seconds(60)
    ).first()
    assert result.event_count == 10_000
    assert (result.p50, result.p90, result.p99) == pytest.approx(
        (5000, 9000, 9900), abs=10
    )


def test_task_outcomes_ignore_malformed_names_and_wrong_metric_kinds(spark):
    counters = {
        "start.d.t": 5,
        "finish.d.t.success": 3,
        "finish.d.t.failed": 1,
        "finish.d.t.skipped": 1,
    }
    counters |= {"finish.d.t.": 9, "start..t": 9, "start.d.t.x": 9}
    records = [
        (time_at(0), f"a.ti.{name}", "counter", float(value))
        for name, value in counters.items()
    ]
    durations = [("observer", 1.0), ("observer", 2.0), ("gauge", 9.0)]
    records += [
        (time_at(0), "a.dag.d.u.duration", kind, value) for kind, value in durations
    ]
    assert rows(
        events.summarize_task_outcomes(table(spark, "statsd_events", records))
    ) == [
        ("a", "d", "t", 5, 3, 1, 1, 0.25, None),
        ("a", "d", "u", 0, 0, 0, 0, None, 1.5),
    ]
