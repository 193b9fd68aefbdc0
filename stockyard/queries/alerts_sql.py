"""DuckDB SQL reference implementations of the alert rule and alert event queries."""

from stockyard.queries.metrics_sql import (
    DISK_AVAILABLE,
    MEMORY_USED,
    SAMPLES_CTE,
    DISK_SIZE_AND_FREE_METRICS,
    RECLAIMABLE_MEMORY_METRICS,
    sample_at_steps_sql,
    counter_growth_sql,
    label_value_sql,
    join_metrics_sql,
    label_text_sql,
)


def _rule_sql(
    name: str,
    points_sql: str,
    condition: str,
    for_seconds: int,
    severity: str,
    step: int = 30,
) -> str:
    """Build SQL for a rule's breaching steps. Gaps and islands: step index minus row number is constant per episode."""
    return f"""(
    SELECT '{name}' AS alertname, labels, ts, value,
           CASE WHEN epoch(ts - min(ts) OVER episode) >= {for_seconds} THEN 'firing' ELSE 'pending' END AS state,
           min(ts) OVER episode AS active_since, '{severity}' AS severity, label_map
    FROM (SELECT *, epoch(ts) - {step} * row_number() OVER (PARTITION BY labels ORDER BY ts) AS run
          FROM {points_sql} WHERE {condition})
    WINDOW episode AS (PARTITION BY labels, run))"""


def _history_sql(*rules: str, more: str = "") -> str:
    return f"{SAMPLES_CTE} SELECT * EXCLUDE (label_map) {more} FROM ({' UNION ALL '.join(rules)})"


def _transitions_sql(rule: str, step: int) -> str:
    return f"""{SAMPLES_CTE}, breaches AS {rule}
    SELECT labels, min(ts) AS ts, state, active_since, arg_min(value, ts) AS value
    FROM breaches GROUP BY labels, state, active_since
    UNION ALL SELECT labels, max(ts) + INTERVAL {step} SECOND AS after, 'resolved', active_since, NULL
    FROM breaches WHERE state = 'firing' GROUP BY labels, active_since
    HAVING after <= (SELECT max(m.ts) FROM metric_samples m)"""


def _down_rule_sql(
    name: str, series_filter: str, for_seconds: int, step: int = 30
) -> str:
    return _rule_sql(
        name,
        sample_at_steps_sql(series_filter, step),
        "value = 0",
        for_seconds,
        "critical",
        step,
    )


_NODE_CPU = f"""(
    SELECT coalesce('node_name=' || nullif({label_value_sql("node_name")}, ''), '') AS labels, ts,
           100 - avg(rate) * 100 AS value, any_value(label_map) AS label_map
    FROM {counter_growth_sql(f"metric = 'node_cpu_seconds_total' AND {label_value_sql('mode')} = 'idle'", 300)} GROUP BY 1, 2)"""

NODE_ALERTS = _history_sql(
    _down_rule_sql(
        "NodeDown", f"metric = 'up' AND {label_value_sql('job')} = 'node-exporter'", 120
    ),
    _rule_sql("HighCPUUsage", _NODE_CPU, "value > 80", 300, "warning"),
    _rule_sql("HighMemoryUsage", MEMORY_USED, "value > 85", 300, "warning"),
    _rule_sql(
        "DiskSpaceLow",
        DISK_AVAILABLE,
        f"value < 10 AND {label_value_sql('mountpoint')} = '/'",
        300,
        "critical",
    ),
)

_CONTAINER_AGE = f"""(SELECT * REPLACE (epoch(ts) - value AS value) FROM {sample_at_steps_sql("metric = 'container_last_seen'")})"""
_CONTAINER_CPU = f"""(SELECT *, rate * 100 AS value FROM {counter_growth_sql("metric = 'container_cpu_usage_seconds_total'", 300)})"""
_HIGH_CONTAINER_CPU = _rule_sql(
    "HighContainerCPU", _CONTAINER_CPU, "value > 200", 300, "warning"
)

CONTAINER_ALERTS = _history_sql(
    _rule_sql("ContainerDown", _CONTAINER_AGE, "value > 60", 60, "warning"),
    _HIGH_CONTAINER_CPU,
    more=f""", CASE alertname WHEN 'ContainerDown' THEN 'Container ' || {label_value_sql("container_name")} || ' is down'
               ELSE 'High CPU usage in container ' || {label_value_sql("container_name")} END AS summary""",
)

_TASK_FAILURES = f"""(SELECT *, increase AS value FROM {counter_growth_sql("metric = 'airflow_task_instance_failed'", 600)})"""

SERVICE_ALERTS = _history_sql(
    _down_rule_sql(
        "AirflowWebserverDown",
        f"metric = 'up' AND {label_value_sql('service')} = 'airflow-webserver'",
        60,
    ),
    _down_rule_sql(
        "AirflowSchedulerDown",
        f"metric = 'up' AND {label_value_sql('service')} = 'airflow-scheduler'",
        60,
    ),
    _down_rule_sql("PostgresDown", "metric = 'pg_up'", 60),
    _down_rule_sql("RedisDown", "metric = 'redis_up'", 60),
    _rule_sql("TooManyFailedTasks", _TASK_FAILURES, "value > 10", 300, "warning"),
)

_TARGETS_DOWN = _down_rule_sql("monitor_service_down", "metric = 'up'", 30, 15)
_HIGH_LOAD = _rule_sql(
    "high_cpu_load",
    sample_at_steps_sql("metric = 'node_load1'", 15),
    "value > 1.5",
    30,
    "warning",
    15,
)
_STORAGE_USED_PCT = join_metrics_sql(
    "(a - b) / nullif(a, 0) * 100",
    DISK_SIZE_AND_FREE_METRICS,
    f"{label_value_sql('fstype')} = 'aufs'",
    15,
)
_FLEET_MEMORY_USED_PCT = f"""(
    SELECT '' AS labels, ts, (total - spare) / nullif(total, 0) * 100 AS value, NULL AS label_map
    FROM (SELECT ts, sum(value) AS total FROM {sample_at_steps_sql("metric = 'node_memory_MemTotal_bytes'", 15)} GROUP BY ts)
    JOIN (SELECT ts, sum(value) AS spare FROM {join_metrics_sql("a + b + c", RECLAIMABLE_MEMORY_METRICS, step=15)} GROUP BY ts) USING (ts))"""

HOST_ALERTS = _history_sql(
    _TARGETS_DOWN,
    _HIGH_LOAD,
    _rule_sql(
        "high_memory_load", _FLEET_MEMORY_USED_PCT, "value > 85", 30, "warning", 15
    ),
    _rule_sql("high_storage_load", _STORAGE_USED_PCT, "value > 85", 30, "warning", 15),
)

ALL_BREACHES = " UNION ALL ".join(
    f"SELECT alertname, labels, ts, value, state, active_since, severity FROM ({alerts_sql})"
    for alerts_sql in (NODE_ALERTS, CONTAINER_ALERTS, SERVICE_ALERTS, HOST_ALERTS)
)

_IS_AIRFLOW_ALERT = """contains(',' || labels || ',', ',service=airflow,')
    OR contains(',' || labels || ',', ',job=airflow,') AND NOT contains(',' || labels, ',service=')"""

# Each rule has a single severity, so inhibition never applies here. Host rules are identified by their lowercase names.
GROUPED_BREACHES = f"""
WITH firing AS (SELECT *, alertname = lower(alertname) AS of_hosts FROM ({ALL_BREACHES}) WHERE state = 'firing')
SELECT ts, CASE WHEN of_hosts THEN 'slack' WHEN severity = 'critical' THEN 'critical-receiver'
                WHEN {_IS_AIRFLOW_ALERT} THEN 'airflow-receiver' ELSE 'default-receiver' END AS receiver,
       if(of_hosts, NULL, alertname) AS alertname,
       if(of_hosts, NULL, coalesce(nullif(regexp_extract(labels, '(?:^|,)cluster=([^,]+)', 1), ''), 'main')) AS cluster,
       count(*) AS alert_count, if(of_hosts, 'hosts', 'platform') AS monitor
FROM firing GROUP BY 1, 2, 3, 4, 6
"""

TARGET_DOWN_TRANSITIONS = (
    f"SELECT * EXCLUDE (value) FROM ({_transitions_sql(_TARGETS_DOWN, 15)})"
)
HIGH_LOAD_TRANSITIONS = (
    f"SELECT * EXCLUDE (value) FROM ({_transitions_sql(_HIGH_LOAD, 15)})"
)
CONTAINER_CPU_TRANSITIONS = _transitions_sql(_HIGH_CONTAINER_CPU, 30)

_EVENTS_CTE = f"""
WITH events AS (
    SELECT * REPLACE ({label_text_sql()} AS labels), coalesce(a.labels['cluster'], '') AS cluster,
           a.labels['node_id'] AS node_id,
           CASE WHEN severity = 'critical' THEN 'critical-receiver'
                WHEN a.labels['service'] = 'airflow' THEN 'airflow-receiver' ELSE 'default-receiver' END AS receiver
    FROM alert_events a),
firing AS (FROM events WHERE state = 'firing'),
audible AS (
    FROM firing w WHERE NOT EXISTS (
        FROM firing c WHERE w.severity = 'warning' AND c.severity = 'critical'
        AND c.ts = w.ts AND c.alertname = w.alertname AND c.cluster = w.cluster))
"""

_NOTIFICATION_GROUP_COLUMNS = (
    "receiver, alertname, cluster, count(DISTINCT [severity, labels]) AS alert_count, "
    + ", ".join(
        f"CASE WHEN count({annotation}) = count(*) AND count(DISTINCT {annotation}) = 1 THEN min({annotation}) END AS common_{annotation}"
        for annotation in ("summary", "description")
    )
)

ROUTED_EVENTS = (
    f"{_EVENTS_CTE} SELECT alertname, labels, ts, state, severity, receiver FROM events"
)
UNMUTED_ALERTS = f"{_EVENTS_CTE} SELECT DISTINCT alertname, severity, labels, ts, cluster FROM audible"
NOTIFICATION_GROUPS = f"{_EVENTS_CTE} SELECT ts, {_NOTIFICATION_GROUP_COLUMNS} FROM audible GROUP BY 1, 2, 3, 4"

RESOLVED_GROUPS = f"""{_EVENTS_CTE},
endings AS (
    SELECT * FROM events WHERE state = 'resolved' AND receiver IN ('critical-receiver', 'airflow-receiver')
    QUALIFY ts = min(ts) OVER (PARTITION BY alertname, severity, labels, active_since)),
owed AS (
    SELECT ts, {_NOTIFICATION_GROUP_COLUMNS}, min(active_since) AS first_active_since FROM endings e
    WHERE EXISTS (SELECT 1 FROM audible a
                  WHERE a.alertname = e.alertname AND a.severity IS NOT DISTINCT FROM e.severity
                    AND a.labels = e.labels AND a.active_since = e.active_since AND a.ts < e.ts)
    GROUP BY 1, 2, 3, 4)
SELECT ts, receiver, alertname, cluster, owed.alert_count AS resolved_count, first_active_since,
       coalesce(going_on.alert_count, 0) AS still_firing, owed.common_summary, owed.common_description
FROM owed LEFT JOIN (SELECT ts, {_NOTIFICATION_GROUP_COLUMNS} FROM audible GROUP BY 1, 2, 3, 4) going_on
    USING (ts, receiver, alertname, cluster)
"""

WINDOWED_GROUPS = f"""{_EVENTS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, {_NOTIFICATION_GROUP_COLUMNS} FROM firing GROUP BY 1, 2, 3, 4
"""

EPISODES = f"""{_EVENTS_CTE}
SELECT alertname, severity, labels, active_since, min(ts) FILTER (state = 'firing') AS fired_at,
       min(ts) FILTER (state = 'resolved') AS resolved_at, count(DISTINCT ts) FILTER (state = 'firing') AS firing_steps,
       max(value) FILTER (NOT isnan(value)) AS peak_value, epoch(resolved_at - fired_at) AS seconds_to_resolve
FROM events GROUP BY 1, 2, 3, 4
"""

LOGS_AROUND_ALERTS = f"""{_EVENTS_CTE},
episodes AS (SELECT alertname, node_id, active_since, max(ts) AS last_ts FROM firing WHERE node_id <> '' GROUP BY ALL),
lines AS (SELECT *, contains(translate(line, 'ERO', 'ero'), 'error') AS is_error FROM log_lines)
SELECT e.*, count(l.ts) AS line_count, count(*) FILTER (is_error) AS error_count,
       min(l.ts) FILTER (is_error) AS first_error_ts
FROM episodes e LEFT JOIN lines l
  ON l.labels['__meta_docker_container_label_com_docker_swarm_node_id'] = e.node_id
 AND l.ts BETWEEN active_since - INTERVAL 5 MINUTE AND last_ts
GROUP BY 1, 2, 3, 4
"""

LABELLED_LOG_LINES = """
SELECT ts, line, 'varlogs' AS job, labels['__path__'] AS filename, NULL::VARCHAR AS container_name,
       NULL::VARCHAR AS swarm_service, NULL::VARCHAR AS node_id, NULL::VARCHAR AS task_name
FROM log_lines WHERE regexp_full_match(labels['__path__'], '/var/log/[^/]*log')
UNION ALL
SELECT ts, line, NULL, NULL, nullif(regexp_extract(labels['__meta_docker_container_name'], '(?s)^/(.*)', 1), ''),
       nullif(labels['__meta_docker_container_label_com_docker_swarm_service_name'], ''),
       nullif(labels['__meta_docker_container_label_com_docker_swarm_node_id'], ''),
       nullif(labels['__meta_docker_container_label_com_docker_swarm_task_name'], '')
FROM log_lines WHERE coalesce(labels['__path__'], '') = ''
"""
