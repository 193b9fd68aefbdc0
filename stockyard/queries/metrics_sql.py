"""DuckDB SQL versions of the metric and scheduler event queries, which expand each sample to every step in range."""

import re
from collections.abc import Sequence

from stockyard.operators.telemetry.names import NameRule
from stockyard.presets.event_names import FULL_RULES, SHORT_RULES


def label_text_sql(labels_col: str = "labels") -> str:
    return f"""coalesce(array_to_string(list_transform(
        list_sort(list_filter(map_entries({labels_col}), lambda e: e.value <> '')),
        lambda e: e.key || '=' || e.value), ','), '')"""


def label_value_sql(name: str) -> str:
    return f"coalesce(label_map['{name}'], '')"


SAMPLES_CTE = f"""
WITH samples AS MATERIALIZED (
    SELECT metric, label_text AS labels, any_value(m.labels) AS label_map, ts AS sample_ts, max(value) AS value
    FROM (SELECT *, {label_text_sql()} AS label_text FROM metric_samples) m
    WHERE isfinite(value) GROUP BY metric, label_text, ts)
"""


def _samples_in_range_sql(condition: str, lookback_seconds: int, step: int) -> str:
    """Build a subquery that repeats each sample for every step `ts` whose lookback window contains it."""
    return f"""(
        SELECT * FROM (
            SELECT *, make_timestamp((epoch_us(sample_ts) // {step * 10**6} + unnest(range({lookback_seconds // step + 2})))
                                     * {step * 10**6}) AS ts
            FROM samples WHERE {condition})
        WHERE sample_ts <= ts AND sample_ts > ts - INTERVAL {lookback_seconds} SECOND
          AND ts <= (SELECT max(m.ts) FROM metric_samples m))"""


def sample_at_steps_sql(condition: str = "true", step: int = 30) -> str:
    return f"""(
        FROM {_samples_in_range_sql(condition, 300, step)}
        QUALIFY sample_ts = max(sample_ts) OVER (PARTITION BY metric, labels, ts))"""


def counter_growth_sql(condition: str, lookback_seconds: int, step: int = 30) -> str:
    def extrapolation_sql(gap_col: str) -> str:
        return f"CASE WHEN 10 * {gap_col} * (n - 1) >= 11 * span THEN span / (n - 1) / 2 ELSE {gap_col} END"

    return f"""(
        WITH pairs AS (
            SELECT *, epoch_us(sample_ts) AS t, lag(value) OVER w AS previous, lag(epoch_us(sample_ts)) OVER w AS t0
            FROM {_samples_in_range_sql(condition, lookback_seconds, step)} WINDOW w AS (PARTITION BY metric, labels, ts ORDER BY sample_ts)),
        ranges AS (
            SELECT metric, labels, ts, any_value(label_map) AS label_map, count(*) AS n, max(t) - min(t) AS span,
                   min(t) - epoch_us(ts) + {lookback_seconds * 10**6} AS head, epoch_us(ts) - max(t) AS tail,
                   arg_min(value, t) AS opening,
                   arg_max(value, t) - opening + sum(CASE WHEN value < previous THEN previous ELSE 0 END) AS rise,
                   arg_max(CASE WHEN value < previous THEN value ELSE value - previous END / (t - t0) * 1e6, t) AS slope
            FROM pairs GROUP BY metric, labels, ts HAVING n > 1)
        SELECT metric, labels, label_map, ts, slope,
               rise * (span + {extrapolation_sql("tail")}
                       + least({extrapolation_sql("head")}, CASE WHEN rise > 0 AND opening >= 0 THEN span * opening / rise END))
                    / span AS increase,
               increase / {lookback_seconds} AS rate
        FROM ranges)"""


def join_metrics_sql(
    expression: str, metrics: Sequence[str], condition: str = "true", step: int = 30
) -> str:
    """Build a subquery that joins metrics on labels and step and evaluates `expression` on their values `a`, `b` and `c`."""
    first_subquery, *other_subqueries = (
        f"(SELECT labels, ts, label_map, value AS {alias} FROM {sample_at_steps_sql(f'metric = {metric!r} AND {condition}', step)})"
        for alias, metric in zip("abc", metrics)
    )
    joins = " ".join(
        f"JOIN {subquery} USING (labels, ts)" for subquery in other_subqueries
    )
    return f"(SELECT labels, x.label_map, ts, {expression} AS value FROM {first_subquery} x {joins} WHERE value NOT NULL)"


_IS_COUNTER = "(suffix(metric, '_total') OR metric = 'airflow_task_instance_failed')"

LATEST_SAMPLES = f"{SAMPLES_CTE} SELECT metric, labels, ts, value, sample_ts FROM {sample_at_steps_sql()}"
RATES = f"{SAMPLES_CTE} SELECT metric, labels, ts, rate FROM {counter_growth_sql(_IS_COUNTER, 300)}"
INCREASES = f"{SAMPLES_CTE} SELECT metric, labels, ts, increase FROM {counter_growth_sql(_IS_COUNTER, 600)}"
INSTANT_RATES = f"{SAMPLES_CTE} SELECT metric, labels, ts, slope AS rate FROM {counter_growth_sql(_IS_COUNTER, 300)}"

COUNTER_GROWTH_BY_RANGE = f"""{SAMPLES_CTE}
SELECT metric, labels, ts, 300 AS range_seconds, increase, rate FROM {counter_growth_sql("suffix(metric, '_total')", 300)}
UNION ALL SELECT metric, labels, ts, 600, increase, rate FROM {counter_growth_sql("metric = 'airflow_task_instance_failed'", 600)}
"""

SELECTED_SAMPLES = f"""{SAMPLES_CTE}
SELECT CASE WHEN metric = 'up' AND {label_value_sql("job")} = 'node-exporter' THEN 'exporter_up'
            WHEN metric = 'nginx_connections_processed_total' AND {label_value_sql("stage")} <> 'any' THEN 'other_stages'
            WHEN metric = 'container_cpu_usage_seconds_total' AND {label_value_sql("name")} = 'nginx' THEN 'nginx_cpu'
       END AS selector, metric, labels, sample_ts AS ts, value
FROM samples WHERE selector NOT NULL
"""

TOTALS_BY_JOB = f"""{SAMPLES_CTE}, points AS (SELECT *, {label_value_sql("job")} AS job FROM {sample_at_steps_sql()})
SELECT 'job' AS scope, metric, job, ts, count(*) AS series_count, sum(value) AS value_sum, avg(value) AS value_mean
FROM points GROUP BY metric, job, ts
UNION ALL SELECT 'all', metric, '', ts, count(*), sum(value), avg(value) FROM points GROUP BY metric, ts
"""

MEMORY_USED = join_metrics_sql(
    "(1 - a / nullif(b, 0)) * 100",
    ["node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"],
)
RECLAIMABLE_MEMORY_METRICS = [
    "node_memory_MemFree_bytes",
    "node_memory_Buffers_bytes",
    "node_memory_Cached_bytes",
]
DISK_AVAILABLE = join_metrics_sql(
    "a / nullif(b, 0) * 100",
    ["node_filesystem_avail_bytes", "node_filesystem_size_bytes"],
)
DISK_SIZE_AND_FREE_METRICS = [
    "node_filesystem_size_bytes",
    "node_filesystem_free_bytes",
]

RESOURCE_USAGE = f"""{SAMPLES_CTE}
SELECT 'memory_used_pct' AS expression, labels, ts, value FROM {MEMORY_USED}
UNION ALL SELECT 'memory_spare_bytes', labels, ts, value FROM {join_metrics_sql("a + b + c", RECLAIMABLE_MEMORY_METRICS)}
UNION ALL SELECT 'disk_avail_pct', labels, ts, value FROM {DISK_AVAILABLE}
UNION ALL SELECT 'disk_used_bytes', labels, ts, value FROM {join_metrics_sql("a - b", DISK_SIZE_AND_FREE_METRICS)}
"""

STALE_CONTAINERS = f"""{SAMPLES_CTE}
SELECT labels, ts, {label_value_sql("container_name")} AS container_name, epoch(ts) - value AS age_seconds
FROM {sample_at_steps_sql("metric = 'container_last_seen'")} WHERE age_seconds > 60
"""

SERIES_SUMMARIES = f"""{SAMPLES_CTE}
SELECT metric, labels, time_bucket(INTERVAL 15 MINUTE, ts + INTERVAL 899 SECOND) AS span_end, count(*) AS point_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, arg_max(value, ts) AS last_value
FROM {sample_at_steps_sql()} GROUP BY 1, 2, 3
"""

WEB_PANELS = f"""{SAMPLES_CTE},
stages AS (
    SELECT {label_value_sql("stage")} AS stage, ts, sum(slope) AS value
    FROM {counter_growth_sql("metric = 'nginx_connections_processed_total'", 300, 10)} GROUP BY 1, 2),
used AS (
    SELECT ts, sum(rate) AS used FROM {counter_growth_sql("metric = 'container_cpu_usage_seconds_total'", 300, 10)}
    WHERE {label_value_sql("name")} = 'nginx' GROUP BY ts),
cores AS (
    SELECT ts, count(*) AS cores FROM {sample_at_steps_sql("metric = 'node_cpu_seconds_total'", 10)}
    WHERE {label_value_sql("mode")} = 'system' GROUP BY ts)
SELECT 'requests' AS panel, 'requests' AS legend, ts, value FROM stages WHERE stage = 'any'
UNION ALL SELECT 'connection_rates', stage, ts, value FROM stages WHERE stage <> 'any'
UNION ALL SELECT 'cpu', 'nginx', ts, used / cores * 100 FROM used JOIN cores USING (ts)
UNION ALL SELECT 'connections', {label_value_sql("state")}, ts, sum(value)
FROM {sample_at_steps_sql("metric = 'nginx_connections_current'", 10)} GROUP BY 2, 3
"""

AVAILABILITY = f"""{SAMPLES_CTE}
SELECT metric, labels, count(*) AS sample_count, avg((value <> 0)::INT) AS availability,
       count(*) FILTER (value = 0 AND previous IS DISTINCT FROM 0) AS outage_count, max(gap) AS longest_gap_seconds
FROM (SELECT *, lag(value) OVER w AS previous, epoch(sample_ts - lag(sample_ts) OVER w) AS gap
      FROM samples WHERE metric IN ('up', 'pg_up', 'redis_up')
      WINDOW w AS (PARTITION BY metric, labels ORDER BY sample_ts))
GROUP BY metric, labels
"""

DISK_TRENDS = f"""{SAMPLES_CTE},
points AS (
    SELECT *, epoch(sample_ts - max(sample_ts) OVER (PARTITION BY labels)) AS x
    FROM samples WHERE metric = 'node_filesystem_avail_bytes'),
centred AS (
    SELECT *, x - avg(x) OVER w AS dx, value - avg(value) OVER w AS dy FROM points WINDOW w AS (PARTITION BY labels))
SELECT labels, count(*) AS sample_count, max(sample_ts) AS last_ts,
       CASE WHEN min(value) = max(value) THEN 0 ELSE sum(dx * dy) / sum(dx * dx) END AS bytes_per_second,
       avg(value) - bytes_per_second * avg(x) AS fitted_bytes,
       CASE WHEN bytes_per_second < 0 THEN greatest(fitted_bytes, 0) / -bytes_per_second END AS seconds_to_full
FROM centred GROUP BY labels HAVING sample_count > 1
"""

EXACT_LABEL_CARDINALITY = f"""
SELECT metric, e.key AS label_key, count(*) AS sample_count, count(DISTINCT label_text) AS series_count,
       count(DISTINCT e.value) AS value_count
FROM (SELECT metric, {label_text_sql()} AS label_text, unnest(map_entries(labels)) AS e FROM metric_samples)
WHERE e.value <> '' GROUP BY 1, 2
"""

RELABELLED_SERIES = f"""
WITH discovered AS (
    SELECT metric, ts, CASE WHEN labels['__address__'] <> '' THEN map_concat(labels, MAP {{
        'instance': labels['__address__'],
        'node_id': labels['__meta_docker_swarm_node_id'],
        'node_name': labels['__meta_docker_swarm_node_hostname'],
        'swarm_service': labels['__meta_docker_container_label_com_docker_swarm_service_name'],
        'container_name': CASE WHEN prefix(labels['__meta_docker_container_name'], '/')
                               THEN labels['__meta_docker_container_name'][2:] ELSE labels['container_name'] END
    }}) ELSE labels END AS found
    FROM metric_samples),
final AS (
    SELECT *, map_concat(MAP {{'cluster': 'main', 'environment': 'production'}}, map_from_entries(
        list_filter(map_entries(found), lambda e: e.value <> '' AND NOT prefix(e.key, '__')))) AS kept
    FROM discovered)
SELECT metric, {label_text_sql("kept")} AS labels, count(*) AS sample_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM final GROUP BY 1, 2
"""


def _mapped_events_sql(rules: Sequence[NameRule]) -> str:
    """Build a CTE that adds `metric` and `labels` to each event, evaluating every rule as a regular expression."""

    def when_clause_sql(rule: NameRule) -> str:
        pattern = (
            rule.pattern
            if rule.regex
            else re.escape(rule.pattern).replace(r"\*", "([^.]*)")
        )
        backreferences = [
            rf"\{n}" if n <= re.compile(pattern).groups else "" for n in range(10)
        ]

        def render_template_sql(template: str) -> str:
            return f"regexp_replace(name, '(?s)^{pattern}$', '{template.format(*backreferences)}')"

        label_pairs = "".join(
            f", '{key}=' || nullif({render_template_sql(template)}, '')"
            for key, template in sorted(rule.labels.items())
        )
        kind_condition = f"kind = '{rule.kind}'" if rule.kind else "true"
        return f"""WHEN {kind_condition} AND regexp_full_match(name, '(?s){pattern}')
                   THEN [{render_template_sql(rule.metric)}, concat_ws(',', NULL{label_pairs})]"""

    when_clauses = " ".join(
        when_clause_sql(rule)
        for is_regex in (False, True)
        for rule in rules
        if rule.regex == is_regex
    )
    return f"""
    WITH mapped AS (
        SELECT ts, name, kind, value, series[1] AS metric, series[2] AS labels
        FROM (SELECT *, CASE {when_clauses} ELSE [replace(name, '.', '_'), ''] END AS series FROM statsd_events))"""


def _window_rollup_sql(window_seconds: int) -> str:
    return f"""(
    SELECT metric, labels, kind, time_bucket(INTERVAL {window_seconds} SECOND, ts) + INTERVAL {window_seconds} SECOND AS window_end,
           count(*) AS event_count,
           CASE kind WHEN 'gauge' THEN last(value ORDER BY ts, value) ELSE sum(value) END AS value,
           list(value ORDER BY value) AS sorted_values
    FROM mapped WHERE isfinite(value) AND kind IN ('counter', 'gauge', 'observer') GROUP BY 1, 2, 3, 4)"""


MAPPED_EVENTS = f"{_mapped_events_sql(FULL_RULES)} FROM mapped"
MAPPED_NAMES = f"{_mapped_events_sql(SHORT_RULES)} SELECT name, metric, labels, count(*) AS event_count FROM mapped GROUP BY ALL"
EVENT_ROLLUP = f"{_mapped_events_sql(SHORT_RULES)} SELECT * EXCLUDE (sorted_values) FROM {_window_rollup_sql(30)}"

EXPORTED_SERIES = f"""{_mapped_events_sql(FULL_RULES)}
SELECT metric, labels, kind, window_end, (sum(event_count) OVER w)::BIGINT AS total_events,
       CASE kind WHEN 'gauge' THEN value ELSE sum(value) OVER w END AS value
FROM {_window_rollup_sql(15)} WINDOW w AS (PARTITION BY metric, labels, kind ORDER BY window_end)
"""

SORTED_TIMINGS = f"""{_mapped_events_sql(FULL_RULES)}
SELECT metric, labels, window_end, event_count, value AS value_sum, sorted_values
FROM {_window_rollup_sql(600)} WHERE kind = 'observer'
"""

TASK_OUTCOMES = r"""
WITH parts AS (SELECT *, string_split(name, '.') AS s FROM statsd_events WHERE isfinite(value)),
tasks(airflow_id, dag_id, task_id, event, state, value) AS (
    SELECT s[1], s[4], s[5], s[3], s[6], value FROM parts
    WHERE kind = 'counter' AND regexp_full_match(name, '[^.]+\.ti\.(start|finish\.[^.]+)\.[^.]+\.[^.]+')
    UNION ALL SELECT s[1], s[3], s[4], 'duration', NULL, value FROM parts
    WHERE kind = 'observer' AND regexp_full_match(name, '[^.]+\.dag\.[^.]+\.[^.]+\.duration'))
SELECT airflow_id, dag_id, task_id, coalesce(sum(value) FILTER (event = 'start'), 0) AS started,
       coalesce(sum(value) FILTER (state = 'success'), 0) AS succeeded,
       coalesce(sum(value) FILTER (state = 'failed'), 0) AS failed,
       coalesce(sum(value) FILTER (state NOT IN ('success', 'failed')), 0) AS other_finishes,
       failed / nullif(succeeded + failed, 0) AS failure_share,
       avg(value) FILTER (event = 'duration') AS mean_duration
FROM tasks GROUP BY 1, 2, 3
"""
