"""Tests for time series alignment, counter rates, formulas and relabelling."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stockyard.functions.labels import Not, Regex, label_text
from stockyard.operators.telemetry import anomalies, health
from stockyard.operators.telemetry.counters import counter_growth
from stockyard.operators.telemetry.formulas import Formula, evaluate_formulas, latest
from stockyard.operators.telemetry.relabel import LabelRule, Target, relabel
from stockyard.operators.telemetry.series import (
    Selector,
    aggregate_by_labels,
    sample_at_steps,
    select_series,
)
from stockyard.presets.alerts import RULES_BY_NAME
from stockyard.presets.labels import SCRAPE_TARGETS
from stockyard.queries import metrics, metrics_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    make_df,
    rows,
    seconds,
    make_series,
    table,
    write_table,
)

STEP = seconds(30)


def test_label_text_sorts_by_key_and_skips_null_or_empty_values(spark):
    label_sets = [
        {"a1": "x", "я": "1", "a": "y,z=1", "Z": "2", "empty": "", "null": None},
        {"empty": ""},
        {},
    ]
    label_text_df = make_df(
        spark, "labels map<string,string>", [(labels,) for labels in label_sets]
    ).select(label_text())
    assert rows(label_text_df) == [("",), ("",), ("Z=2,a=y,z=1,a1=x,я=1",)]


def test_samples_are_forward_filled_until_superseded_or_stale(spark):
    values = [
        (0, 1),
        (31, 2),
        (59.999999, 3),
        (59.999999, 4),
        (60, math.nan),
        (61, math.inf),
        (300, 5),
        (331, 6),
    ]
    points_df = sample_at_steps(
        table(spark, "metric_samples", make_series("m", values)),
        STEP,
        time_at(331),
        seconds(90),
    )
    expected = {0: 1, 30: 1, 60: 4, 90: 4, 120: 4, 300: 5, 330: 5}
    assert rows(points_df, "ts", "value") == [
        (time_at(second), value) for second, value in expected.items()
    ]


def test_counter_growth_handles_counter_reset(spark):
    samples_df = table(
        spark, "metric_samples", make_series("m", {15: 10, 30: 20, 45: 5, 60: 15})
    )
    actual = rows(
        counter_growth(samples_df, seconds(60), seconds(15), time_at(60)),
        "ts",
        "increase",
        "rate",
        "instant_rate",
    )
    expected = [
        (time_at(30), 15.0, 1 / 4, 2 / 3),
        (time_at(45), 18.75, 5 / 16, 1 / 3),
        (time_at(60), 100 / 3, 5 / 9, 2 / 3),
    ]
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def ragged_dir(spark, tmp_path_factory) -> str:
    """Write hours of irregular samples with bursts, long gaps, duplicates, negative values and step-aligned timestamps."""
    rng, samples = random.Random(3), []
    for series_id in range(12):
        second = value = 0
        for _ in range(150):
            second += rng.choice(
                [0, 0.001, 10, 11, 15, 30, 30, 30, -second % 300, 299, 300, 700]
            )
            value = rng.choice([value, value + 1, value + 7.5, value + 90, 0, -3])
            sample_value = rng.choice([value] * 20 + [math.nan, -math.inf])
            samples += make_series(
                ("x_total", "up")[series_id % 2],
                [(second, sample_value)],
                job=f"j,{series_id % 3}",
                n=str(series_id),
            )
    rng.shuffle(samples)
    output_dir = tmp_path_factory.mktemp("ragged")
    write_table(output_dir, "metric_samples", samples)
    return str(output_dir)


IRREGULAR_SERIES_CASES = {
    metrics.samples_at_steps: metrics_sql.LATEST_SAMPLES,
    metrics.counter_rate: metrics_sql.RATES,
    metrics.instant_rate: metrics_sql.INSTANT_RATES,
    metrics.aggregate_by_labels: metrics_sql.TOTALS_BY_JOB,
    metrics.target_availability: metrics_sql.AVAILABILITY,
}


@pytest.mark.parametrize("query", IRREGULAR_SERIES_CASES)
def test_irregular_series_match_reference_sql(spark, ragged_dir, query):
    assert_matches_sql(
        query(spark, ragged_dir), ragged_dir, IRREGULAR_SERIES_CASES[query]
    )


def test_matchers_are_fully_anchored_and_treat_missing_labels_as_empty(spark):
    samples = [
        row
        for name in ("nginx", "nginx-exporter", "nginx\n", None)
        for row in make_series("m", {0: 1}, name=name)
    ]
    matchers = {
        "whole": Regex("ng.nx|x"),
        "other": Not("nginx"),
        "absent": "",
        "unlike": Not(Regex("n.*")),
    }
    selectors = {
        name: Selector("m", {"name": matcher}) for name, matcher in matchers.items()
    }
    assert rows(
        select_series(table(spark, "metric_samples", samples), selectors),
        "selector",
        "label_text",
    ) == [
        ("absent", ""),
        ("other", ""),
        ("other", "name=nginx\n"),
        ("other", "name=nginx-exporter"),
        ("unlike", ""),
        ("whole", "name=nginx"),
    ]


def test_formulas_match_series_on_labels_and_drop_null_results(spark):
    samples = [
        *make_series("a", {0: 6}, x="1", y="2"),
        *make_series("b", {0: 3}, y="2", x="1", z=""),
        *make_series("a", {0: 5}, x="alone"),
        *make_series("a", {0: 1}),
        *make_series("b", {0: 0}),
    ]
    operands = [latest("a"), latest("b")]
    formulas = {
        "each": Formula(operands, F.try_divide),
        "all": Formula(operands, lambda a, b: F.sum(a) / F.count(b), by=()),
        "per_y": Formula([latest("a")], F.sum, by=("y",)),
    }
    result_df = evaluate_formulas(
        table(spark, "metric_samples", samples), formulas, STEP, time_at(0)
    )
    assert rows(result_df, "formula", "label_text", "value") == [
        ("all", "", 6),
        ("each", "x=1,y=2", 2),
        ("per_y", "", 6),
        ("per_y", "y=2", 6),
    ]


def test_aggregate_by_labels_supports_zero_or_multiple_labels(spark):
    points_df = table(
        spark,
        "metric_samples",
        make_series("m", {0: 1}, a="1", b="2") + make_series("m", {0: 3}, a="1"),
    )
    assert rows(
        aggregate_by_labels(points_df, []), "scope", "series_count", "value_mean"
    ) == [("all", 2, 2)]
    assert rows(
        aggregate_by_labels(points_df, ["a", "b"]), "scope", "a", "b", "value_sum"
    ) == [
        ("a,b", "1", "", 3),
        ("a,b", "1", "2", 1),
        ("all", "", "", 4),
    ]


def apply_relabel(spark, labels: dict, *relabel_args) -> dict:
    return relabel(
        make_df(spark, "labels map<string,string>", [(labels,)]), *relabel_args
    ).first()[0]


def test_relabels_discovered_targets(spark):
    discovered_labels = {
        "__address__": "h:1",
        "node_name": "stale",
        "container_name": "kept",
    }
    assert apply_relabel(
        spark,
        discovered_labels | {"__meta_docker_container_name": "/web.1"},
        SCRAPE_TARGETS,
    ) == {
        "instance": "h:1",
        "container_name": "web.1",
    }
    assert apply_relabel(
        spark,
        discovered_labels | {"__meta_docker_container_name": "web.1"},
        SCRAPE_TARGETS,
    ) == {
        "instance": "h:1",
        "container_name": "kept",
    }
    assert apply_relabel(
        spark, {"__address__": "", "node_name": "n"}, SCRAPE_TARGETS
    ) == {"node_name": "n"}


def test_label_rules_apply_in_order_and_static_label_precedence_is_configurable(spark):
    rules = [
        LabelRule("a", "b", r"(\w+):(\d+)", "{2}@{1}{3}"),
        LabelRule("b", "c"),
        LabelRule("a", "a", ".*"),
    ]
    assert apply_relabel(spark, {"a": "h:1"}, [Target({}, rules)]) == {
        "b": "1@h",
        "c": "1@h",
    }
    static_labels = {"site": "main", "tier": "live"}
    assert apply_relabel(
        spark, {"site": "edge", "tier": ""}, [], static_labels, True
    ) == {"site": "edge", "tier": "live"}
    assert (
        apply_relabel(spark, {"site": "edge"}, [], static_labels, False)
        == static_labels
    )


def test_cardinality_deduplicates_equivalent_label_sets(spark):
    label_sets = [
        {"a": "1", "b": "2"},
        {"b": "2", "a": "1", "c": ""},
        {"a": "1", "b": None},
        {},
    ]
    samples_df = table(
        spark,
        "metric_samples",
        [("m", labels, time_at(0), math.nan) for labels in label_sets * 2],
    )
    result_df = health.estimate_label_cardinality(
        health.summarize_label_sets(samples_df)
    )
    assert rows(result_df) == [("m", "a", 6, 2, 1), ("m", "b", 4, 1, 1)]


def test_disk_fill_forecast_fits_linear_trend(spark):
    samples = make_series("m", {0: 100, 10: 80, 20: 60}, disk="filling") + make_series(
        "m", {0: 0.1, 7: 0.1, 9: 0.1}, disk="flat"
    )
    result_df = health.forecast_disk_fill(
        table(spark, "metric_samples", samples + make_series("m", {0: 1})), time_at(0)
    )
    assert_same_rows(
        rows(
            result_df,
            "label_text",
            "bytes_per_second",
            "fitted_bytes",
            "seconds_to_full",
        ),
        [("disk=filling", -2.0, 60.0, 30.0), ("disk=flat", 0.0, 0.1, None)],
    )


def test_injected_anomalies_are_detected_unless_transient_or_already_alerting(spark):
    rng = random.Random(4)
    incident_window = range(1800, 2100)

    def make_load_series(
        host: str, anomaly_window: range, anomaly_mean: float
    ) -> list[tuple]:
        values = {
            s: rng.gauss(anomaly_mean if s in anomaly_window else 0.4, 0.03)
            for s in range(0, 3600, 15)
        }
        return make_series("node_load1", values, host=host)

    request_samples = make_series(
        "hits_total",
        {s: 10 * min(s, 1785) + 10 * max(s - 2085, 0) for s in range(0, 3600, 15)},
    )
    hosts = [
        ("raised", incident_window, 1.2),
        ("alerting", incident_window, 3),
        ("blip", range(1800, 1830), 1.2),
    ]
    hosts += [(f"calm{n}", range(0), 0) for n in range(20)]
    samples_df = table(
        spark,
        "metric_samples",
        request_samples + [row for host in hosts for row in make_load_series(*host)],
    )

    rules = [RULES_BY_NAME["high_cpu_load"]]
    is_counter = F.col("metric") == "hits_total"
    is_clock = F.lit(False)
    anomalies_df = anomalies.find_anomalies(
        samples_df, rules, is_counter, is_clock, STEP, seconds(60)
    )
    assert rows(
        anomalies_df, "metric", "label_text", "direction", "started_at", "ended_at"
    ) == [
        ("hits_total", "", "low", time_at(1800), time_at(2070)),
        ("node_load1", "host=raised", "high", time_at(1800), time_at(2070)),
    ]
