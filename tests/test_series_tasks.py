"""Tests that adding series increases the partition count rather than the partition size."""

import re

import pytest
from pyspark.sql import functions as F

from stockyard.operators import partitions
from stockyard.operators.telemetry.anomalies import find_anomalies
from stockyard.operators.telemetry.counters import counter_growth
from stockyard.operators.telemetry.formulas import (
    Formula,
    evaluate_formulas,
    latest,
    rate,
)
from stockyard.operators.telemetry.series import distinct_samples, sample_at_steps
from stockyard.presets.alerts import RULES_BY_NAME
from tests.support import time_at, rows, seconds, make_series, table


def make_node_samples(spark, num_nodes: int):
    counter_samples = [
        row
        for n in range(num_nodes)
        for row in make_series("sent", {0: 0, 30: 60, 60: 120}, node=str(n))
    ]
    gauge_samples = [
        row
        for n in range(num_nodes)
        for row in make_series("load", {60: n}, node=str(n))
    ]
    return table(spark, "metric_samples", counter_samples + gauge_samples)


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_formula_partition_count_scales_with_sample_count(spark, monkeypatch):
    monkeypatch.setattr("stockyard.operators.partitions.ROWS_PER_TASK", 4)
    num_nodes = spark.sparkContext.defaultParallelism + 20
    formula = Formula(
        [latest("load"), rate("sent", seconds(60))], lambda load, sent: load + sent
    )
    result_df = evaluate_formulas(
        make_node_samples(spark, num_nodes), {"both": formula}, seconds(60), time_at(60)
    )
    assert result_df.rdd.getNumPartitions() == num_nodes
    assert rows(result_df, "value") == [(n + 2.0,) for n in range(num_nodes)]


@pytest.mark.parametrize(
    "operator",
    [
        distinct_samples,
        lambda samples_df: sample_at_steps(samples_df, seconds(30), time_at(60)),
        lambda samples_df: counter_growth(
            samples_df, seconds(60), seconds(30), time_at(60)
        ),
    ],
    ids=["distinct_samples", "sample_at_steps", "counter_growth"],
)
def test_samples_are_repartitioned_before_sort_or_aggregation(
    spark, monkeypatch, capsys, operator
):
    monkeypatch.setattr("stockyard.operators.partitions.ROWS_PER_TASK", 4)
    num_nodes = spark.sparkContext.defaultParallelism + 20
    first_shuffle, _, scan_stage = (
        explain_plan(operator(make_node_samples(spark, num_nodes)), capsys)
        .rpartition("Exchange")[2]
        .partition("\n")
    )
    assert not re.search("Sort|Aggregate", scan_stage)
    assert f", {num_nodes})" in first_shuffle


def test_scan_partition_count_plateaus_until_partition_size_limit(spark):
    size_multipliers = [0, 1, 150, 800, 2000, 5000]
    actual = [
        partitions.scan_partition_count(spark, multiplier * partitions.ROWS_PER_TASK)
        for multiplier in size_multipliers
    ]
    assert actual == [1, 1, 150, 200, 200, 500]


def test_baseline_join_partition_count_scales_with_point_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("stockyard.operators.partitions.ROWS_PER_TASK", 20)
    num_nodes = spark.sparkContext.defaultParallelism + 5
    values = {30 * step: 90 if 5 <= step <= 7 else 10 for step in range(20)}
    samples_df = table(
        spark,
        "metric_samples",
        [
            row
            for n in range(num_nodes)
            for row in make_series("m", values, node=str(n))
        ],
    )
    always_false = F.col("metric") != "m"
    anomalies_df = find_anomalies(
        samples_df,
        [RULES_BY_NAME["high_cpu_load"]],
        always_false,
        always_false,
        seconds(30),
        seconds(60),
    )
    assert re.search(
        rf"hashpartitioning\(series_hash\S+ metric\S+ label_text\S+ {num_nodes}\)",
        explain_plan(anomalies_df, capsys),
    )
    assert (
        rows(anomalies_df, "started_at", "ended_at", "peak_value")
        == [(time_at(150), time_at(210), 90.0)] * num_nodes
    )
