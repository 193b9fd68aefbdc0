"""Arithmetic between series, for alert rules and dashboard panels.

A formula is a function of columns. All series queries needed by a set of formulas are aligned together and
pivoted to one row per label set and step, so additional formulas add columns rather than scans or joins. A missing
operand is null and makes the result null, and null results are dropped. Label sets are shuffled as strings and
parsed back into maps only in the output.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of, switch
from stockyard.functions.labels import (
    Matcher,
    label,
    label_map,
    label_text,
    parse_label_text,
    present_labels,
    ambiguous_labels_json,
)
from stockyard.functions.times import as_micros, to_micros
from stockyard.operators.joins import union_by_name
from stockyard.operators.partitions import make_partitioner
from stockyard.operators.telemetry.counters import counter_growth
from stockyard.operators.telemetry.series import (
    LOOKBACK,
    Selector,
    with_series_key,
    sample_at_steps,
)

_RESULT_TYPE = "struct<formula string, value double>"
_GROUP_TYPE = f"struct<grouping int, key array<string>, result {_RESULT_TYPE}, label_text string, tangled string>"


@dataclass(frozen=True)
class SeriesQuery:
    """A per-step measure of the selected series: the latest 'value', or a column of `counter_growth`."""

    selector: Selector
    measure: str
    over: timedelta


def latest(metric: str, /, **matchers: Matcher) -> SeriesQuery:
    return SeriesQuery(Selector(metric, matchers), "value", LOOKBACK)


def rate(metric: str, window: timedelta, /, **matchers: Matcher) -> SeriesQuery:
    return SeriesQuery(Selector(metric, matchers), "rate", window)


def increase(metric: str, window: timedelta, /, **matchers: Matcher) -> SeriesQuery:
    return SeriesQuery(Selector(metric, matchers), "increase", window)


def instant_rate(metric: str, window: timedelta, /, **matchers: Matcher) -> SeriesQuery:
    return SeriesQuery(Selector(metric, matchers), "instant_rate", window)


@dataclass(frozen=True)
class Formula:
    """An expression evaluated at every step over series queries, matching series on identical labels.

    `compute` receives one column per query in `readings`. If `by` is set, it must aggregate them, as in
    `F.sum(a) / F.count(b)`, and produces one series per value of those labels; an empty `by` produces a single series.
    """

    readings: Sequence[SeriesQuery]
    compute: Callable[..., Column] = lambda value: value
    by: tuple[str, ...] | None = None


def evaluate_formulas(
    samples: DataFrame,
    formulas: Mapping[str, Formula],
    step: timedelta | Mapping[str, timedelta],
    until: datetime,
) -> DataFrame:
    """Compute the `value` of each named `formula` per label set and step up to `until`. Steps may differ by formula."""
    steps = {
        name: as_micros(step if isinstance(step, timedelta) else step[name])
        for name in formulas
    }
    all_queries = [query for formula in formulas.values() for query in formula.readings]
    operands = {
        name: [f"reading_{all_queries.index(q)}" for q in formula.readings]
        for name, formula in formulas.items()
    }
    queries = {f"reading_{all_queries.index(query)}": query for query in all_queries}
    query_steps = {
        column: math.gcd(
            *(steps[name] for name in formulas if column in operands[name])
        )
        for column in queries
    }
    groupings = list(
        dict.fromkeys(
            formula.by for formula in formulas.values() if formula.by is not None
        )
    )
    attributes = {"tangled": ambiguous_labels_json()} | {
        f"group_{n}": _group_key(by) for n, by in enumerate(groupings)
    }

    def build_results(by: tuple[str, ...] | None) -> Column:
        """Build the non-null (formula, value) pairs for formulas with this grouping that are due at the row's `ts`."""
        pairs = [
            F.when(
                to_micros("ts") % steps[name] == 0,
                F.struct(F.lit(name), f.compute(*map(F.col, operands[name]))),
            )
            for name, f in formulas.items()
            if f.by == by
        ]
        pair_array = F.array(
            *(pair.cast(_RESULT_TYPE) for pair in pairs or [F.lit(None)])
        )
        return F.filter(pair_array, lambda pair: pair["value"].isNotNull())

    points = _evaluate_series_queries(samples, queries, query_steps, attributes, until)
    if any(len(formula.readings) > 1 for formula in formulas.values()):
        points = points.groupBy("label_text", "ts", *attributes).agg(
            *(F.max(name).alias(name) for name in queries)
        )
    points = points.withColumn("results", build_results(None))
    if groupings:
        input_cols = [
            set().union(*(operands[name] for name, f in formulas.items() if f.by == by))
            for by in groupings
        ]
        points = _aggregate_groupings(
            points, groupings, input_cols, [build_results(by) for by in groupings]
        )
    else:
        points = points.withColumn("labels", parse_label_text("label_text", "tangled"))
    return points.select("labels", "label_text", "ts", F.inline("results"))


def _group_key(by: Sequence[str]) -> Column:
    return F.array(*map(label, by)).cast("array<string>")


def _aggregate_groupings(
    points: DataFrame,
    groupings: Sequence[Sequence[str]],
    input_cols: Sequence[Collection[str]],
    results: Sequence[Column],
) -> DataFrame:
    """Evaluate all groupings in a single aggregation, given each one's input columns and result expression.

    Each point is replicated to every grouping that uses it. Its ungrouped results pass through as single-row groups,
    which avoids recomputing the upstream plan for them.
    """
    null = F.lit(None)

    def passthrough_key(result: Column) -> Column:
        return F.struct(F.lit(-1), null, result, "label_text", "tangled").cast(
            _GROUP_TYPE
        )

    group_keys = [
        F.when(
            any_of(map(F.isnotnull, sorted(cols))),
            F.struct(F.lit(n), f"group_{n}", *[null] * 3).cast(_GROUP_TYPE),
        )
        for n, cols in enumerate(input_cols)
    ]
    keys = F.concat(
        F.transform("results", passthrough_key), F.array_compact(F.array(*group_keys))
    )
    exploded = points.select(F.inline(keys), "ts", *sorted(set().union(*input_cols)))
    agg_expr = switch("grouping", dict(enumerate(results)), F.array("result"))
    groups = exploded.groupBy(
        "grouping", "key", "result", "label_text", "tangled", "ts"
    ).agg(agg_expr.alias("results"))
    label_maps = [
        label_map({name: F.get("key", index) for index, name in enumerate(by)})
        for by in groupings
    ]
    labels = switch(
        "grouping",
        dict(enumerate(map(present_labels, label_maps))),
        parse_label_text("label_text", "tangled"),
    )
    return groups.withColumn("labels", labels).withColumn("label_text", label_text())


def _evaluate_series_queries(
    samples: DataFrame,
    queries: Mapping[str, SeriesQuery],
    query_steps: Mapping[str, int],
    attributes: Mapping[str, Column],
    until: datetime,
) -> DataFrame:
    """Return one row per series and step with a column per query, using one pass per alignment type and window.

    Each pass runs at the GCD of its queries' steps. Matchers are evaluated before the first shuffle.
    All passes are partitioned by label set, with the same partition count derived from the sample count. Queries on
    one label set are therefore co-located without another shuffle, and partition size stays constant as label sets
    are added.
    """
    metrics = sorted({query.selector.metric for query in queries.values()})
    counts = dict(
        samples.filter(F.col("metric").isin(metrics))
        .groupBy("metric")
        .count()
        .collect()
    )
    partitioner = make_partitioner("label_text", n_rows=sum(counts.values()))
    passes: dict[tuple[bool, timedelta], dict[str, SeriesQuery]] = {}
    for name, query in queries.items():
        passes.setdefault((query.measure == "value", query.over), {})[name] = query

    def evaluate_pass(
        as_of: bool, window: timedelta, pass_queries: dict[str, SeriesQuery]
    ) -> DataFrame:
        step = timedelta(
            microseconds=math.gcd(*(query_steps[name] for name in pass_queries))
        )
        predicates = [query.selector.selects() for query in pass_queries.values()]
        # Use a single array column: with one column per predicate, the optimizer infers every constraint combination.
        extra_cols = {"selected": F.array(*predicates), **attributes}
        filtered = with_series_key(samples.filter(any_of(predicates))).withColumns(
            extra_cols
        )
        n_samples = sum(
            counts.get(metric, 0)
            for metric in {query.selector.metric for query in pass_queries.values()}
        )
        if as_of:
            points = sample_at_steps(
                filtered, step, until, window, list(extra_cols), partitioner, n_samples
            )
        else:
            points = counter_growth(
                filtered, window, step, until, list(extra_cols), partitioner, n_samples
            )
        columns = (
            f"if(selected[{n}], {pass_queries[name].measure}, NULL) AS {name}"
            for n, name in enumerate(pass_queries)
        )
        return points.selectExpr("label_text", "ts", *attributes, *columns)

    return union_by_name(
        evaluate_pass(as_of, window, pass_queries)
        for (as_of, window), pass_queries in passes.items()
    )
