"""Small general-purpose column helpers."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding the JVM call per element that `F.lit` makes."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def lookup_literal(
    key: ColumnOrName, values: Mapping[str, object], value_type: str
) -> Column:
    """Look up `key` in a map literal built from `values`, returning null if the key is missing."""
    return F.try_element_at(
        nested_literal(dict(values), f"map<string,{value_type}>"), key
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true, or `default`."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def switch(
    key: ColumnOrName, values: Mapping[object, object], default: object = None
) -> Column:
    """Build a CASE expression that maps `key` to its entry in `values`, falling back to `default`."""
    key = to_column(key)
    return first_match(
        ((key == case_key, value) for case_key, value in values.items()), default
    )


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and both infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < float("inf")


def prepend_key_hash(*keys: ColumnOrName) -> list[ColumnOrName]:
    """Return the grouping keys with their hash prepended.

    Paths and label sets are long and share common prefixes, which makes them slow to sort. With the hash first,
    most comparisons finish after eight bytes. The original keys are retained, so hash collisions are harmless.
    """
    return [F.xxhash64(*keys).alias("fingerprint"), *keys]
