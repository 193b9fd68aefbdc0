"""Skew-tolerant join, null-safe join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, with a lookup table that was just aggregated by those keys.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows. Otherwise it splits the
    skewed partitions of `df` across tasks, but only when both sides come directly from the join's own shuffle.
    An aggregate is already partitioned by its keys and would skip that shuffle, leaving each hot key in a
    single task. Rebalancing the lookup, which is the smaller side, re-enables the skew join optimization.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose keys do not occur in `right`, treating null keys as equal."""
    join_key = F.struct(*keys).alias("whole_key")
    return (
        left.select("*", join_key)
        .join(right.select(join_key), "whole_key", "left_anti")
        .drop("whole_key")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
