"""Aggregate expressions shared by several reports. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.columns import ColumnOrName, to_column

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of the group's distinct non-null values.

    Values are hashed first because the sketch supports only a few input types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(to_column(value).isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )


def estimate_distinct(value: ColumnOrName) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(value))


def value_if_all_equal(value: ColumnOrName) -> Column:
    """Return the value shared by all rows in the group, or null if any value differs or is null."""
    return F.when(
        F.bool_and(to_column(value).isNotNull()) & (F.min(value) == F.max(value)),
        F.min(value),
    )
