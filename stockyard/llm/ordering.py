"""Distributed prefix sums over a whole table, with each task processing only one range partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import ColumnOrName, nested_literal
from stockyard.session import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], size_col: str
) -> DataFrame:
    """Add each row's zero-based `position` in the given order and its `offset`, the sum of all preceding sizes.

    Each range partition is summed independently, and only its totals are collected to the driver. The input is
    read twice, once to sample the range boundaries, so it should be cheap to compute. Sizes must not be null.
    """

    def add_partition_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        position = offset = 0
        for batch in batches:
            sizes = batch[size_col].to_numpy()
            batch = batch.append_column(
                "position", pa.arange(position, position + len(batch))
            )
            yield batch.append_column(
                "offset", pa.array(offset + sizes.cumsum() - sizes, pa.int64())
            )
            position = position + len(batch)
            offset = offset + int(sizes.sum())

    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("range", F.spark_partition_id())
    )
    schema = partitioned.selectExpr(
        "*", "bigint(NULL) AS position", "bigint(NULL) AS offset"
    ).schema
    with_offsets = materialize(partitioned.mapInArrow(add_partition_offsets, schema))
    totals = with_offsets.groupBy("range").agg(
        F.count("*").alias("position"), F.sum(size_col).alias("offset")
    )
    by_partition = {row.range: row for row in totals.collect()}
    for name in ("position", "offset"):
        partition_totals = (
            by_partition[i][name] if i in by_partition else 0
            for i in range(max(by_partition, default=0))
        )
        partition_starts = nested_literal(
            [0, *accumulate(partition_totals)], "array<bigint>"
        )
        with_offsets = with_offsets.withColumn(
            name, F.col(name) + F.get(partition_starts, "range")
        )
    return with_offsets.drop("range")
