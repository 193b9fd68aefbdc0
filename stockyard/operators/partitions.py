"""Repartitioning helpers that derive the partition count from the row count.

Adaptive query execution sizes tasks by compressed input bytes and never creates more tasks than the session has
shuffle partitions. This produces oversized tasks when rows compress well or are exploded after the shuffle.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# At a few hundred bytes per row, sorting or aggregating this many rows takes tens of megabytes.
ROWS_PER_TASK = 200_000

# Maximum partition size directly after a scan, as a multiple of ROWS_PER_TASK. See `scan_partition_count`.
_MAX_SCAN_PARTITION_FACTOR = 10

type Spread = Callable[[DataFrame], DataFrame]


def make_partitioner(*keys: str, n_rows: int, per_task: int | None = None) -> Spread:
    """Return a function that repartitions by `keys`, with one partition per `per_task` rows and at least one per core."""
    target_partitions = math.ceil(n_rows / (per_task or ROWS_PER_TASK))
    return lambda df: df.repartition(
        max(target_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def scan_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count for `n_rows` rows read directly from files.

    One split of a highly compressed file holds millions of rows, so the scan task should not buffer them.
    Up to the bypass merge threshold, the shuffle writer streams rows out; above it, it buffers the split. Partitions
    therefore grow to several times their usual size before their count is allowed to exceed the threshold.
    """
    target_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    return max(
        min(target_partitions, bypass_threshold),
        math.ceil(target_partitions / _MAX_SCAN_PARTITION_FACTOR),
        1,
    )


def make_scan_partitioner(*keys: str, n_rows: int) -> Spread:
    """Like `make_partitioner`, but for rows read directly from files. Apply it before the first sort or aggregate."""

    def repartition(df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        return df.repartition(
            max(
                scan_partition_count(spark, n_rows),
                spark.sparkContext.defaultParallelism,
            ),
            *keys,
        )

    return repartition
