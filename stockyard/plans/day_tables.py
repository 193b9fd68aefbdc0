"""Write helpers for date-partitioned tables, whose partitions can be read and replaced independently."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import lookup_literal
from stockyard.operators.joins import union_by_name
from stockyard.sources.store import Update

# Date partitions with more rows than this are split into multiple buckets during a merge.
_ROWS_PER_PART = 1_000_000


def overwrite_all_partitions(
    txn: Update, table: str, df: DataFrame, serial: str | None = None
) -> None:
    """Overwrite the table with `df`, partitioned by `date_id`."""
    txn.replace(table, cluster_by_date(df), "date_id", serial)


def overwrite_partitions(
    txn: Update, table: str, days: list[date], df: DataFrame, serial: str | None = None
) -> None:
    """Overwrite only the partitions for `days`. Every row in `df` must belong to one of them."""
    txn.drop_partitions(table, days)
    txn.append(table, cluster_by_date(df), serial=serial)


def merge_into_partitions(
    txn: Update,
    table: str,
    days: list[date],
    gone: DataFrame,
    df: DataFrame,
    key: str,
    serial: str | None = None,
) -> None:
    """In the partitions for `days`, delete the rows that match `gone` on `date_id` and `key`, and insert `df`.

    A join would shuffle the existing rows by key, and the write would shuffle them again by date. To shuffle only
    once, the delete keys are unioned with the rows and matched in a window. Skewed dates are bucketed by key hash.
    """
    existing_df = txn.read(table, days)
    dfs_by_role = {
        "stored": existing_df,
        "gone": gone.select("date_id", key),
        "added": df,
    }
    combined_df = union_by_name(
        role_df.withColumn("role", F.lit(role)) for role, role_df in dfs_by_role.items()
    )
    skewed_dates_df = (
        combined_df.groupBy("date_id").count().filter(F.col("count") > _ROWS_PER_PART)
    )
    bucket_counts = {
        str(day): math.ceil(count / _ROWS_PER_PART)
        for day, count in skewed_dates_df.collect()
    }
    bucket = F.pmod(
        F.xxhash64(key),
        F.coalesce(
            lookup_literal(F.col("date_id").cast("string"), bucket_counts, "int"),
            F.lit(1),
        ),
    )
    is_deleted = F.max(F.col("role") == "gone").over(
        Window.partitionBy("date_id", "part", key)
    )
    flagged_df = (
        combined_df.withColumn("part", bucket)
        .repartition("date_id", "part")
        .withColumn("is_gone", is_deleted)
    )
    txn.drop_partitions(table, days)
    txn.append(
        table,
        flagged_df.filter("role = 'added' OR NOT is_gone").select(existing_df.columns),
        serial=serial,
    )


def cluster_by_date(df: DataFrame) -> DataFrame:
    """Rebalance and sort by `date_id` for writing, splitting skewed partitions and coalescing small ones."""
    return df.hint("rebalance", "date_id").sortWithinPartitions("date_id")
