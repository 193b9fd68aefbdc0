"""Maintain the current catalogue snapshot: the latest record for each feed and SKU."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import prepend_key_hash

_DETAIL_COLUMNS = ("name", "category", "manufacturer", "country")


def merge_current(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert catalogue rows into `current`. They must have a `feed_date` and come from files not yet merged.

    The row with the latest date is kept, with ties broken by the greatest file name. Every column is aggregated
    with min, max or sum, so the result does not depend on the order in which files are merged.
    """
    updates = incoming.select(
        "source_system",
        "sku",
        *_DETAIL_COLUMNS,
        "source_file",
        F.col("feed_date").alias("first_seen"),
        F.col("feed_date").alias("last_seen"),
        F.lit(1).alias("file_count"),
    )
    merged = (
        (updates if current is None else updates.unionByName(current))
        .groupBy(*prepend_key_hash("source_system", "sku"))
        .agg(
            F.max(F.struct("last_seen", "source_file", *_DETAIL_COLUMNS)).alias(
                "latest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.sum("file_count").alias("file_count"),
        )
    )
    return merged.select("*", "latest.*").select(updates.columns)


def detect_article_changes(history: DataFrame) -> DataFrame:
    """Return one row per feed, SKU, day and `field` that changed since the feed's previous record for the SKU.

    As in `merge_current`, same-day records are deduplicated by greatest file name, so the window has one row per day.
    """
    daily = history.groupBy(*prepend_key_hash("source_system", "sku", "feed_date")).agg(
        F.max(F.struct("source_file", *_DETAIL_COLUMNS)).alias("new")
    )
    sku_window = Window.partitionBy(*prepend_key_hash("source_system", "sku")).orderBy(
        "feed_date"
    )
    stack_args = ", ".join(
        f"'{field}', old.{field}, new.{field}" for field in _DETAIL_COLUMNS
    )
    return (
        daily.withColumn("old", F.lag("new").over(sku_window))
        .filter("old IS NOT NULL")
        .selectExpr(
            "source_system",
            "sku",
            "feed_date",
            "new.source_file",
            f"stack({len(_DETAIL_COLUMNS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
