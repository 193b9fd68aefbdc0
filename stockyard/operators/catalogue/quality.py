"""Data quality metrics for supplier files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.aggregates import distinct_sketch
from stockyard.functions.columns import switch
from stockyard.functions.text import clean_sku
from stockyard.functions.times import day
from stockyard.operators.joins import join_lookup


def load_id(run_time: datetime) -> str:
    return f"load_{run_time:%Y%m%d_%H%M%S}"


def count_sku_occurrences(records: DataFrame) -> DataFrame:
    """Count `occurrences` per file and cleaned `sku`, including null SKUs."""
    return records.groupBy("source_file", clean_sku("sku").alias("sku")).agg(
        F.count("*").alias("occurrences")
    )


def find_duplicate_skus(records: DataFrame) -> DataFrame:
    """Return the cleaned SKUs that occur more than once in a file, with their `first_row`."""
    return (
        records.withColumn("clean_sku", clean_sku("sku"))
        .groupBy("source_file", "clean_sku")
        .agg(
            F.count("clean_sku").alias("occurrences"),
            F.min("row_no").alias("first_row"),
        )
        .filter(F.col("occurrences") > 1)
    )


def find_duplicate_sku_records(records: DataFrame) -> DataFrame:
    """Return all records whose cleaned SKU is duplicated within a file; `kept` flags the one used in the catalogue."""
    # A struct is never null. With a plain join key, Spark would evaluate clean_sku again to filter out nulls.
    join_key = F.struct("source_file", "clean_sku").alias("key")
    cleaned = records.withColumn("clean_sku", clean_sku("sku")).select("*", join_key)
    return join_lookup(
        cleaned, find_duplicate_skus(records).select(join_key, "first_row"), "key"
    ).select(
        "source_file",
        "row_no",
        "clean_sku",
        "sku",
        "name",
        (F.col("row_no") == F.col("first_row")).alias("kept"),
    )


def compute_file_quality(sku_counts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Per file, its records, distinct SKUs, records of repeated SKUs (first included) and records without SKU.

    `occurrences` has one row per file and cleaned SKU. `others` are further aggregates to take per file.
    """

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))

    has_sku = F.col("sku").isNotNull()
    return sku_counts.groupBy("source_file").agg(
        F.sum("occurrences").alias("total_rows"),
        F.count("sku").alias("unique_skus"),
        count_records_where(has_sku & (F.col("occurrences") > 1)).alias(
            "duplicates_found"
        ),
        count_records_where(~has_sku).alias("null_skus"),
        *extra_aggregates,
    )


def build_quality_log_rows(quality: DataFrame, run_time: datetime) -> DataFrame:
    """Convert the output of `compute_file_quality` to quality log rows.

    `invalid_rows` is always 0 because no rule rejects individual records.
    """
    return quality.select(
        F.lit(load_id(run_time)).alias("load_id"),
        "source_file",
        "total_rows",
        "unique_skus",
        "duplicates_found",
        "null_skus",
        F.lit(0).cast("long").alias("invalid_rows"),
        day(run_time.date()).alias("load_date"),
    )


def build_daily_sku_sketches(records: DataFrame) -> DataFrame:
    """Count the records with a SKU and build an HLL sketch of the cleaned SKUs, per feed and day."""
    return (
        records.withColumn("sku", clean_sku("sku"))
        .groupBy("source_system", "feed_date")
        .agg(F.count("sku").alias("row_count"), distinct_sketch("sku").alias("sketch"))
        .filter(F.col("row_count") > 0)
    )


def merge_sku_sketches(sketches: DataFrame) -> DataFrame:
    """Merge rows from `build_daily_sku_sketches` that share a feed and day."""
    aggregates = F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias(
        "sketch"
    )
    return sketches.groupBy("source_system", "feed_date").agg(*aggregates)


def estimate_distinct_skus(sketches: DataFrame) -> DataFrame:
    """Estimate distinct SKUs per feed and day, per feed and overall from the output of `build_daily_sku_sketches`."""
    level = switch(
        F.grouping("source_system") + F.grouping("feed_date"),
        {0: "day", 1: "feed", 2: "all"},
    )
    return (
        sketches.rollup("source_system", "feed_date")
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_skus"),
        )
        .select("level", "source_system", "feed_date", "row_count", "unique_skus")
    )
