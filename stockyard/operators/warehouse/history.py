"""Incremental merges of master data into slowly changing dimensions (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import first_match
from stockyard.functions.times import day
from stockyard.operators.keys import assign_ids
from stockyard.operators.warehouse.calendar import END_OF_TIME
from stockyard.operators.warehouse.dimensions import Dimension


def merge_scd2_history(
    history: DataFrame | None, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge raw loads into an SCD Type 2 dimension with one row per version of a code.

    The latest row per code and day is kept, and starts a new version if its attributes differ from the
    previous version. Loads are expected in date order; merging a load again is idempotent. The window
    processes at most one row per code and day, regardless of how often a code is loaded.
    """
    code_col = dimension.code
    attributes = F.struct(*dimension.attributes).alias("attributes")
    records = updates.filter(F.col(code_col).isNotNull()).select(
        code_col,
        F.col("load_dttm").cast("date").alias("valid_from"),
        "raw_id",
        attributes,
    )
    if history is not None:
        records = records.unionByName(
            history.select(code_col, "valid_from", "raw_id", attributes)
        )
    latest_per_day = records.groupBy(code_col, "valid_from").agg(
        F.max("raw_id").alias("raw_id"),
        F.max_by("attributes", "raw_id").alias("attributes"),
    )
    version_window = Window.partitionBy(code_col).orderBy("valid_from")
    versions = (
        latest_per_day.withColumn(
            "same",
            F.lag("attributes").over(version_window).eqNullSafe(F.col("attributes")),
        )
        .filter(~F.col("same"))
        .withColumn("superseded_on", F.lead("valid_from").over(version_window))
    )
    return versions.select(
        code_col,
        "valid_from",
        F.coalesce(F.date_sub("superseded_on", 1), day(END_OF_TIME)).alias("valid_to"),
        F.col("superseded_on").isNull().alias("is_current"),
        "attributes.*",
        "raw_id",
    )


def upsert_members(
    current: DataFrame | None, updates: DataFrame, dimension: Dimension, last_id: int
) -> DataFrame:
    """Upsert raw loads into an SCD Type 1 dimension, keeping the latest record per code.

    Existing codes keep their surrogate keys and new codes get keys above `last_id`. Each row stores its load
    timestamp and `raw_id`, so a late or replayed load cannot overwrite newer data.
    """
    version = F.struct("load_dttm", "raw_id", *dimension.attributes).alias("version")
    records = updates.select(
        dimension.code, F.lit(None).cast("long").alias("known_id"), version
    )
    if current is not None:
        records = records.unionByName(
            current.select(
                dimension.code, F.col(dimension.id).alias("known_id"), version
            )
        )
    latest_records = (
        records.filter(F.col(dimension.code).isNotNull())
        .groupBy(dimension.code)
        .agg(F.max("known_id").alias("known_id"), F.max("version").alias("version"))
    )
    return assign_ids(latest_records, "new_id", [dimension.code], after=last_id).select(
        dimension.code,
        F.coalesce("known_id", "new_id").alias(dimension.id),
        "version.*",
    )


def classify_changes(
    before: DataFrame, after: DataFrame, dimension: Dimension
) -> DataFrame:
    """Label each member after an upsert as 'inserted', 'updated' or 'unchanged', and add its previous ID."""
    attributes = F.struct(*dimension.attributes)
    previous = before.select(
        dimension.code,
        F.col(dimension.id).alias("previous_id"),
        attributes.alias("earlier"),
    )
    change_type = first_match(
        [
            (F.col("previous_id").isNull(), "inserted"),
            (attributes.eqNullSafe(F.col("earlier")), "unchanged"),
        ],
        "updated",
    )
    return after.join(previous, dimension.code, "left").select(
        dimension.code,
        dimension.id,
        "previous_id",
        *dimension.attributes,
        change_type.alias("change_type")
    )
