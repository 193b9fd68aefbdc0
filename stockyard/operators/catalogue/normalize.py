"""Normalize supplier records into catalogue rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import prepend_key_hash
from stockyard.functions.text import (
    Keywords,
    clean_category,
    clean_name,
    clean_sku,
    to_compact_json,
)
from stockyard.functions.times import day
from stockyard.presets.catalogue import CATEGORY_KEYWORDS
from stockyard.sources.csv_files import FILE_METADATA_ROW_NO
from stockyard.sources.feeds import OPTIONAL_FIELDS, add_constants, get_extra_fields
from stockyard.sources.layouts import Feed


def normalize_records(
    records: DataFrame,
    feeds: Sequence[Feed],
    load_date: date,
    keywords: Keywords = CATEGORY_KEYWORDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one cleaned catalogue row per file and SKU. Records are not deduplicated across files."""
    return build_catalogue_rows(
        deduplicate_skus(add_constants(records, feeds)),
        feeds,
        load_date,
        keywords,
        keep,
    )


def deduplicate_skus(records: DataFrame) -> DataFrame:
    """Clean `sku` and keep the first record per file and SKU, with the record count in `occurrences`.

    Records with a null SKU form their own group. Uses an aggregate rather than a window, so a heavily
    skewed SKU is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in records.columns if name != "source_file"]
    is_record = F.col("row_no") != FILE_METADATA_ROW_NO
    return (
        records.withColumn("sku", clean_sku("sku"))
        .groupBy(*prepend_key_hash("source_file", "sku"))
        .agg(
            F.min_by(F.struct(*value_columns), "row_no").alias("first"),
            F.count_if(is_record).alias("occurrences"),
        )
        .select("source_file", "first.*", "occurrences")
    )


def build_catalogue_rows(
    deduplicated: DataFrame,
    feeds: Sequence[Feed],
    load_date: date,
    keywords: Keywords,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the eleven catalogue columns from the output of `deduplicate_skus`, followed by the `keep` columns."""
    return deduplicated.filter(F.col("sku").isNotNull()).select(
        "sku",
        clean_name("name").alias("name"),
        clean_category("category", keywords).alias("category"),
        *(F.coalesce(field, F.lit("")).alias(field) for field in OPTIONAL_FIELDS),
        specifications_json(feeds, load_date).alias("specifications"),
        "source_file",
        "source_system",
        day(load_date).alias("load_date"),
        *keep,
    )


def specifications_json(feeds: Sequence[Feed], load_date: date) -> Column:
    """Serialize the fields that have no catalogue column, plus the load date, as a JSON object."""
    fields = {field: F.col(field) for field in get_extra_fields(feeds)}
    return to_compact_json(fields | {"load_date": F.lit(load_date.isoformat())})
