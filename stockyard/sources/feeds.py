"""Discover supplier feed files in the landing bucket and parse all feed layouts into one table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of, first_match, lookup_literal, switch
from stockyard.sources.csv_files import FileFormats, open_files, read_records
from stockyard.sources.landing import read_landing
from stockyard.sources.layouts import Feed

REQUIRED_FIELDS = ("sku", "name", "category")
OPTIONAL_FIELDS = ("subcategory", "material", "manufacturer", "country")
BASE_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS


def get_extra_fields(feeds: Sequence[Feed]) -> list[str]:
    """Return the fields defined by any feed that are not base catalogue columns."""
    feed_fields = dict.fromkeys(
        field for feed in feeds for field in (*feed.headers, *feed.constants)
    )
    return [field for field in feed_fields if field not in BASE_FIELDS]


def read_feed_files(
    spark: SparkSession,
    location: str,
    feeds: Sequence[Feed],
    day: date | None = None,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Apply `select_feed_files` to a landing location, listing only the feeds' folders."""
    return select_feed_files(
        read_landing(
            spark, location, [_folder(feed, day) for feed in feeds], arrived_before
        ),
        feeds,
        day,
    )


def select_feed_files(
    objects_df: DataFrame, feeds: Sequence[Feed], day: date | None = None
) -> DataFrame:
    """Filter to CSV objects in the feeds' folders, optionally for a single day, and add `source_system`.

    If feed folders are nested, a file is assigned to the feed with the longest matching prefix.
    """
    key = F.col("object_key")
    feeds_by_prefix_length = sorted(feeds, key=lambda feed: -len(feed.prefix))
    feed_cases = [
        (key.startswith(f"{_folder(feed, day)}/"), feed.name)
        for feed in feeds_by_prefix_length
    ]
    files_df = objects_df.filter(
        any_of(condition for condition, _ in feed_cases) & key.endswith(".csv")
    )
    return files_df.withColumn("source_system", first_match(feed_cases))


def _folder(feed: Feed, day: date | None) -> str:
    return f"{feed.prefix}/{day:year=%Y/month=%m/day=%d}" if day else feed.prefix


def parse_feed_records(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse the output of `select_feed_files` into raw records keyed by `source_file` and `row_no`.

    All feeds are parsed in a single scan. Row 0 of each file is a file-level marker. An unreadable file has
    only that row, with the error in `fault`.
    """
    formats = FileFormats("source_system", {feed.name: feed.format for feed in feeds})
    fields = [*BASE_FIELDS, *get_extra_fields(feeds)]
    headers_by_feed = {
        feed.name: [feed.headers.get(field) for field in fields] for feed in feeds
    }
    missing_column_error = first_match(
        (
            F.expr(
                f"array_contains(header, wanted[{fields.index(field)}]) IS NOT TRUE"
            ),
            f"no {field} column",
        )
        for field in REQUIRED_FIELDS
    )
    opened_df = (
        open_files(files_df, formats)
        .withColumn(
            "wanted", lookup_literal("source_system", headers_by_feed, "array<string>")
        )
        .withColumn("fault", F.coalesce("fault", missing_column_error))
    )
    records_df = read_records(opened_df, formats).withColumns(
        {field: F.get("cells", i) for i, field in enumerate(fields)}
    )
    return add_constants(
        records_df.drop("cells").withColumnRenamed("object_key", "source_file"), feeds
    )


def add_constants(records_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Overwrite fields with the constant values configured for each record's feed."""
    constants_by_field: dict[str, dict[str, str]] = {}
    for feed in feeds:
        for field, value in feed.constants.items():
            constants_by_field.setdefault(field, {})[feed.name] = value
    return records_df.withColumns(
        {
            field: switch("source_system", constants_by_field[field], F.col(field))
            for field in constants_by_field
        }
    )
