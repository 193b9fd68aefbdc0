"""Schemas and Parquet readers for the input tables."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stockyard.functions.times import timestamp_literal
from stockyard.presets.raw_tables import RAW_TABLES
from stockyard.sources.files import Folder

SCHEMAS = {table.name: table.schema for table in RAW_TABLES} | {
    "landing_files": "object_key string, modified_at timestamp_ntz, content binary",
    "feed_rows": """
        source_file string, row_no bigint, source_system string, feed_date date, sku string, name string,
        category string, subcategory string, material string, manufacturer string, country string,
        warehouse string, quantity string, operation_type string""",
    "metric_samples": "metric string, labels map<string,string>, ts timestamp_ntz, value double",
    "statsd_events": "ts timestamp_ntz, name string, kind string, value double",
    "log_lines": "ts timestamp_ntz, line string, labels map<string,string>",
    "alert_events": """
        alertname string, labels map<string,string>, ts timestamp_ntz, value double, state string,
        active_since timestamp_ntz, severity string, summary string, description string""",
}


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class TableSource(Protocol):
    """Interface for reading tables by name."""

    def read(self, name: str) -> DataFrame: ...


class InputTables:
    """Reads input tables stored in a folder as `<name>.parquet`, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def location(self, name: str) -> str:
        if not self._folder.exists(f"{name}.parquet"):
            raise MissingTableError(f"No table {name} in {self._folder.path}")
        return f"{self._folder.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(self.spark, name, self.location(name), files_per_batch)


@dataclass(frozen=True)
class AsOfTables:
    """A point-in-time view of the raw tables, limited to rows loaded before `moment`."""

    raw: TableSource
    moment: datetime

    def read(self, name: str) -> DataFrame:
        return self.raw.read(name).filter(
            F.col("load_dttm") < timestamp_literal(self.moment)
        )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that reads all new files in each micro-batch, or at most `files_per_batch` if set."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def stream_table(
    spark: SparkSession, name: str, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, including files that arrive later."""
    reader = file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    parent, separator, basename = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")
