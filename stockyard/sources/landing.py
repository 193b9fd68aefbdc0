"""Read the landing bucket as a table of objects: `object_key`, `modified_at`, `fault`, and `content` or `bucket`.

A location is either a `.parquet` table that packs many small objects, or the bucket itself.
Spark's file sources skip empty files and names that begin with `_` or `.`, and fail on unreadable files,
but a load must account for every delivered file. Tasks therefore list and read buckets through Arrow's
file systems. Bucket objects can be arbitrarily large, so their rows hold a `bucket` reference instead of `content`.
"""

import math
import os
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stockyard.functions.columns import any_of
from stockyard.functions.times import from_micros, timestamp_literal
from stockyard.session import materialize
from stockyard.sources.tables import SCHEMAS

NO_SUCH_OBJECT = "no such object"

_BYTES_PER_PARTITION = 32_000_000
# Number of folder levels to expand and repartition before each task lists its own folders recursively.
_PARALLEL_LISTING_DEPTH = 2
_ENTRY_SCHEMA = (
    "object_key string, is_folder boolean, size bigint, modified bigint, fault string"
)


def is_parquet_landing(location: str) -> bool:
    return location.endswith(".parquet")


def read_landing(
    spark: SparkSession,
    location: str,
    folders: Sequence[str],
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Return the objects under `folders`, optionally only those modified before `arrived_before`.

    No other folders are listed, and objects dropped by a downstream filter on key or time are never opened.
    """
    if is_parquet_landing(location):
        objects_df = _read_parquet_landing(spark, location).where(
            any_of(F.col("object_key").startswith(f"{f}/") for f in folders)
        )
    else:
        root_folders = sorted(
            {
                f
                for f in folders
                if not any(f.startswith(f"{other}/") for other in folders)
            }
        )
        roots_df = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(root_folders)).alias("object_key")
        )
        entries_df = _stat_keys(roots_df, location).where("is_folder")
        for depth in range(_PARALLEL_LISTING_DEPTH + 1):
            entries_df = _expand_folders(
                entries_df, location, recursive=depth == _PARALLEL_LISTING_DEPTH
            )
        objects_df = _entries_to_objects(entries_df, location)
    return (
        objects_df.where(F.col("modified_at") < timestamp_literal(arrived_before))
        if arrived_before
        else objects_df
    )


def read_objects_by_key(location: str, requests_df: DataFrame) -> DataFrame:
    """Left join requests to their objects on `object_key`, which must be unique in `requests_df`.

    Unmatched requests have `fault` set to `NO_SUCH_OBJECT`.
    """
    if is_parquet_landing(location):
        objects_df = _read_parquet_landing(requests_df.sparkSession, location)
        source_col = "content"
    else:
        objects_df = _entries_to_objects(
            _stat_keys(requests_df.select("object_key"), location), location
        )
        source_col = "bucket"
    error = F.coalesce("fault", F.when(F.isnull(source_col), NO_SUCH_OBJECT))
    return requests_df.join(objects_df, "object_key", "left").withColumn("fault", error)


def _read_parquet_landing(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.schema(SCHEMAS["landing_files"])
        .parquet(location)
        .selectExpr("*", "string(NULL) AS fault")
    )


def _normalize_uri(location: str) -> str:
    return (
        re.sub("^s3a:", "s3:", location)
        if ":/" in location
        else os.path.abspath(location)
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(_normalize_uri(location))
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"No bucket at {location}")
    return filesystem, f"{root.rstrip('/')}/"


def _stat_keys(keys_df: DataFrame, location: str) -> DataFrame:
    filesystem, root = _resolve_filesystem(location)
    return _flat_map_entries(
        keys_df, root, lambda path: [filesystem.get_file_info(path)]
    )


def _expand_folders(entries_df: DataFrame, location: str, recursive: bool) -> DataFrame:
    filesystem, root = _resolve_filesystem(location)
    repartitioned_df = entries_df.repartition(
        entries_df.sparkSession.sparkContext.defaultParallelism, "object_key"
    )
    return _flat_map_entries(
        repartitioned_df,
        root,
        lambda path: filesystem.get_file_info(fs.FileSelector(path, True, recursive)),
    )


def _flat_map_entries(
    entries_df: DataFrame, root: str, list_path: Callable[[str], list[fs.FileInfo]]
) -> DataFrame:
    """Replace each folder or unresolved key with the entries `list_path` returns for it. Objects pass through."""
    entry_type = to_arrow_type(DataType.fromDDL(_ENTRY_SCHEMA))

    def to_entry(file_info: fs.FileInfo) -> tuple:
        error = NO_SUCH_OBJECT if file_info.type == fs.FileType.NotFound else None
        modified_micros = file_info.mtime_ns and file_info.mtime_ns // 1000
        return (
            file_info.path.removeprefix(root),
            file_info.type == fs.FileType.Directory,
            file_info.size,
            modified_micros,
            error,
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "is_folder" in batch.column_names:
                yield batch.filter(pc.invert(batch["is_folder"])).cast(
                    pa.schema(entry_type)
                )
                batch = batch.filter(batch["is_folder"])
            for key in batch["object_key"].to_pylist():
                yield pa.RecordBatch.from_struct_array(
                    pa.array(map(to_entry, list_path(root + key)), entry_type)
                )

    return entries_df.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def _entries_to_objects(entries_df: DataFrame, location: str) -> DataFrame:
    # Materialize the listing so that a retried task sees the same objects as the other tasks.
    listing_df = materialize(entries_df.where("NOT is_folder"))
    num_partitions = math.ceil(
        (listing_df.agg(F.sum("size")).first()[0] or 0) / _BYTES_PER_PARTITION
    )
    listing_df = listing_df.repartition(
        max(num_partitions, entries_df.sparkSession.sparkContext.defaultParallelism),
        "object_key",
    )
    modified_at = from_micros("modified").alias("modified_at")
    bucket = F.lit(_normalize_uri(location)).alias("bucket")
    return listing_df.select("object_key", modified_at, bucket, "fault")
