"""Load supplier files into the catalogue, each at most once.

A load commits four tables atomically: the catalogue rows, a quality log row per cleaned file, a manifest
row per input file, and a run record. The manifest is therefore always consistent with the catalogue,
even if a run is interrupted.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stockyard.functions.columns import first_match
from stockyard.functions.text import Keywords
from stockyard.functions.times import timestamp_literal
from stockyard.operators.catalogue.normalize import (
    build_catalogue_rows,
    deduplicate_skus,
)
from stockyard.operators.catalogue.quality import (
    compute_file_quality,
    load_id,
    build_quality_log_rows,
)
from stockyard.operators.joins import null_safe_anti_join
from stockyard.presets.catalogue import CATEGORY_KEYWORDS, FEEDS
from stockyard.session import materialize, run_concurrently
from stockyard.sources.csv_files import FILE_METADATA_ROW_NO
from stockyard.sources.feeds import (
    BASE_FIELDS,
    get_extra_fields,
    parse_feed_records,
    read_feed_files,
)
from stockyard.sources.landing import NO_SUCH_OBJECT, read_objects_by_key
from stockyard.sources.layouts import Feed
from stockyard.sources.store import Store, Update

CATALOGUE_TABLE = "catalogue"
QUALITY_LOG_TABLE = "catalogue_quality_log"
MANIFEST_TABLE = "catalogue_manifest"
RUNS_TABLE = "catalogue_runs"
SUPPLIER_RECORDS_TABLE = "supplier_records"

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

_ALREADY_LOADED = "already loaded"

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when some files in a load were rejected or unreadable. The remaining files were loaded."""


@dataclass(frozen=True)
class LoadSummary:
    """File and row counts for a run. A file fails if missing or already loaded, and is skipped if unreadable."""

    load_id: str
    total_files: int = 0
    successful_files: int = 0
    failed_files: int = 0
    skipped_files: int = 0
    rows_loaded: int = 0

    @property
    def problem(self) -> str | None:
        if self.successful_files == self.total_files:
            return None
        return (
            f"{self.load_id}: of {self.total_files} files, {self.failed_files} were missing or already loaded and "
            f"{self.skipped_files} unreadable; see table {MANIFEST_TABLE}"
        )

    def check(self) -> None:
        """Raise LoadError unless every file was loaded."""
        if self.problem:
            raise LoadError(self.problem)


def load_catalogue(
    location: str,
    store: Store,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    *,
    keywords: Keywords = CATEGORY_KEYWORDS,
    day: date | None = None,
    arrived_before: datetime | None = None,
    resume: bool = False,
) -> LoadSummary:
    """Clean and deduplicate each feed file at `location`, and append its rows to the store's catalogue.

    `day` limits the run to that day's folders, and `arrived_before` sets a cutoff on file arrival time. Files
    loaded by an earlier run are marked as failed, or silently ignored if `resume` is set.
    """
    files = read_feed_files(store.spark, location, feeds, day, arrived_before)
    with store.update() as txn:
        if resume and MANIFEST_TABLE in txn:
            files = _prune_by_arrival_time(files, txn.read(MANIFEST_TABLE))
        return append_feed_files(txn, files, run_time, feeds, keywords, resume)


def load_named_files(
    location: str,
    store: Store,
    run_time: datetime,
    requests: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    keywords: Keywords = CATEGORY_KEYWORDS,
) -> LoadSummary:
    """Load the objects listed in `requests` (`object_key`, `source_system`), regardless of folder or extension.

    Each key gets one manifest row. A key requested with multiple feeds uses the alphabetically first one.
    """
    requests = requests.groupBy("object_key").agg(
        F.min("source_system").alias("source_system")
    )
    files = read_objects_by_key(location, requests)
    with store.update() as txn:
        return append_feed_files(txn, files, run_time, feeds, keywords, resume=False)


def append_feed_files(
    txn: Update,
    files: DataFrame,
    run_time: datetime,
    feeds: Sequence[Feed],
    keywords: Keywords,
    resume: bool,
) -> LoadSummary:
    """Load `files`, as returned by `select_feed_files`, into the four tables.

    Each file is read once, and previously loaded files are not parsed.
    """
    if MANIFEST_TABLE in txn:
        files = (
            _filter_pending_files(files, txn.read(MANIFEST_TABLE))
            if resume
            else _flag_already_loaded(files, txn.read(MANIFEST_TABLE))
        )
    deduplicated_records = materialize(
        deduplicate_skus(parse_feed_records(files, feeds))
    )
    file_metadata = F.max(F.struct("source_system", "modified_at", "fault")).alias(
        "file"
    )
    error, observation = F.col("fault"), Observation()
    status = first_match(
        [
            (error.isNull(), SUCCESS),
            (error.isin(_ALREADY_LOADED, NO_SUCH_OBJECT), FAILED),
        ],
        SKIPPED,
    )
    file_stats = compute_file_quality(deduplicated_records, file_metadata).selectExpr(
        "*", "file.*", "unique_skus AS rows_inserted"
    )
    file_stats = materialize(
        file_stats.withColumn("status", status).observe(observation, *_outcome_counts())
    )

    summary = LoadSummary(load_id(run_time), **observation.get)
    if resume and summary.total_files == 0 and MANIFEST_TABLE in txn:
        return summary
    run_columns = [
        F.lit(summary.load_id).alias("load_id"),
        timestamp_literal(run_time).alias("run_time"),
    ]
    rows_by_table = {
        CATALOGUE_TABLE: build_catalogue_rows(
            deduplicated_records, feeds, run_time.date(), keywords
        ),
        QUALITY_LOG_TABLE: build_quality_log_rows(
            file_stats.filter(F.col("fault").isNull()), run_time
        ),
        MANIFEST_TABLE: _build_manifest_rows(file_stats, run_time),
        RUNS_TABLE: txn.spark.range(1, numPartitions=1).select(*run_columns),
    }
    run_concurrently(
        txn.spark, lambda table: txn.append(table, rows_by_table[table]), rows_by_table
    )
    if summary.problem:
        log.warning(summary.problem)
    return summary


def stage_supplier_records(
    location: str, store: Store, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Stage and return the raw records of all feed files.

    The stored table also has a metadata row (row 0) per file, which holds the file's `fault`.
    """
    staged_records = store.replace(
        SUPPLIER_RECORDS_TABLE,
        parse_feed_records(read_feed_files(store.spark, location, feeds), feeds),
    )
    if unreadable_count := staged_records.filter(F.isnotnull("fault")).count():
        log.warning(
            "%d supplier files are unreadable; table %s gives the reasons",
            unreadable_count,
            SUPPLIER_RECORDS_TABLE,
        )
    columns = [
        "source_file",
        "row_no",
        "source_system",
        *BASE_FIELDS,
        *get_extra_fields(feeds),
    ]
    return staged_records.filter(F.col("row_no") != FILE_METADATA_ROW_NO).select(
        columns
    )


def build_manifest_quality_report(store: Store) -> DataFrame:
    """Return the manifest with null and duplicate SKU counts for each loaded file."""
    count_columns = ["null_skus", "duplicates_found"]
    quality_log = store.read(QUALITY_LOG_TABLE).select(
        "load_id", "source_file", F.lit(SUCCESS).alias("status"), *count_columns
    )
    report = (
        store.read(MANIFEST_TABLE)
        .join(quality_log, ["load_id", "source_file", "status"], "left")
        .fillna(0, count_columns)
    )
    return report.select(
        "load_id",
        "source_file",
        "source_system",
        "status",
        "total_rows",
        *count_columns,
        "rows_inserted",
        "error",
    )


def summarise_runs(store: Store) -> DataFrame:
    """Compute the `LoadSummary` fields for every run from the stored manifest."""
    counts = store.read(MANIFEST_TABLE).groupBy("load_id").agg(*_outcome_counts())
    return (
        store.read(RUNS_TABLE)
        .select("load_id")
        .distinct()
        .join(counts, "load_id", "left")
        .fillna(0)
    )


def audit_loaded_files(store: Store) -> DataFrame:
    """List every file in the manifest with its successful load ID and its row and SKU counts in the catalogue."""
    successful_load_id = F.max(
        F.when(F.col("status") == SUCCESS, F.col("load_id"))
    ).alias("load_id")
    stored_counts = (
        store.read(CATALOGUE_TABLE)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("sku").alias("stored_skus"),
        )
    )
    return (
        store.read(MANIFEST_TABLE)
        .groupBy("source_file")
        .agg(successful_load_id)
        .join(stored_counts, "source_file", "left")
        .fillna(0)
    )


def _files_with_status(
    manifest: DataFrame, status: str, *columns: Column | str
) -> DataFrame:
    return manifest.filter(F.col("status") == status).select(
        F.col("source_file").alias("object_key"), *columns
    )


def _flag_already_loaded(files: DataFrame, manifest: DataFrame) -> DataFrame:
    loaded_files = _files_with_status(
        manifest, SUCCESS, F.lit(_ALREADY_LOADED).alias("refusal")
    )
    return (
        files.join(loaded_files, "object_key", "left")
        .withColumn("fault", F.coalesce("refusal", "fault"))
        .drop("refusal")
    )


def _filter_pending_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Exclude already loaded files, and unreadable files whose modification time has not changed."""
    unloaded_files = files.join(
        _files_with_status(manifest, SUCCESS), "object_key", "left_anti"
    )
    unreadable_files = _files_with_status(manifest, SKIPPED, "modified_at")
    return null_safe_anti_join(
        unloaded_files, unreadable_files, ["object_key", "modified_at"]
    )


def _prune_by_arrival_time(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Prune files older than the earliest pending file from the scan, so that their content is never read."""
    earliest_pending_time = (
        _filter_pending_files(files, manifest).agg(F.min("modified_at")).first()[0]
        or datetime.max
    )
    return files.filter(
        F.isnull("modified_at")
        | (F.col("modified_at") >= timestamp_literal(earliest_pending_time))
    )


def _build_manifest_rows(file_stats: DataFrame, run_time: datetime) -> DataFrame:
    return file_stats.select(
        F.lit(load_id(run_time)).alias("load_id"),
        "source_file",
        "source_system",
        "modified_at",
        "status",
        "total_rows",
        "rows_inserted",
        F.col("fault").alias("error"),
    )


def _outcome_counts() -> list[Column]:
    status_by_metric = {
        "successful_files": SUCCESS,
        "failed_files": FAILED,
        "skipped_files": SKIPPED,
    }
    return [
        F.count("*").alias("total_files"),
        *(
            F.count_if(F.col("status") == status).alias(name)
            for name, status in status_by_metric.items()
        ),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).alias("rows_loaded"),
    ]
