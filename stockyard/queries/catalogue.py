"""Queries on supplier files and the catalogue built from them."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import text
from stockyard.functions.columns import first_match, switch
from stockyard.functions.times import day
from stockyard.operators.catalogue import (
    categories,
    current,
    matching,
    movements,
    normalize,
    quality,
)
from stockyard.plans import catalogue_load as loading
from stockyard.plans import catalogue_upkeep as upkeep
from stockyard.presets.catalogue import CATEGORY_KEYWORDS, FEEDS, MOVEMENTS_FEED
from stockyard.queries import RUN_TIME
from stockyard.session import materialize, new_work_dir
from stockyard.sources.exports import export_csv
from stockyard.sources.store import Store
from stockyard.sources.tables import InputTables


def read_supplier_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of every readable supplier file, with source file and row number."""
    return loading.stage_supplier_records(
        _landing_location(spark, data_dir), Store.fresh(spark)
    )


def catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all supplier files and return the catalogue table."""
    store = Store.fresh(spark)
    loading.load_catalogue(_landing_location(spark, data_dir), store, RUN_TIME)
    return store.read(loading.CATALOGUE_TABLE)


def catalogue_daily_load(
    spark: SparkSession, data_dir: str, load_day: date = RUN_TIME.date()
) -> DataFrame:
    """Load the directories for `load_day` and return the manifest."""
    store = Store.fresh(spark)
    loading.load_catalogue(
        _landing_location(spark, data_dir), store, RUN_TIME, day=load_day
    )
    return store.read(loading.MANIFEST_TABLE).drop("load_id", "modified_at")


def catalogue_named_load(
    spark: SparkSession,
    data_dir: str,
    export: tuple[str, str] = ("raw/russian_factory_export.csv", "russian_factory"),
) -> DataFrame:
    """Load every object whose key matches a feed prefix, plus the `export` file, and report each request's outcome."""
    feed = first_match(
        (F.col("object_key").startswith(feed.prefix), feed.name) for feed in FEEDS
    )
    requests = (
        InputTables(spark, data_dir)
        .read("landing_files")
        .select("object_key", feed.alias("source_system"))
    )
    requests = requests.dropna().union(
        spark.range(1, numPartitions=1).select(*map(F.lit, export))
    )
    store = Store.fresh(spark)
    loading.load_named_files(
        _landing_location(spark, data_dir), store, RUN_TIME, requests
    )
    return loading.build_manifest_quality_report(store).drop("load_id")


def catalogue_load_resume(
    spark: SparkSession, data_dir: str, reached: datetime = datetime(2024, 3, 18)
) -> DataFrame:
    """Load files that arrived before `reached`, resume in a second run, and return the stored counts per file."""
    location = _landing_location(spark, data_dir)
    store = Store.fresh(spark)
    restart_time = RUN_TIME + timedelta(hours=1)
    first_run = loading.load_catalogue(
        location, store, RUN_TIME, arrived_before=reached
    )
    second_run = loading.load_catalogue(location, store, restart_time, resume=True)
    run_number = switch("load_id", {first_run.load_id: 1, second_run.load_id: 2}).alias(
        "loaded_in_run"
    )
    return loading.audit_loaded_files(store).select(
        "source_file", run_number, "stored_rows", "stored_skus"
    )


def catalogue_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize two consecutive daily runs, each given all files that have arrived so far."""
    location = _landing_location(spark, data_dir)
    store = Store.fresh(spark)
    yesterday = RUN_TIME - timedelta(days=1)
    loading.load_catalogue(location, store, yesterday, arrived_before=yesterday)
    loading.load_catalogue(location, store, RUN_TIME)
    return loading.summarise_runs(store)


def normalize_feeds(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Return the cleaned, deduplicated records and export them to `csv_folder` (a new directory by default)."""
    normalized = materialize(
        normalize.normalize_records(
            _read_feed_records(spark, data_dir), FEEDS, RUN_TIME.date()
        )
    )
    export_csv(normalized, csv_folder or new_work_dir(spark))
    return normalized


def catalogue_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored per-file counts of records, distinct SKUs, duplicates and null SKUs."""
    return upkeep.log_quality(
        Store.fresh(spark), _read_feed_records(spark, data_dir), RUN_TIME
    )


def clean_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized SKU."""
    return _derive_record_columns(spark, data_dir, clean_sku=text.clean_sku("sku"))


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized product name."""
    return _derive_record_columns(spark, data_dir, clean_name=text.clean_name("name"))


def classify_categories(
    spark: SparkSession, data_dir: str, keywords: text.Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Return each record's normalized category and whether a keyword mapped it to a standard category."""
    matched = text.keyword_category("category", keywords).isNotNull()
    return _derive_record_columns(
        spark,
        data_dir,
        clean_category=text.clean_category("category", keywords),
        matched=matched,
    )


def pack_specifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record's fields that are not in the catalogue schema to JSON."""
    return _derive_record_columns(
        spark,
        data_dir,
        specifications=normalize.specifications_json(FEEDS, RUN_TIME.date()),
    )


def duplicate_sku_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a duplicate SKU within their file, flagging the one that deduplication keeps."""
    return quality.find_duplicate_sku_records(_read_feed_records(spark, data_dir))


def duplicate_sku_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each duplicate SKU per file."""
    return quality.find_duplicate_skus(_read_feed_records(spark, data_dir)).drop(
        "first_row"
    )


def catalogue_upsert(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Load records dated before `cutoff_date`, upsert the rest, and return the current catalogue."""
    store = Store.fresh(spark)
    is_before_cutoff = F.col("feed_date") < day(cutoff_date)
    normalized = normalize.normalize_records(
        _read_feed_records(spark, data_dir), FEEDS, RUN_TIME.date(), keep=["feed_date"]
    )
    normalized = materialize(
        normalized.drop("subcategory", "material", "specifications")
    )
    upkeep.merge_deliveries(store, normalized.filter(is_before_cutoff))
    return upkeep.merge_deliveries(store, normalized.filter(~is_before_cutoff))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's changes to a SKU's name, category, manufacturer or country, with old and new values."""
    normalized = normalize.normalize_records(
        _read_feed_records(spark, data_dir), FEEDS, RUN_TIME.date(), keep=["feed_date"]
    )
    return current.detect_article_changes(normalized)


def cross_feed_sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs that appear in multiple feeds, flagging those with conflicting attributes."""
    normalized = normalize.normalize_records(
        _read_feed_records(spark, data_dir), FEEDS, RUN_TIME.date()
    )
    return matching.find_cross_feed_conflicts(normalized)


def catalogue_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile supplier SKUs with the company's product master and sales."""
    tables = InputTables(spark, data_dir)
    return matching.match_products(
        tables.read("feed_rows"), tables.read("raw_products"), tables.read("raw_sales")
    )


def sku_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU with its match group: the connected component of SKUs linked by shared names."""
    return matching.group_matching_skus(_read_feed_records(spark, data_dir))


def stock_movement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock movements by SKU, warehouse and operation type."""
    return movements.aggregate_movements(
        _read_feed_records(spark, data_dir).filter(
            F.col("source_system") == MOVEMENTS_FEED
        )
    )


def approx_unique_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct SKU counts per feed and day, per feed, and overall."""
    return quality.estimate_distinct_skus(
        upkeep.update_sku_sketches(
            Store.fresh(spark), _read_feed_records(spark, data_dir)
        )
    )


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword-based and model-predicted categories for each record that has a name."""
    labelled = categories.label_records(_read_feed_records(spark, data_dir))
    predictions = categories.predict_categories(
        upkeep.train_category_model(Store.fresh(spark), labelled), labelled
    )
    return predictions.select(
        "source_file", "row_no", "split", "rule_category", "predicted_category"
    )


def _landing_location(spark: SparkSession, data_dir: str) -> str:
    return InputTables(spark, data_dir).location("landing_files")


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("feed_rows")


def _derive_record_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        _read_feed_records(spark, data_dir)
        .withColumns(columns)
        .select("source_file", "row_no", *columns)
    )
