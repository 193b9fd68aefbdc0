"""Catalogue maintenance jobs that run on parsed supplier records."""

import uuid
from datetime import datetime

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame

from stockyard.operators.catalogue import categories, quality
from stockyard.operators.catalogue.current import merge_current
from stockyard.operators.joins import union_by_name, null_safe_anti_join
from stockyard.plans.catalogue_load import QUALITY_LOG_TABLE
from stockyard.sources.store import Store

CURRENT_CATALOGUE_TABLE = "current_catalogue"
MERGED_FILES_TABLE = "current_catalogue_files"
SKU_SKETCHES_TABLE = "sku_sketches"
SKETCHED_FILES_TABLE = "sku_sketch_files"
CATEGORY_EXAMPLES_TABLE = "category_examples"

_DELIVERY_KEY = ["source_file", "feed_date"]


def log_quality(store: Store, records: DataFrame, run_time: datetime) -> DataFrame:
    """Append one row per file to the quality log and return the log. Reruns are idempotent."""
    log_rows = quality.build_quality_log_rows(
        quality.compute_file_quality(quality.count_sku_occurrences(records)), run_time
    )
    with store.update() as txn:
        if QUALITY_LOG_TABLE in txn:
            log_rows = log_rows.join(
                txn.read(QUALITY_LOG_TABLE), ["load_id", "source_file"], "left_anti"
            )
        txn.append(QUALITY_LOG_TABLE, log_rows)
    return store.read(QUALITY_LOG_TABLE)


def merge_deliveries(store: Store, updates: DataFrame) -> DataFrame:
    """Merge catalogue rows that have a `feed_date` into the current catalogue, and return the result.

    Processed deliveries are recorded in the same transaction as the catalogue, so none is counted twice.
    `updates` is evaluated for both writes, so pass a materialised DataFrame.
    """
    with store.update() as txn:
        current = None
        if CURRENT_CATALOGUE_TABLE in txn:
            current = txn.read(CURRENT_CATALOGUE_TABLE)
            updates = null_safe_anti_join(
                updates, txn.read(MERGED_FILES_TABLE), _DELIVERY_KEY
            )
        txn.replace(CURRENT_CATALOGUE_TABLE, merge_current(current, updates))
        txn.append(MERGED_FILES_TABLE, updates.select(_DELIVERY_KEY).distinct())
    return store.read(CURRENT_CATALOGUE_TABLE)


def update_sku_sketches(store: Store, records: DataFrame) -> DataFrame:
    """Merge records into the stored sketch for their feed and day, and return all sketches.

    A late-arriving file is merged into the sketch for its feed date. Processed deliveries are recorded in the
    same transaction as the sketches, so none is counted twice.
    """
    with store.update() as txn:
        existing_sketches = []
        if SKU_SKETCHES_TABLE in txn:
            records, existing_sketches = null_safe_anti_join(
                records, txn.read(SKETCHED_FILES_TABLE), _DELIVERY_KEY
            ), [txn.read(SKU_SKETCHES_TABLE)]
        txn.replace(
            SKU_SKETCHES_TABLE,
            quality.merge_sku_sketches(
                union_by_name(
                    [quality.build_daily_sku_sketches(records), *existing_sketches]
                )
            ),
        )
        txn.append(SKETCHED_FILES_TABLE, records.select(_DELIVERY_KEY).distinct())
    return store.read(SKU_SKETCHES_TABLE)


def train_category_model(
    store: Store, labelled_records: DataFrame
) -> categories.CategoryModel | None:
    """Fit the category model on the output of `categories.label_records`, and publish it with its training data."""
    with store.update() as txn:
        txn.replace(
            CATEGORY_EXAMPLES_TABLE,
            categories.build_training_examples(labelled_records),
        )
        if model := categories.fit_category_model(txn.read(CATEGORY_EXAMPLES_TABLE)):
            model_dir = f"category_model/{uuid.uuid4().hex}"
            model.classifier.save(f"{store.root}/{model_dir}")
            txn.set_marks(
                CATEGORY_EXAMPLES_TABLE,
                model={"folder": model_dir, "categories": model.categories},
            )
    return model


def suggest_categories(store: Store, records: DataFrame) -> DataFrame:
    """Use the stored model to predict categories for records that have a `clean_name`."""
    model = None
    if model_metadata := store.mark(CATEGORY_EXAMPLES_TABLE, "model"):
        model = categories.CategoryModel(
            NaiveBayesModel.load(f"{store.root}/{model_metadata['folder']}"),
            model_metadata["categories"],
        )
    return categories.predict_categories(model, records)
