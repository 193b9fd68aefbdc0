"""Maintains dimensions across runs, either as SCD Type 2 history or by upsert with stable surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.warehouse.dimensions import Dimension
from stockyard.operators.warehouse.history import (
    classify_changes,
    merge_scd2_history,
    upsert_members,
)
from stockyard.sources.store import Store


def merge_dimension_history(
    store: Store, dimension: Dimension, updates_df: DataFrame
) -> DataFrame:
    """Merge raw records into the SCD Type 2 table `<subject>_history` and return it.

    Only the business keys present in `updates_df` are merged; all other rows are copied unchanged.
    """
    table_name = f"{dimension.subject}_history"
    with store.update() as txn:
        if table_name in txn:
            matched_df, unmatched_df = _split_by_codes(
                txn.read(table_name), updates_df, dimension
            )
            txn.replace(
                table_name,
                merge_scd2_history(matched_df, updates_df, dimension).unionByName(
                    unmatched_df
                ),
            )
        else:
            txn.replace(table_name, merge_scd2_history(None, updates_df, dimension))
    return store.read(table_name)


def upsert_dimension(
    store: Store, dimension: Dimension, updates_df: DataFrame
) -> DataFrame:
    """Upsert raw records into the table `current_<subject>s` and return every member with its change type."""
    table_name = f"current_{dimension.subject}s"
    with store.update() as txn:
        if table_name in txn:
            existing_df = txn.read(table_name)
            max_id = existing_df.agg(F.max(dimension.id)).first()[0] or 0
            matched_df, unmatched_df = _split_by_codes(
                existing_df, updates_df, dimension
            )
            txn.replace(
                table_name,
                upsert_members(matched_df, updates_df, dimension, max_id).unionByName(
                    unmatched_df
                ),
            )
        else:
            txn.replace(
                table_name, upsert_members(None, updates_df, dimension, last_id=0)
            )
            existing_df = txn.read(table_name).limit(0)
    return classify_changes(existing_df, store.read(table_name), dimension)


def _split_by_codes(
    existing_df: DataFrame, updates_df: DataFrame, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    codes_df = updates_df.select(dimension.code).distinct()
    return existing_df.join(codes_df, dimension.code, "left_semi"), existing_df.join(
        codes_df, dimension.code, "left_anti"
    )
