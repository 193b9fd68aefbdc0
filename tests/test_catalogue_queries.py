"""Tests that compare the supplier catalogue queries with their reference SQL."""

from collections import Counter

import pytest

from stockyard.queries import catalogue as queries
from stockyard.queries import catalogue_sql as sql
from tests import by_hand
from tests.support import (
    assert_approx_matches_sql,
    assert_matches_sql,
    assert_same_rows,
    database,
    rows,
)

CASES = {
    queries.clean_skus: sql.CLEAN_SKUS,
    queries.clean_names: sql.CLEAN_NAMES,
    queries.classify_categories: sql.CLEAN_CATEGORIES,
    queries.pack_specifications: sql.SPECIFICATIONS,
    queries.normalize_feeds: sql.NORMALIZED_RECORDS,
    queries.duplicate_sku_rows: sql.DUPLICATE_SKU_RECORDS,
    queries.duplicate_sku_counts: sql.DUPLICATE_SKUS,
    queries.catalogue_quality_log: sql.FILE_QUALITY,
    queries.catalogue_upsert: sql.CURRENT_CATALOGUE,
    queries.catalogue_changes: sql.ARTICLE_CHANGES,
    queries.cross_feed_sku_conflicts: sql.CROSS_FEED_CONFLICTS,
    queries.catalogue_product_match: sql.PRODUCT_MATCHES,
    queries.stock_movement_totals: sql.MOVEMENT_TOTALS,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, CASES[query])


def test_unique_sku_estimates_are_close_to_exact_counts(spark, data_dir):
    assert_approx_matches_sql(
        queries.approx_unique_skus(spark, data_dir),
        data_dir,
        sql.EXACT_UNIQUE_SKUS,
        estimated=1,
    )


def test_sku_groups_match_reference_implementation(spark, data_dir):
    pairs = database(data_dir).sql(sql.SKUS_AND_NAMES).fetchall()
    components = by_hand.components(
        (sku, (name,) if name else sku) for sku, name in pairs
    )
    groups = [{node for node in nodes if isinstance(node, str)} for nodes in components]
    expected = [(sku, min(group), len(group)) for group in groups for sku in group]
    assert_same_rows(queries.sku_match_groups(spark, data_dir).collect(), expected)


def test_category_model_beats_majority_class_baseline_on_test_split(spark, data_dir):
    result_df = queries.category_model(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, sql.LABELLED_RECORDS, without=["predicted_category"]
    )

    predictions = rows(result_df, "split", "rule_category", "predicted_category")
    train_counts = Counter(
        category for split, category, _ in predictions if split == "train"
    )
    test_pairs = [
        (category, predicted)
        for split, category, predicted in predictions
        if split == "test"
    ]
    majority_class = train_counts.most_common(1)[0][0]
    assert {predicted for *_, predicted in predictions} <= set(train_counts)
    assert sum(
        (category == predicted) - (category == majority_class)
        for category, predicted in test_pairs
    ) >= 0.3 * len(test_pairs)
