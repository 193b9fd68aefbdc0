"""Tests comparing the warehouse queries with their reference SQL."""

import numpy as np
import pytest

from stockyard.queries import warehouse as queries
from stockyard.queries import warehouse_sql as sql
from tests.support import assert_approx_matches_sql, assert_matches_sql

ID_COLUMNS = (
    "sale_id",
    "client_id",
    "product_id",
    "warehouse_id",
    "supplier_id",
    "previous_id",
)

CASES = {
    queries.dim_clients: sql.CLIENT_MEMBERS,
    queries.dim_products: sql.PRODUCT_MEMBERS,
    queries.dim_warehouses: sql.WAREHOUSE_MEMBERS,
    queries.dim_suppliers: sql.SUPPLIER_MEMBERS,
    queries.dim_calendar: sql.LINES_PER_CALENDAR_DAY,
    queries.fact_sales: sql.SALES_FACTS,
    queries.fact_purchases: sql.PURCHASE_FACTS,
    queries.fact_sales_replace_day: sql.DAILY_SALES_AFTER_REPLACEMENTS,
    queries.star_schema_rebuild: sql.STAR_SCHEMA_SIZES,
    queries.sales_brand_mart: sql.SALES_BY_BRAND,
    queries.sales_warehouse_mart: sql.SALES_BY_WAREHOUSE,
    queries.client_performance_mart: sql.CLIENT_PERFORMANCE,
    queries.margin_by_product_mart: sql.MARGIN_BY_PRODUCT,
    queries.margin_by_client_brand_mart: sql.MARGIN_BY_CLIENT_AND_BRAND,
    queries.brand_mart_incremental: sql.REFRESHED_SALES_BY_BRAND,
    queries.client_history_merge: sql.CLIENT_VERSIONS,
    queries.product_upsert: sql.PRODUCT_CHANGES,
    queries.unknown_code_report: sql.UNMATCHED_CODES,
    queries.repeated_code_fanout: sql.DUPLICATE_CODES,
    queries.sales_reconciliation: sql.SALES_RECONCILIATION,
    queries.suspect_sales_lines: sql.SUSPECT_SALES_LINES,
    queries.supplier_price_index: sql.SUPPLIER_PRICE_INDEX,
    queries.house_brand_share: sql.HOUSE_BRAND_SHARE,
    queries.margin_at_average_cost: sql.MARGIN_AT_AVERAGE_COST,
    queries.stock_balance: sql.STOCK_BALANCE,
    queries.late_master_repair: sql.FACT_CHANGES_AFTER_LATE_LOADS,
    queries.products_bought_together: sql.PRODUCT_PAIRS,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), data_dir, CASES[query], without=ID_COLUMNS
    )


def test_approx_brand_reach_is_close_to_exact_counts(spark, data_dir):
    assert_approx_matches_sql(
        queries.approx_brand_reach(spark, data_dir),
        data_dir,
        sql.EXACT_BRAND_REACH,
        estimated=2,
    )


def test_client_segments_are_compact_and_ordered_by_revenue(spark, data_dir):
    result_df = queries.client_segments(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql.CLIENT_ACTIVITY, without=["segment_id"])

    values = np.array(result_df.drop("client_code").collect(), dtype=float)
    features, segment_ids = np.log1p(values[:, :3].clip(0)), values[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment_ids) == set(range(5))
    centroids = np.array(
        [features[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.9
    assert (
        centroids[0, 2] == centroids[:, 2].min()
        and centroids[4, 2] == centroids[:, 2].max()
    )


def test_demand_forecast_outperforms_recent_mean_baseline_on_holdout_weeks(
    spark, data_dir
):
    result_df = queries.demand_forecast(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, sql.ACTUAL_AND_BASELINE_DEMAND, without=["forecast_lines"]
    )

    actual, baseline, forecast = np.array(
        result_df.drop("warehouse_code", "doc_date").collect()
    ).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()
