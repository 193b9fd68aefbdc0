"""Tests that compare fact tables, marts and analyses with manually calculated values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType

from stockyard.functions.decimals import divide
from stockyard.operators.warehouse import (
    audits,
    baskets,
    brands,
    demand,
    inventory,
    prices,
    segments,
)
from stockyard.operators.warehouse.calendar import END_OF_TIME, Calendar
from stockyard.plans import marts
from stockyard.plans.star_schema import SALES, StarView, rebuild_star_schema
from stockyard.presets.warehouse import DIMENSIONS
from stockyard.sources.store import Store
from tests.small_warehouse import (
    FIFTH,
    RECORDS,
    TENTH,
    TWENTIETH,
    CALENDAR_2024,
    make_purchase,
    make_raw_tables,
    make_sale,
)
from tests.support import RUN_TIME, make_df, rows, table


@pytest.fixture(scope="module", params=["views", "stored"])
def star(request, spark):
    if request.param == "views":
        return StarView(make_raw_tables(spark), RUN_TIME, CALENDAR_2024)
    store = Store.fresh(spark)
    rebuild_star_schema(store, RUN_TIME, make_raw_tables(spark), CALENDAR_2024)
    return store


def collect_mart_measures(
    name: str, star, keys: list[str], num_measures: int
) -> list[tuple]:
    mart_df = marts.build_mart(
        name, star, RUN_TIME, CALENDAR_2024, house_brand="H"
    ).drop("load_dttm")
    return rows(mart_df, *keys, *mart_df.columns[-num_measures:])


def test_sales_by_brand(star):
    assert collect_mart_measures(marts.BRAND_MART, star, ["date_id", "brand"], 3) == [
        (TENTH, "H", 3, 330, 115),
        (TWENTIETH, "X", 5, 50, 10),
        (TWENTIETH, None, 1, 7, 7),
    ]


def test_sales_by_warehouse(star):
    actual = collect_mart_measures(
        marts.WAREHOUSE_MART, star, ["date_id", "warehouse_code"], 3
    )
    assert actual == [(TENTH, "W1", 3, 330, 2), (TWENTIETH, "W1", 7, 125, 3)]


def test_client_performance(star):
    assert collect_mart_measures(marts.CLIENT_MART, star, ["client_code"], 7) == [
        ("C1", 4, TENTH, TWENTIETH, 387, 330, 50, 10),
        ("C2", 1, END_OF_TIME, END_OF_TIME, 20, 0, 20, 0),
        ("C3", 0, None, None, 0, 0, 0, None),
    ]


def test_margin_by_product(star):
    assert collect_mart_measures(
        marts.PRODUCT_MARGIN_MART, star, ["product_code"], 7
    ) == [
        ("P1", 100, 70, 30, 400, 1000, 4, 15),
        ("P2", 15, 0, 15, 70, 0, 6, 0),
        ("P3", 7, 0, 7, 7, 0, 1, 0),
        ("P4", 0, 9, -9, 0, 9, 0, 1),
    ]


def test_margin_by_client_and_brand(star):
    actual = collect_mart_measures(
        marts.CLIENT_MARGIN_MART, star, ["client_code", "brand"], 4
    )
    assert actual == [("C1", "H", 660, 2000, -1340, Decimal("-2.030303"))]


def test_margin_ratio_is_null_when_purchase_amounts_are_null(spark):
    raw_tables = make_raw_tables(
        spark, raw_purchases=[make_purchase("V1", "P1", 1, 1, None)] * 2
    )
    assert collect_mart_measures(
        marts.CLIENT_MARGIN_MART, StarView(raw_tables, RUN_TIME, CALENDAR_2024), [], 4
    ) == [(660, 0, 0, None)]


def test_duplicate_code_causes_join_fanout_reported_by_audits(spark):
    raw_tables = make_raw_tables(
        spark,
        raw_products=[*RECORDS["raw_products"], {"product_code": "P1", "brand": "Y"}],
    )
    star = StarView(raw_tables, RUN_TIME, CALENDAR_2024)
    dimension_dfs = {
        dimension.subject: star.read(dimension.table) for dimension in DIMENSIONS
    }
    assert star.read(SALES).count() == 10
    assert rows(
        audits.find_duplicate_codes(
            raw_tables["raw_sales"], raw_tables["raw_purchases"], dimension_dfs
        )
    ) == [("product", "P1", 2, 3, 2, 5)]
    assert rows(
        audits.reconcile_sales(raw_tables["raw_sales"], dimension_dfs, CALENDAR_2024)
    ) == [
        (date(2024, 1, 1), 6, 462, 400, 862, 0, 5, 140, 717),
        (None, 1, 20, 0, 20, 20, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "dividend, divisor, scale, quotient",
    [
        ("49999.9999", "10000000", 2, "0.00"),
        ("0.01", "2", 2, "0.01"),
        ("-0.01", "2", 2, "-0.01"),
        ("2", "3", 8, "0.66666667"),
        ("99999999999.9999", "1", 8, "99999999999.9999"),
        ("1", "0", 4, None),
    ],
)
def test_divide_avoids_double_rounding(spark, dividend, divisor, scale, quotient):
    operands_df = make_df(
        spark,
        "a decimal(38,4), b decimal(38,4)",
        [(Decimal(dividend), Decimal(divisor))],
    )
    assert operands_df.select(divide("a", "b", DecimalType(19, scale))).first()[0] == (
        quotient and Decimal(quotient)
    )


def test_sales_use_average_cost_as_of_sale_date(spark):
    purchases = [
        make_purchase("V", "P", 3, 0, 10, day=TENTH),
        make_purchase("V", "P", -3, 0, -9, day=TWENTIETH),
    ]
    sales = [
        make_sale(day, "C", "P", "W1", 2, 5, 10)
        for day in (FIFTH, TENTH, TENTH + timedelta(1), TWENTIETH, None)
    ]
    input_dfs = table(spark, "raw_sales", sales), table(
        spark, "raw_purchases", purchases
    )
    assert rows(inventory.compute_margin_at_average_cost(*input_dfs)) == [
        ("P", date(2024, 1, 1), 4, 2, 20, Decimal("13.3332"), Decimal("6.6668"))
    ]
    assert [row[-1] for row in rows(inventory.compute_stock_balance(*input_dfs))] == [
        -2,
        -1,
        -3,
        -8,
    ]


def test_forecast_learns_weekly_seasonality_and_ignores_sales_after_training_period(
    spark,
):
    training_period = Calendar(date(2024, 1, 1), date(2024, 1, 28))
    workdays = [
        day
        for day in (training_period.first + timedelta(n) for n in range(28))
        if day.weekday() < 5
    ]
    sales = [make_sale(day, "C", "P", "W1") for day in workdays] + [
        make_sale(date(2024, 2, 3), "C", "P", "W2")
    ] * 50
    warehouses_df = table(
        spark,
        "raw_warehouses_excel",
        [{"warehouse_code": code} for code in ("W1", "W1", "W2", None)],
    )
    actual = rows(
        demand.forecast_demand(
            table(spark, "raw_sales", sales),
            warehouses_df,
            training_period,
            horizon_days=7,
        )
    )
    assert [row[-1] for row in actual] == pytest.approx([1, 1, 1, 1, 1, 0, 0] + [0] * 7)


def make_activity_df(spark, records: list[tuple]):
    return make_df(
        spark,
        "client_code string, recency_days int, line_count long, total_amount decimal(38,4)",
        records,
    )


def test_segmentation_recovers_synthetic_clusters_ordered_by_revenue(spark):
    profiles = [
        (400, 1, 10),
        (2, 2, 300),
        (300, 90, 10**4),
        (1, 100, 10**6),
        (30, 9000, 10**8),
    ]
    clients = [
        (
            f"{cluster_id}-{n}",
            recency_days,
            line_count,
            Decimal(amount) * (100 + n) / 100,
        )
        for cluster_id, (recency_days, line_count, amount) in enumerate(profiles)
        for n in range(12)
    ]
    actual = rows(
        segments.segment_clients(make_activity_df(spark, clients)),
        "client_code",
        "segment_id",
    )
    assert len(actual) == 60 and all(
        code.startswith(f"{segment}-") for code, segment in actual
    )


@pytest.mark.parametrize("clients", [0, 1, 3])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, clients):
    identical_clients_df = make_activity_df(
        spark, [(f"C{n}", 0, 1, Decimal(-5)) for n in range(clients)]
    )
    assert (
        rows(segments.segment_clients(identical_clients_df), "segment_id")
        == [(0,)] * clients
    )


def test_brand_reach_counts_each_line_once_per_brand_and_includes_empty_client_code(
    spark,
):
    products_df = table(
        spark,
        "raw_products",
        [{"product_code": "P", "brand": brand} for brand in ("X", "X", None)],
    )
    sales = [
        make_sale(TENTH, client, "P", "W") for client in ("C", "C", "c", "", None)
    ] + [make_sale(None, "D", "P", "W")]
    assert rows(
        brands.estimate_brand_reach(
            table(spark, "raw_sales", sales), products_df, CALENDAR_2024
        )
    ) == [(brand, date(2024, 1, 1), 5, 3, 0) for brand in ("X", None)]


def test_suspect_lines_flag_duplicates_wrong_amounts_and_inflated_prices(spark):
    valid = [(1, 10, 10), (-2, 10, -20), (3, "3.333", 10), (1, 0, 0), (1, 9, None)]
    suspect = [(1, 10, 10), (2, 10, 25), (1, 10_000, 10_000)]
    sales_df = table(
        spark,
        "raw_sales",
        [make_sale(None, None, "P", "W", *measures) for measures in valid + suspect],
    )
    assert rows(
        prices.find_suspect_lines(sales_df),
        "raw_id",
        "copies",
        "wrong_amount",
        "inflated_price",
    ) == [
        (1, 2, False, False),
        (7, 1, True, False),
        (8, 1, False, True),
    ]


def test_supplier_price_index_excludes_single_supplier_products(spark):
    lines = [
        ("A", "P", 1, 0, 20),
        ("B", "P", 3, 0, 20),
        ("B", "P", -1, 0, -9),
        ("A", "Q", 1, 0, 999),
    ]
    index_df = prices.compute_supplier_price_index(
        table(spark, "raw_purchases", [make_purchase(*line) for line in lines])
    )
    assert rows(index_df, "supplier_code", "product_count", "price_index") == [
        ("A", 1, 2),
        ("B", 1, 2 / 3),
    ]


def test_large_unit_cost_avoids_double_rounding(spark):
    purchases_df = table(
        spark,
        "raw_purchases",
        [make_purchase("V1", "P1", "0.5", 1, "900000000000000000.0001")],
    )
    sales_df = table(
        spark, "raw_sales", [make_sale(TENTH, "C1", "P1", "W1", "0.2498", 1, 1)]
    )
    assert rows(
        inventory.compute_margin_at_average_cost(sales_df, purchases_df), "cost"
    ) == [(Decimal("449640000000000000.0000"),)]


@pytest.mark.parametrize("n_large", [0, 2, 9])
def test_products_sharing_two_documents_are_paired_regardless_of_document_size(
    spark, n_large
):
    documents = {"1": "ABCDA", "2": "ABCE", "3": "AD", "4": "B", None: "AE"}
    sales = [
        make_sale(None, "C1", code, "W1", 1, doc_id=doc_id)
        for doc_id, codes in documents.items()
        for code in codes
    ]
    return_line = make_sale(None, "C1", "E", "W1", -1, doc_id="4")
    pairs_df = baskets.find_copurchased_products(
        table(spark, "raw_sales", [*sales, return_line]), n_large
    )
    assert [
        "".join(pair) for pair in rows(pairs_df, "product_code", "other_code")
    ] == "AB AC AD BA BC CA CB DA".split()
    assert rows(pairs_df)[-1] == ("D", "A", 2, 2, 3, 1.0, 4 / 3)
