"""The five data marts and their intermediate aggregates.

Order counts are counts of fact rows, not documents. Average prices are not weighted by quantity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockyard.functions.decimals import divide, mean, coalesce_zero, total
from stockyard.operators.joins import join_lookup
from stockyard.operators.warehouse.calendar import Calendar, year_and_month

_CLIENT_COLUMNS = ("client_id", "client_code", "client_name", "region", "segment")
_PRODUCT_COLUMNS = (
    "product_id",
    "product_code",
    "product_name",
    "brand",
    "category",
    "country_of_prod",
)
_ASSORTMENT_COLUMNS = ("brand", "category", "country_of_prod", "analog_eu_brand")
_MARKET_COLUMNS = ("region", "segment")
WAREHOUSE_COLUMNS = ("warehouse_code", "warehouse_name", "city", "country")

_MEAN_PRICE_TYPE = DecimalType(19, 8)
_RATIO_TYPE = DecimalType(38, 6)


def star_join(
    fact: DataFrame, *dimensions: DataFrame, described: bool = False
) -> DataFrame:
    """Inner join a fact table to each dimension, using the dimension's first column as the join key.

    Set `described` if the fact is already denormalised: the joins are skipped and rows with null keys are dropped.
    """
    for dimension in dimensions:
        join_key, *attributes = dimension.columns
        if described:
            fact = fact.filter(F.isnotnull(join_key))
        else:
            fact = fact.drop(*attributes).join(dimension, join_key)
    return fact


def enrich_sales(
    sales: DataFrame,
    products: DataFrame,
    clients: DataFrame,
    calendar: Calendar,
    described: bool = False,
) -> DataFrame:
    """Add product and client attributes to sales within the calendar range, dropping unmatched rows."""
    return star_join(
        sales.filter(calendar.holds("date_id")),
        products.select("product_id", *_ASSORTMENT_COLUMNS),
        clients.select("client_id", *_MARKET_COLUMNS),
        described=described,
    )


def sales_by_brand(
    sales: DataFrame,
    products: DataFrame,
    clients: DataFrame,
    calendar: Calendar,
    described: bool = False,
) -> DataFrame:
    """Aggregate daily quantity, amount and average price by brand, category, origin, analogue, region and segment."""
    return (
        enrich_sales(sales, products, clients, calendar, described)
        .groupBy(
            "date_id",
            *year_and_month("date_id"),
            *_ASSORTMENT_COLUMNS,
            *_MARKET_COLUMNS,
        )
        .agg(
            total("quantity").alias("total_quantity"),
            total("amount").alias("total_amount"),
            mean("price", DecimalType(18, 2)).alias("avg_price"),
        )
    )


def sales_by_warehouse(
    sales: DataFrame, warehouses: DataFrame, calendar: Calendar, described: bool = False
) -> DataFrame:
    """Aggregate daily quantity, amount and order count by warehouse, dropping unmatched sales."""
    sales_in_range = sales.filter(calendar.holds("date_id"))
    return (
        star_join(
            sales_in_range,
            warehouses.select("warehouse_id", *WAREHOUSE_COLUMNS),
            described=described,
        )
        .groupBy("date_id", *year_and_month("date_id"), *WAREHOUSE_COLUMNS)
        .agg(
            total("quantity").alias("total_quantity"),
            total("amount").alias("total_amount"),
            F.count("*").alias("total_orders"),
        )
    )


def compute_client_sales_stats(
    sales: DataFrame, products: DataFrame, house_brand: str, described: bool = False
) -> DataFrame:
    """Aggregate order count, first and last order dates and amounts per client, for matched products only.

    Sales with a null brand count towards neither the house brand nor the other brand amount.
    """
    is_house_brand = F.col("brand") == house_brand
    return (
        star_join(
            sales.filter(F.isnotnull("client_id")),
            products.select("product_id", "brand"),
            described=described,
        )
        .groupBy("client_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.min("date_id").alias("first_order_date"),
            F.max("date_id").alias("last_order_date"),
            total("amount").alias("lifetime_value"),
            total(F.when(is_house_brand, F.col("amount"))).alias("house_brand_amount"),
            total(F.when(~is_house_brand, F.col("amount"))).alias("other_brand_amount"),
        )
    )


def client_performance(
    sales: DataFrame,
    products: DataFrame,
    clients: DataFrame,
    house_brand: str,
    described: bool = False,
) -> DataFrame:
    """Return sales metrics for every client, with totals defaulting to zero. An undated sale counts as the latest."""
    stats = compute_client_sales_stats(sales, products, house_brand, described)
    return clients.join(stats, "client_id", "left").select(
        *_CLIENT_COLUMNS,
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        "first_order_date",
        "last_order_date",
        *(
            coalesce_zero(name).alias(name)
            for name in ("lifetime_value", "house_brand_amount", "other_brand_amount")
        ),
        F.datediff("last_order_date", "first_order_date").alias(
            "days_between_first_last"
        ),
    )


def compute_product_stats(fact: DataFrame, fact_name: str) -> DataFrame:
    """Aggregate average price, total amount and total quantity per product, in columns named after `fact_name`."""
    return fact.groupBy("product_id").agg(
        mean("price", _MEAN_PRICE_TYPE).alias(f"avg_{fact_name}_price"),
        total("amount").alias(f"total_{fact_name}_amount"),
        total("quantity").alias(f"total_{fact_name}_quantity"),
    )


def margin_by_product(
    sales: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Return average prices, unit margin and sales and purchase totals for every product.

    Missing values default to zero, so a product that was purchased but never sold has a negative margin.
    """
    sales_price, purchase_price = (
        F.coalesce(f"avg_{fact_name}_price", F.lit(0))
        for fact_name in ("sales", "purchase")
    )
    total_columns = (
        f"total_{fact_name}_{measure}"
        for measure in ("amount", "quantity")
        for fact_name in ("sales", "purchase")
    )
    return (
        products.join(compute_product_stats(sales, "sales"), "product_id", "left")
        .join(compute_product_stats(purchases, "purchase"), "product_id", "left")
        .select(
            *_PRODUCT_COLUMNS,
            sales_price.alias("avg_sales_price"),
            purchase_price.alias("avg_purchase_price"),
            (sales_price - purchase_price).alias("avg_margin_per_unit"),
            *(coalesce_zero(name).alias(name) for name in total_columns),
        )
    )


def compute_sales_purchase_totals(
    sales: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum amounts per client and brand over the many-to-many join of sales and purchases on product.

    The row-level join is never computed. It would repeat each sale once per purchase of its product and vice
    versa, so each side is pre-aggregated and weighted by the other's row count (Yan and Larson, "Eager
    Aggregation and Lazy Aggregation", VLDB 1995). `margin` covers only pairs where both amounts are non-null.
    """

    def build_amount_aggregates(prefix: str) -> tuple[Column, ...]:
        return (
            F.sum("amount").alias(prefix),
            F.count("*").alias(f"{prefix}_rows"),
            F.count("amount").alias(f"{prefix}_amounts"),
        )

    sales_totals = (
        sales.filter(F.col("client_id").isNotNull())
        .groupBy("client_id", "product_id")
        .agg(*build_amount_aggregates("sold"))
    )
    purchase_totals = purchases.groupBy("product_id").agg(
        *build_amount_aggregates("bought")
    )
    purchase_totals = star_join(purchase_totals, products.select("product_id", "brand"))
    margin = F.col("sold") * F.col("bought_amounts") - F.col("bought") * F.col(
        "sold_amounts"
    )
    return (
        join_lookup(sales_totals, purchase_totals, "product_id")
        .groupBy("client_id", "brand")
        .agg(
            total(F.col("sold") * F.col("bought_rows")).alias("sold"),
            total(F.col("bought") * F.col("sold_rows")).alias("bought"),
            total(margin).alias("margin"),
        )
    )


def margin_by_client_brand(
    sales: DataFrame, purchases: DataFrame, products: DataFrame, clients: DataFrame
) -> DataFrame:
    """Add client attributes and the margin-to-sales ratio to the output of `compute_sales_purchase_totals`.

    Join fan-out inflates the totals, so they can rank clients and brands but are not an accounting margin; for
    that see `inventory.compute_margin_at_average_cost`.
    """
    sales_amount = F.col("sold")
    purchase_amount = F.col("bought")
    margin_ratio = F.when(
        sales_amount > 0,
        divide(sales_amount - purchase_amount, sales_amount, _RATIO_TYPE),
    ).otherwise(F.lit(0).cast(_RATIO_TYPE))
    return star_join(
        compute_sales_purchase_totals(sales, purchases, products),
        clients.select(*_CLIENT_COLUMNS),
    ).select(
        *_CLIENT_COLUMNS,
        "brand",
        coalesce_zero(sales_amount).alias("total_sales_amount"),
        coalesce_zero(purchase_amount).alias("total_purchase_amount"),
        coalesce_zero("margin").alias("total_margin"),
        margin_ratio.alias("avg_margin_per_sale"),
    )
