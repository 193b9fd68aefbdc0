"""Full rebuilds of the data marts and incremental refresh of the brand mart."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.decimals import TOTAL_TYPE, total
from stockyard.functions.times import day, timestamp_literal
from stockyard.operators.joins import union_by_name
from stockyard.operators.warehouse import marts
from stockyard.operators.warehouse.calendar import Calendar
from stockyard.plans.day_tables import overwrite_all_partitions, overwrite_partitions
from stockyard.plans.star_schema import (
    SALES_DIMENSION_ATTRIBUTES,
    PURCHASES,
    SALES,
    StarView,
    derive_sales_facts,
)
from stockyard.presets.warehouse import (
    CALENDAR,
    CLIENTS,
    HOUSE_BRAND,
    PRODUCTS,
    WAREHOUSES,
)
from stockyard.sources.store import Store
from stockyard.sources.tables import TableSource

BRAND_MART = "sales_brand_mart"
WAREHOUSE_MART = "sales_warehouse_mart"
CLIENT_MART = "client_performance_mart"
PRODUCT_MARGIN_MART = "margin_by_product_mart"
CLIENT_MARGIN_MART = "margin_by_client_brand_mart"

MARTS = (
    BRAND_MART,
    WAREHOUSE_MART,
    CLIENT_MART,
    PRODUCT_MARGIN_MART,
    CLIENT_MARGIN_MART,
)


def build_mart(
    name: str,
    star: TableSource,
    run_time: datetime,
    calendar: Calendar = CALENDAR,
    house_brand: str = HOUSE_BRAND,
) -> DataFrame:
    """Build one mart, reading only the tables it needs from `star`."""
    is_denormalized = isinstance(star, StarView)
    build_fn, input_tables, extra_args = {
        BRAND_MART: (
            marts.sales_by_brand,
            [SALES, PRODUCTS.table, CLIENTS.table],
            [calendar, is_denormalized],
        ),
        WAREHOUSE_MART: (
            marts.sales_by_warehouse,
            [SALES, WAREHOUSES.table],
            [calendar, is_denormalized],
        ),
        CLIENT_MART: (
            marts.client_performance,
            [SALES, PRODUCTS.table, CLIENTS.table],
            [house_brand, is_denormalized],
        ),
        PRODUCT_MARGIN_MART: (
            marts.margin_by_product,
            [SALES, PURCHASES, PRODUCTS.table],
            [],
        ),
        CLIENT_MARGIN_MART: (
            marts.margin_by_client_brand,
            [SALES, PURCHASES, PRODUCTS.table, CLIENTS.table],
            [],
        ),
    }[name]
    return build_fn(*map(star.read, input_tables), *extra_args).withColumn(
        "load_dttm", timestamp_literal(run_time)
    )


def rebuild_mart(
    store: Store,
    name: str,
    run_time: datetime,
    star: TableSource | None = None,
    calendar: Calendar = CALENDAR,
    house_brand: str = HOUSE_BRAND,
) -> DataFrame:
    """Fully rebuild and return one mart, using `star` if given or the stored facts and dimensions otherwise."""
    with store.update() as txn:
        txn.replace(
            name, build_mart(name, star or txn, run_time, calendar, house_brand)
        )
    return store.read(name)


def refresh_brand_mart(
    store: Store,
    raw_sales_df: DataFrame,
    run_time: datetime,
    star: TableSource | None = None,
    calendar: Calendar = CALENDAR,
) -> list[date]:
    """Rebuild only the brand mart partitions that have new sales lines, and return their dates.

    `raw_sales_df` is the full raw sales table, which must be append-only with increasing `load_dttm`. The latest
    processed value is committed with the mart as a watermark. If there is no watermark (on the first run or after
    a full rebuild), all partitions are built.
    """
    with store.update() as txn:
        star = star or txn
        watermark = txn.mark(BRAND_MART, "loaded_until")
        new_sales_df = (
            raw_sales_df.filter(
                F.col("load_dttm")
                > timestamp_literal(datetime.fromisoformat(watermark))
            )
            if watermark
            else raw_sales_df
        )
        # Safe to collect: at most one entry per calendar day.
        affected_days_expr = F.collect_set(
            F.when(calendar.holds("doc_date"), F.col("doc_date"))
        )
        affected_days, max_load_time = new_sales_df.agg(
            affected_days_expr, F.max("load_dttm")
        ).first()
        if watermark and max_load_time is None:
            return []
        if watermark:
            raw_sales_df = raw_sales_df.filter(
                F.col("doc_date").isin(
                    [day(affected_day) for affected_day in affected_days]
                )
            )
        facts_df = derive_sales_facts(
            raw_sales_df, star, run_time, calendar, carried=SALES_DIMENSION_ATTRIBUTES
        )
        products_df = star.read(PRODUCTS.table)
        clients_df = star.read(CLIENTS.table)
        mart_df = marts.sales_by_brand(
            facts_df, products_df, clients_df, calendar, described=True
        )
        mart_df = mart_df.withColumn("load_dttm", timestamp_literal(run_time))
        if watermark:
            overwrite_partitions(txn, BRAND_MART, affected_days, mart_df)
        else:
            overwrite_all_partitions(txn, BRAND_MART, mart_df)
        txn.set_marks(
            BRAND_MART, loaded_until=max_load_time and max_load_time.isoformat()
        )
    return sorted(affected_days)


def build_mart_report(store: TableSource) -> DataFrame:
    """Return the row count, revenue and purchase cost of each stored mart."""

    def summarize_mart(name: str) -> DataFrame:
        mart_df = store.read(name)

        def sum_first_available(*column_names: str) -> Column:
            return next(
                (total(c) for c in column_names if c in mart_df.columns),
                F.lit(None).cast(TOTAL_TYPE),
            )

        return mart_df.agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            sum_first_available(
                "total_amount", "lifetime_value", "total_sales_amount"
            ).alias("sales_amount"),
            sum_first_available("total_purchase_amount").alias("purchase_amount"),
        )

    return union_by_name(map(summarize_mart, MARTS))
