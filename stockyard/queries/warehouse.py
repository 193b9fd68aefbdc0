"""Queries for source extracts, the star schema, data marts and sales analytics."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.times import timestamp_literal
from stockyard.operators.warehouse import (
    audits,
    baskets,
    brands,
    demand,
    inventory,
    prices,
    segments,
)
from stockyard.operators.warehouse.calendar import Calendar, count_lines_per_day
from stockyard.operators.warehouse.dimensions import Dimension
from stockyard.operators.warehouse.marts import enrich_sales
from stockyard.plans import marts, master_data, raw_layer, star_refresh, star_schema
from stockyard.plans.star_schema import PURCHASES, SALES, StarView
from stockyard.plans.warehouse import run_warehouse
from stockyard.presets.raw_tables import RAW_SALES, RAW_TABLES
from stockyard.presets.warehouse import (
    CALENDAR,
    CLIENTS,
    DIMENSIONS,
    HOUSE_BRAND,
    PRODUCTS,
    SUPPLIERS,
    WAREHOUSES,
)
from stockyard.queries import RUN_TIME
from stockyard.session import materialize
from stockyard.sources import extracts
from stockyard.sources.store import Store
from stockyard.sources.tables import InputTables, AsOfTables


def extract_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each extract with any validation errors that would cause the raw load to reject it."""
    records = extracts.parse_extract_records(
        InputTables(spark, data_dir).read("landing_files"), RAW_TABLES
    )
    return extracts.validate_extracts(records, RAW_TABLES)


def read_sales_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of all valid sales extracts."""
    landing_files = InputTables(spark, data_dir).read("landing_files")
    records = materialize(extracts.parse_extract_records(landing_files, [RAW_SALES]))
    accepted_rows = extracts.select_accepted_rows(
        records, extracts.validate_extracts(records, [RAW_SALES]), RAW_SALES
    )
    return raw_layer.add_lineage(accepted_rows, RAW_SALES, RUN_TIME)


def raw_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw layer and report each extract's load status and row count."""
    location = InputTables(spark, data_dir).location("landing_files")
    return raw_layer.load_raw_layer(location, Store.fresh(spark), RUN_TIME).drop(
        "reason"
    )


def dim_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of distinct client records."""
    return _materialise_dimension(spark, data_dir, CLIENTS)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of all product records."""
    return _materialise_dimension(spark, data_dir, PRODUCTS)


def dim_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of distinct warehouse records."""
    return _materialise_dimension(spark, data_dir, WAREHOUSES)


def dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of distinct supplier records."""
    return _materialise_dimension(spark, data_dir, SUPPLIERS)


def dim_calendar(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Write the calendar dimension and return it with the number of sales lines per day."""
    days = Store.fresh(spark).replace(star_schema.DAYS, calendar.days(spark))
    return count_lines_per_day(days, InputTables(spark, data_dir).read("raw_sales"))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales fact table."""
    raw_tables = InputTables(spark, data_dir)
    return _create_store_with_sales(raw_tables, raw_tables.read("raw_sales")).read(
        SALES
    )


def fact_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the purchases fact table."""
    raw_tables = InputTables(spark, data_dir)
    store = Store.fresh(spark)
    with store.update() as update:
        star_schema.write_dimensions(
            update, raw_tables, star_schema.PURCHASE_DIMENSIONS, RUN_TIME
        )
        update.replace(
            PURCHASES,
            star_schema.derive_purchase_facts(
                raw_tables.read("raw_purchases"), update, RUN_TIME
            ),
        )
    return store.read(PURCHASES)


def fact_sales_replace_day(
    spark: SparkSession,
    data_dir: str,
    initial_load_time: datetime = datetime(2024, 3, 1),
    reload_dates: tuple[date, ...] = (date(2024, 2, 27), date(2024, 3, 20)),
    delete_dates: tuple[date, ...] = (date(2024, 2, 26),),
) -> DataFrame:
    """Build the sales fact as of `initial_load_time`, reload or delete the given dates, and return daily totals."""
    raw_tables = InputTables(spark, data_dir)
    lines = raw_tables.read("raw_sales")
    store = _create_store_with_sales(
        raw_tables, lines.filter(_loaded_before(initial_load_time))
    )
    for day in reload_dates:
        star_schema.replace_sales_day(store, day, lines, RUN_TIME)
    for day in delete_dates:
        star_schema.replace_sales_day(store, day, lines.filter(F.lit(False)), RUN_TIME)
    return star_schema.build_daily_sales_report(store)


def star_schema_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension and fact tables, and report their row counts and totals."""
    return star_schema.rebuild_star_schema(
        Store.fresh(spark), RUN_TIME, InputTables(spark, data_dir)
    )


def late_master_repair(
    spark: SparkSession,
    data_dir: str,
    initial_load_time: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Build the star schema as of `initial_load_time`, refresh it with later raw rows, and report fact changes per date."""
    raw_tables = InputTables(spark, data_dir)
    store = Store.fresh(spark)
    star_refresh.refresh_star_schema(
        store, initial_load_time, AsOfTables(raw_tables, initial_load_time)
    )
    star_refresh.refresh_star_schema(store, RUN_TIME, raw_tables)
    return star_refresh.build_refresh_report(store)


def sales_brand_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of daily sales by brand, category, origin and analogue, for each region and segment."""
    return _materialise_mart(spark, data_dir, marts.BRAND_MART)


def sales_warehouse_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of daily sales per warehouse."""
    return _materialise_mart(spark, data_dir, marts.WAREHOUSE_MART)


def client_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of orders, lifetime value and house brand spend per client."""
    return _materialise_mart(spark, data_dir, marts.CLIENT_MART)


def margin_by_product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of average prices, unit margin and totals per product."""
    return _materialise_mart(spark, data_dir, marts.PRODUCT_MARGIN_MART)


def margin_by_client_brand_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart comparing sales with purchases of the same products, per client and brand."""
    return _materialise_mart(spark, data_dir, marts.CLIENT_MARGIN_MART)


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse pipeline from extracts to marts, and report each mart's row count and totals."""
    return run_warehouse(
        InputTables(spark, data_dir).location("landing_files"),
        Store.fresh(spark),
        RUN_TIME,
    )


def brand_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    initial_load_time: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Build the brand mart as of `initial_load_time` and refresh it incrementally; `load_dttm` shows which days changed."""
    star_view = _build_star_view(spark, data_dir)
    store = Store.fresh(spark)
    lines = star_view.raw.read("raw_sales")
    marts.refresh_brand_mart(
        store,
        lines.filter(_loaded_before(initial_load_time)),
        initial_load_time,
        star_view,
    )
    marts.refresh_brand_mart(store, lines, RUN_TIME, star_view)
    return store.read(marts.BRAND_MART)


def client_history_merge(
    spark: SparkSession,
    data_dir: str,
    initial_load_time: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Build the client history as of `initial_load_time`, merge later loads, and return all versions of each client."""
    raw_clients = InputTables(spark, data_dir).read("raw_clients_crm")
    store = Store.fresh(spark)
    master_data.merge_dimension_history(
        store, CLIENTS, raw_clients.filter(_loaded_before(initial_load_time))
    )
    history = master_data.merge_dimension_history(
        store, CLIENTS, raw_clients.filter(~_loaded_before(initial_load_time))
    )
    return history.drop("raw_id")


def product_upsert(
    spark: SparkSession,
    data_dir: str,
    initial_load_time: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Upsert the products loaded since `initial_load_time` and return each product code with its change type."""
    raw_products = InputTables(spark, data_dir).read("raw_products")
    store = Store.fresh(spark)
    master_data.upsert_dimension(
        store, PRODUCTS, raw_products.filter(_loaded_before(initial_load_time))
    )
    return master_data.upsert_dimension(
        store, PRODUCTS, raw_products.filter(~_loaded_before(initial_load_time))
    )


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes on sales and purchase lines that are missing from the master data."""
    star_view = _build_star_view(spark, data_dir)
    return audits.find_unmatched_codes(
        star_view.raw.read("raw_sales"),
        star_view.raw.read("raw_purchases"),
        _read_dimensions(star_view),
    )


def repeated_code_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate codes in the master data and the join fan-out they cause."""
    star_view = _build_star_view(spark, data_dir)
    return audits.find_duplicate_codes(
        star_view.raw.read("raw_sales"),
        star_view.raw.read("raw_purchases"),
        _read_dimensions(star_view),
    )


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly brand mart revenue with the raw sales lines, breaking down differences by cause."""
    star_view = _build_star_view(spark, data_dir)
    return audits.reconcile_sales(
        star_view.raw.read("raw_sales"),
        _read_dimensions(star_view, star_schema.SALES_DIMENSIONS),
        CALENDAR,
    )


def suspect_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines that are duplicates, have inconsistent amounts, or are priced far above the product's typical price."""
    return prices.find_suspect_lines(InputTables(spark, data_dir).read("raw_sales"))


def supplier_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's monthly price index relative to all suppliers of the same products."""
    return prices.compute_supplier_price_index(
        InputTables(spark, data_dir).read("raw_purchases")
    )


def house_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the house brand's monthly share of revenue per region and segment."""
    star_view = _build_star_view(spark, data_dir)
    sales = enrich_sales(
        *map(star_view.read, (SALES, PRODUCTS.table, CLIENTS.table)),
        CALENDAR,
        described=True
    )
    return brands.compute_house_brand_share(sales, HOUSE_BRAND)


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients and sales documents per brand and month."""
    raw_tables = InputTables(spark, data_dir)
    return brands.estimate_brand_reach(
        raw_tables.read("raw_sales"), raw_tables.read("raw_products"), CALENDAR
    )


def margin_at_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly margin per product using its running average purchase cost."""
    raw_tables = InputTables(spark, data_dir)
    return inventory.compute_margin_at_average_cost(
        raw_tables.read("raw_sales"), raw_tables.read("raw_purchases")
    )


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running stock balance per product and warehouse."""
    raw_tables = InputTables(spark, data_dir)
    return inventory.compute_stock_balance(
        raw_tables.read("raw_sales"), raw_tables.read("raw_purchases")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in sales documents, with confidence and lift, for cross-selling."""
    return baskets.find_copurchased_products(
        InputTables(spark, data_dir).read("raw_sales")
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active client to one of five segments by recency, frequency and monetary value (RFM)."""
    raw_tables = InputTables(spark, data_dir)
    period = Calendar(CALENDAR.first, RUN_TIME.date())
    activity = segments.compute_client_activity(
        raw_tables.read("raw_sales"), raw_tables.read("raw_clients_crm"), period
    )
    return segments.segment_clients(activity)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    training_end: date = date(2024, 2, 18),
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual sales line counts per warehouse and day after `training_end`."""
    raw_tables = InputTables(spark, data_dir)
    training_period = Calendar(CALENDAR.first, training_end)
    return demand.forecast_demand(
        raw_tables.read("raw_sales"),
        raw_tables.read("raw_warehouses_excel"),
        training_period,
        horizon_days,
    )


def _build_star_view(spark: SparkSession, data_dir: str) -> StarView:
    return StarView(InputTables(spark, data_dir), RUN_TIME)


def _read_dimensions(
    star_view: StarView, dimensions: tuple[Dimension, ...] = DIMENSIONS
) -> dict[str, DataFrame]:
    return {
        dimension.subject: star_view.read(dimension.table) for dimension in dimensions
    }


def _loaded_before(cutoff: datetime) -> Column:
    return F.col("load_dttm") < timestamp_literal(cutoff)


def _materialise_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return Store.fresh(spark).replace(
        dimension.table, _build_star_view(spark, data_dir).read(dimension.table)
    )


def _materialise_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return marts.rebuild_mart(
        Store.fresh(spark), name, RUN_TIME, _build_star_view(spark, data_dir)
    )


def _create_store_with_sales(raw_tables: InputTables, lines: DataFrame) -> Store:
    store = Store.fresh(raw_tables.spark)
    with store.update() as update:
        star_schema.write_dimensions(
            update, raw_tables, star_schema.SALES_DIMENSIONS, RUN_TIME
        )
        star_schema.write_sales(update, lines, RUN_TIME)
    return store
