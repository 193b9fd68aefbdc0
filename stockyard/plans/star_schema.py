"""Builds and maintains the dimension and fact tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of
from stockyard.functions.decimals import total
from stockyard.functions.times import day
from stockyard.operators.joins import union_by_name
from stockyard.operators.warehouse.calendar import END_OF_TIME, Calendar
from stockyard.operators.warehouse.dimensions import Dimension, build_dimension
from stockyard.operators.warehouse.facts import build_purchases_fact, build_sales_fact
from stockyard.plans.day_tables import overwrite_all_partitions, overwrite_partitions
from stockyard.presets.raw_tables import RAW_TABLES
from stockyard.presets.warehouse import (
    CALENDAR,
    CLIENTS,
    DIMENSIONS,
    PRODUCTS,
    SUPPLIERS,
    WAREHOUSES,
)
from stockyard.session import run_concurrently
from stockyard.sources.store import Store, Update
from stockyard.sources.tables import MissingTableError, TableSource

SALES = "fact_sales"
PURCHASES = "fact_purchases"
DAYS = "dim_calendar"

SALES_DIMENSIONS = (CLIENTS, PRODUCTS, WAREHOUSES)
PURCHASE_DIMENSIONS = (SUPPLIERS, PRODUCTS, WAREHOUSES)

# Denormalizing these attributes onto sales (the marts' `described` flag) avoids joining each dimension again.
SALES_DIMENSION_ATTRIBUTES = [
    name for dimension in SALES_DIMENSIONS for name in dimension.attributes
]


def derive_sales_facts(
    lines_df: DataFrame,
    star: TableSource,
    run_time: datetime,
    calendar: Calendar = CALENDAR,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build sales facts by joining raw lines to the dimensions in `star`, passing through the `carried` columns from either side."""
    return build_sales_fact(
        lines_df,
        *(star.read(d.table) for d in SALES_DIMENSIONS),
        calendar,
        run_time,
        carried,
    )


def derive_purchase_facts(
    lines_df: DataFrame,
    star: TableSource,
    run_time: datetime,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build purchase facts by joining raw lines to the dimensions in `star`, passing through the `carried` columns from either side."""
    return build_purchases_fact(
        lines_df, *(star.read(d.table) for d in PURCHASE_DIMENSIONS), run_time, carried
    )


@dataclass(frozen=True)
class StarView:
    """Exposes the dimensions and facts as views over the raw layer, without materializing them.

    The sales fact is denormalized with `SALES_DIMENSION_ATTRIBUTES`.
    """

    raw: TableSource
    run_time: datetime
    calendar: Calendar = CALENDAR

    def read(self, name: str) -> DataFrame:
        if name == SALES:
            return derive_sales_facts(
                self.raw.read("raw_sales"),
                self,
                self.run_time,
                self.calendar,
                carried=SALES_DIMENSION_ATTRIBUTES,
            )
        if name == PURCHASES:
            return derive_purchase_facts(
                self.raw.read("raw_purchases"), self, self.run_time
            )
        for dimension in DIMENSIONS:
            if name == dimension.table:
                return build_dimension(
                    self.raw.read(dimension.raw.name), dimension, self.run_time
                )
        raise MissingTableError(f"No table {name} in the star schema")


def rebuild_star_schema(
    store: Store,
    run_time: datetime,
    raw: TableSource | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Overwrite the calendar, dimension and fact tables, and return a summary report.

    The raw layer is read from the store unless `raw` is given. A missing raw table raises
    MissingTableError before anything is written. All tables are committed atomically, so readers never see
    facts whose foreign keys refer to a different version of the dimensions.
    """
    with store.update() as txn:
        write_star_schema(txn, raw or txn, run_time, calendar)
    return build_star_schema_report(store)


def write_star_schema(
    txn: Update, raw: TableSource, run_time: datetime, calendar: Calendar
) -> None:
    raw_dfs = {table.name: raw.read(table.name) for table in RAW_TABLES}
    write_dimensions(txn, raw, DIMENSIONS, run_time)
    write_tasks = (
        lambda: write_sales(txn, raw_dfs["raw_sales"], run_time, calendar),
        lambda: txn.replace(
            PURCHASES, derive_purchase_facts(raw_dfs["raw_purchases"], txn, run_time)
        ),
        lambda: txn.replace(DAYS, calendar.days(txn.spark)),
    )
    run_concurrently(txn.spark, lambda task: task(), write_tasks)


def write_dimensions(
    txn: Update, raw: TableSource, dimensions: tuple[Dimension, ...], run_time: datetime
) -> None:
    view = StarView(raw, run_time)
    run_concurrently(
        txn.spark, lambda d: txn.replace(d.table, view.read(d.table)), dimensions
    )


def write_sales(
    txn: Update, lines_df: DataFrame, run_time: datetime, calendar: Calendar = CALENDAR
) -> None:
    """Overwrite the sales fact table from `lines_df` in date order, which puts undated sales last."""
    overwrite_all_partitions(
        txn,
        SALES,
        derive_sales_facts(lines_df, txn, run_time, calendar),
        serial="sale_id",
    )


def replace_sales_day(
    store: Store,
    sales_day: date,
    lines_df: DataFrame,
    run_time: datetime,
    calendar: Calendar = CALENDAR,
) -> None:
    """Overwrite one date partition of the sales fact table with that day's facts from `lines_df`.

    Other partitions are left untouched. If the day has no lines, its partition is dropped. Pass `END_OF_TIME`
    to target undated sales.
    """
    with store.update() as txn:
        if sales_day != END_OF_TIME:
            lines_df = lines_df.filter(F.col("doc_date") == day(sales_day))
        facts_df = derive_sales_facts(lines_df, txn, run_time, calendar).filter(
            F.col("date_id") == day(sales_day)
        )
        overwrite_partitions(txn, SALES, [sales_day], facts_df, serial="sale_id")


def build_star_schema_report(star: TableSource) -> DataFrame:
    """Return row counts and totals per dimension and fact table, plus counts of sales missing a dimension key or date."""
    quality_metrics = [
        F.count_if(any_of(F.col(d.id).isNull() for d in SALES_DIMENSIONS)).alias(
            "unmatched_rows"
        ),
        F.count_if(F.col("date_id") == day(END_OF_TIME)).alias("undated_rows"),
    ]
    aggregates_by_table = {
        SALES: _fact_totals() + quality_metrics,
        PURCHASES: _fact_totals(),
    } | {d.table: [] for d in DIMENSIONS}
    report_df = union_by_name(
        star.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *aggregates,
        )
        for name, aggregates in aggregates_by_table.items()
    )
    return report_df.fillna(0, ["unmatched_rows", "undated_rows"])


def build_daily_sales_report(star: TableSource) -> DataFrame:
    """Return daily sales row counts and totals, for reconciling a reloaded day with its source."""
    return (
        star.read(SALES)
        .groupBy("date_id")
        .agg(F.count("*").alias("row_count"), *_fact_totals())
    )


def _fact_totals() -> list[Column]:
    return [
        total("quantity").alias("total_quantity"),
        total("amount").alias("total_amount"),
    ]
