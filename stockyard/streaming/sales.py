"""Incrementally updates the warehouse mart as sales lines arrive."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.operators.warehouse.calendar import Calendar
from stockyard.operators.warehouse.marts import sales_by_warehouse
from stockyard.plans.star_schema import SALES_DIMENSION_ATTRIBUTES, derive_sales_facts
from stockyard.presets.warehouse import CALENDAR, WAREHOUSES
from stockyard.sources.store import Store, Update
from stockyard.sources.tables import TableSource
from stockyard.streaming.batches import publish_batches

LIVE_WAREHOUSE_MART = "live_sales_warehouse_mart"

_MEASURES = ("total_quantity", "total_amount", "total_orders")


def start_warehouse_mart(
    lines: DataFrame,
    store: Store,
    run_time: datetime,
    dimension_source: TableSource | None = None,
    calendar: Calendar = CALENDAR,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Merge each micro-batch's totals into the stored mart.

    Dimensions are read from `dimension_source` if given, otherwise from the store. All measures are additive,
    so the mart is the only state and sales lines can arrive arbitrarily late.
    """

    def write_batch(txn: Update, batch_df: DataFrame) -> None:
        dimensions = dimension_source or txn
        facts_df = derive_sales_facts(
            batch_df, dimensions, run_time, calendar, carried=SALES_DIMENSION_ATTRIBUTES
        )
        totals_df = sales_by_warehouse(
            facts_df, dimensions.read(WAREHOUSES.table), calendar, described=True
        )
        txn.merge(LIVE_WAREHOUSE_MART, totals_df, "year", _merge_totals)

    return publish_batches(lines, store, LIVE_WAREHOUSE_MART, write_batch, every)


def _merge_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    grouped = old.unionByName(new).groupBy(old.drop(*_MEASURES).columns)
    return grouped.agg(*(F.sum(measure).alias(measure) for measure in _MEASURES))
