"""Stock balances and cost of goods sold, computed directly from raw document lines.

Lines are aggregated by day before any running total, so a window partition holds at most one row per day,
even for a heavily skewed product with a third of all lines.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockyard.functions.columns import all_of
from stockyard.functions.decimals import TOTAL_TYPE, divide, sum_or_zero
from stockyard.operators.joins import join_lookup, union_by_name

_UNIT_COST_TYPE = DecimalType(34, 4)


def compute_stock_balance(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute quantity received, quantity sold and running balance per warehouse, product and day with a movement."""
    stock_keys = ["warehouse_code", "product_code"]
    movements = union_by_name(
        _select_non_null(lines, *stock_keys, "doc_date", "quantity").withColumnRenamed(
            "quantity", direction
        )
        for lines, direction in ((purchases, "received"), (sales, "sold"))
    )
    daily_totals = movements.groupBy(*stock_keys, "doc_date").agg(
        sum_or_zero("received").alias("received"), sum_or_zero("sold").alias("sold")
    )
    return daily_totals.withColumn(
        "balance",
        F.sum(F.col("received") - F.col("sold"))
        .over(_cumulative_window(*stock_keys))
        .cast(TOTAL_TYPE),
    )


def compute_average_unit_costs(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute unit cost per product and sale date as cumulative purchase amount divided by cumulative quantity.

    Dates on which the cumulative purchased quantity is not positive are omitted.
    """
    sale_dates = sales.select("product_code", "doc_date", F.lit(True).alias("sold"))
    daily_totals = (
        union_by_name(
            [
                purchases.select("product_code", "doc_date", "quantity", "amount"),
                sale_dates,
            ]
        )
        .groupBy("product_code", "doc_date")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
            F.max("sold").alias("sold"),
        )
    )
    running_totals = daily_totals.withColumns(
        {
            name: F.sum(name).over(_cumulative_window("product_code"))
            for name in ("quantity", "amount")
        }
    )
    return running_totals.filter(F.col("sold") & (F.col("quantity") > 0)).select(
        "product_code",
        "doc_date",
        divide("amount", "quantity", _UNIT_COST_TYPE).alias("unit_cost"),
    )


def compute_margin_at_average_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute monthly revenue, cost and margin per product, using the average unit cost as of each sale date.

    Sales without a unit cost are counted but excluded from revenue, cost and margin. Lines with a null in a
    required column are dropped.
    """
    required_columns = ("product_code", "doc_date", "quantity", "amount")
    sales = _select_non_null(sales, *required_columns)
    purchases = _select_non_null(purchases, *required_columns)
    has_unit_cost = F.col("unit_cost").isNotNull()
    return (
        join_lookup(
            sales,
            compute_average_unit_costs(sales, purchases),
            ["product_code", "doc_date"],
            "left",
        )
        .groupBy("product_code", F.trunc("doc_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~has_unit_cost).alias("uncosted_lines"),
            sum_or_zero(F.when(has_unit_cost, F.col("amount"))).alias("revenue"),
            sum_or_zero(_compute_cost(F.col("quantity"), F.col("unit_cost"))).alias(
                "cost"
            ),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(TOTAL_TYPE))
    )


def _compute_cost(quantity: Column, unit_cost: Column) -> Column:
    """Multiply quantity by unit cost, rounding once to four decimal places.

    Multiplying directly would round twice, because Spark first reduces the scale to six at this precision.
    """
    fractional_part = (unit_cost % 1).cast(DecimalType(4, 4))
    return quantity * (unit_cost - fractional_part).cast(DecimalType(30, 0)) + F.round(
        quantity * fractional_part, 4
    )


def _select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns).filter(
        all_of(F.col(name).isNotNull() for name in columns)
    )


def _cumulative_window(*partition_keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy("doc_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
