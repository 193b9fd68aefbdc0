"""Sales and purchase fact tables, built by joining document lines to dimensions on their codes.

No join hints are used. Spark broadcasts a column-pruned dimension while it is below the broadcast
threshold; above it, adaptive query execution handles the skew from hot and null join keys.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.times import day, timestamp_literal
from stockyard.operators.warehouse.calendar import END_OF_TIME, Calendar


def build_sales_fact(
    lines: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    calendar: Calendar,
    run_time: datetime,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the sales fact with one row per sales line and combination of matching dimension members.

    No lines are dropped: an unmatched code yields a null member ID and code, and a date that is null or outside
    the calendar becomes `END_OF_TIME`. `extra_columns` lists line or dimension columns to pass through.
    """
    dimensions = {"client": clients, "product": products, "warehouse": warehouses}
    return _join_dimensions_by_code(lines, dimensions, "left").select(
        "raw_id",
        F.when(calendar.holds("doc_date"), F.col("doc_date"))
        .otherwise(day(END_OF_TIME))
        .alias("date_id"),
        *_dimension_key_columns(dimensions),
        "quantity",
        "price",
        "amount",
        F.lit("sale").alias("doc_type"),
        "doc_id",
        timestamp_literal(run_time).alias("load_dttm"),
        *extra_columns,
    )


def build_purchases_fact(
    lines: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    run_time: datetime,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the purchases fact from lines that match all three dimensions, one row per combination of members."""
    dimensions = {"supplier": suppliers, "product": products, "warehouse": warehouses}
    return _join_dimensions_by_code(lines, dimensions, "inner").select(
        "raw_id",
        F.col("doc_date").alias("purchase_date"),
        *_dimension_key_columns(dimensions),
        "quantity",
        "price",
        "amount",
        timestamp_literal(run_time).alias("load_dttm"),
        *extra_columns,
    )


def _join_dimensions_by_code(
    lines: DataFrame, dimensions: dict[str, DataFrame], how: str
) -> DataFrame:
    for subject, dimension in dimensions.items():
        members, id_col, code_col = (
            dimension.drop("raw_id"),
            f"{subject}_id",
            f"{subject}_code",
        )
        # Lines duplicate some attributes, such as the client name; the dimension's values take precedence.
        lines = lines.drop(
            *(name for name in members.columns if name != code_col)
        ).join(members, code_col, how)
        lines = lines.withColumn(
            code_col, F.expr(f"if({id_col} IS NULL, NULL, {code_col})")
        )
    return lines


def _dimension_key_columns(dimensions: dict[str, DataFrame]) -> list[str]:
    return [
        f"{subject}_{suffix}" for subject in dimensions for suffix in ("id", "code")
    ]
