"""Data quality reports on master data errors that drop or duplicate lines in the marts.

`dimensions` maps a dimension name ('client', 'product', 'warehouse' or 'supplier') to its table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import first_match
from stockyard.functions.decimals import TOTAL_TYPE, sum_or_zero
from stockyard.operators.joins import join_lookup, union_by_name
from stockyard.operators.warehouse.calendar import Calendar

_CODE_KEY = ["dimension", "code"]


def find_unmatched_codes(
    sales: DataFrame, purchases: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the codes on raw lines that match no dimension member, including null, with line counts and amounts."""
    usage = _aggregate_code_usage(sales, purchases, dimensions)
    return usage.join(
        _count_members_per_code(dimensions), _CODE_KEY, "left_anti"
    ).select(usage.columns)


def find_duplicate_codes(
    sales: DataFrame, purchases: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the codes shared by multiple dimension members, with the number of fact rows added by join fan-out."""

    def count_lines(table: str) -> Column:
        return F.sum(
            F.when(F.col("source_table") == table, F.col("line_count")).otherwise(0)
        )

    return (
        _count_members_per_code(dimensions)
        .filter(F.col("member_count") > 1)
        .join(_aggregate_code_usage(sales, purchases, dimensions), _CODE_KEY, "left")
        .groupBy(*_CODE_KEY, "member_count")
        .agg(
            count_lines("raw_sales").alias("sales_lines"),
            count_lines("raw_purchases").alias("purchase_lines"),
        )
        .withColumn(
            "extra_rows",
            (F.col("member_count") - 1)
            * (F.col("sales_lines") + F.col("purchase_lines")),
        )
    )


def reconcile_sales(
    sales: DataFrame, dimensions: Mapping[str, DataFrame], calendar: Calendar
) -> DataFrame:
    """Reconcile monthly raw revenue with the brand mart, showing fan-out from duplicate codes and dropped amounts.

    Lines are weighted by the number of fact rows they would produce, so one scan yields both raw and mart totals.
    """
    facts_per_line = F.lit(1)
    for dim_name in ("client", "product", "warehouse"):
        counts = (
            dimensions[dim_name]
            .groupBy(f"{dim_name}_code")
            .agg(F.count("*").alias(f"{dim_name}s"))
        )
        sales = join_lookup(sales, counts, f"{dim_name}_code", "left")
        facts_per_line *= F.coalesce(f"{dim_name}s", F.lit(1))
    categories = {
        "undated_amount": ~calendar.holds("doc_date").eqNullSafe(True),
        "unknown_product_amount": F.col("products").isNull(),
        "unknown_client_amount": F.col("clients").isNull(),
        "mart_amount": F.lit(True),
    }
    by_category = sales.groupBy(
        F.trunc("doc_date", "month").alias("month_start"),
        first_match(
            (condition, category) for category, condition in categories.items()
        ).alias("fate"),
        facts_per_line.alias("facts_per_line"),
    ).agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    fact_amount = F.col("amount") * F.col("facts_per_line")
    return by_category.groupBy("month_start").agg(
        F.sum("lines").alias("raw_lines"),
        sum_or_zero("amount").alias("raw_amount"),
        (sum_or_zero(fact_amount) - sum_or_zero("amount"))
        .cast(TOTAL_TYPE)
        .alias("fanout_amount"),
        sum_or_zero(fact_amount).alias("fact_amount"),
        *(
            sum_or_zero(F.when(F.col("fate") == category, fact_amount)).alias(category)
            for category in categories
        ),
    )


def _aggregate_code_usage(
    sales: DataFrame, purchases: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Aggregate line count, amount and date range per source table, dimension and code, scanning each table once."""

    def unpivot_codes(lines: DataFrame, table: str) -> DataFrame:
        codes = [
            F.col(f"{dim_name}_code").alias(dim_name)
            for dim_name in dimensions
            if f"{dim_name}_code" in lines.columns
        ]
        return lines.unpivot(["doc_date", "amount"], codes, *_CODE_KEY).withColumn(
            "source_table", F.lit(table)
        )

    return (
        union_by_name(
            [
                unpivot_codes(sales, "raw_sales"),
                unpivot_codes(purchases, "raw_purchases"),
            ]
        )
        .groupBy("source_table", *_CODE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("amount").alias("total_amount"),
            F.min("doc_date").alias("first_date"),
            F.max("doc_date").alias("last_date"),
        )
    )


def _count_members_per_code(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    codes = union_by_name(
        dimension.select(
            F.lit(dim_name).alias("dimension"), F.col(f"{dim_name}_code").alias("code")
        )
        for dim_name, dimension in dimensions.items()
    )
    return (
        codes.filter(F.col("code").isNotNull())
        .groupBy(*_CODE_KEY)
        .agg(F.count("*").alias("member_count"))
    )
