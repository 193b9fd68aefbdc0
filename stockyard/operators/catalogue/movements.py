"""Aggregate the stock-movement feed as a fact table, without deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.decimals import sum_or_zero
from stockyard.functions.text import clean_sku

# Matches values that fit decimal(15,4) without rounding. '1,5' could be a decimal or a list, so it is invalid.
_QUANTITY_PATTERN = r"\A-?[0-9]{1,11}(?:\.[0-9]{1,4})?\z"


def aggregate_movements(movements: DataFrame) -> DataFrame:
    """Return the movement count, total quantity and invalid quantity count per cleaned SKU, warehouse and operation."""
    return (
        movements.select(
            clean_sku("sku").alias("clean_sku"),
            *(
                F.coalesce(name, F.lit("")).alias(name)
                for name in ("warehouse", "operation_type")
            ),
            F.when(
                F.col("quantity").rlike(_QUANTITY_PATTERN),
                F.col("quantity").try_cast("decimal(15,4)"),
            ).alias("quantity"),
        )
        .groupBy("clean_sku", "warehouse", "operation_type")
        .agg(
            F.count("clean_sku").alias("movement_count"),
            sum_or_zero("quantity").alias("total_quantity"),
            F.count_if(F.col("quantity").isNull()).alias("bad_quantities"),
        )
        .filter(F.col("movement_count") > 0)
    )
