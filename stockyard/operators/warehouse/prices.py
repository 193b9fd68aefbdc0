"""Price anomaly detection and supplier price benchmarking."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.decimals import total
from stockyard.operators.joins import join_lookup

_LOAD_COLUMNS = ("raw_id", "source_system", "load_dttm")


def find_suspect_lines(
    lines: DataFrame, price_factor: float = 50, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the anomalous document lines that distort the marts, deduplicated to their lowest `raw_id`.

    A line is flagged if it is duplicated (`copies` > 1), if its amount differs from quantity times price by more
    than `tolerance`, or if its price exceeds `price_factor` times the product's `usual_price`. `usual_price` is the
    geometric mean of the product's positive prices, which is robust to outliers such as a misplaced decimal point.
    """
    reference_prices = lines.groupBy("product_code").agg(
        F.exp(F.avg(F.log("price"))).alias("usual_price")
    )
    deduplicated_lines = lines.groupBy(lines.drop(*_LOAD_COLUMNS).columns).agg(
        F.min("raw_id").alias("raw_id"), F.count("*").alias("copies")
    )
    anomaly_checks = {
        "wrong_amount": F.abs(F.col("amount") - F.col("quantity") * F.col("price"))
        > tolerance,
        "inflated_price": F.col("price") > F.col("usual_price") * price_factor,
    }
    return (
        join_lookup(deduplicated_lines, reference_prices, "product_code", "left")
        .select(
            "raw_id",
            "doc_date",
            "product_code",
            "quantity",
            "price",
            "amount",
            "usual_price",
            "copies",
        )
        .withColumns(
            {
                name: condition.eqNullSafe(True)
                for name, condition in anomaly_checks.items()
            }
        )
        .filter("copies > 1 OR wrong_amount OR inflated_price")
    )


def compute_supplier_price_index(purchases: DataFrame) -> DataFrame:
    """Compute, per supplier and month, the ratio of the amount paid to the cost at all-supplier average prices.

    Only products purchased from multiple suppliers in the month are compared, and returns are excluded. An
    index above 1 means the supplier is more expensive than average.
    """
    product_month_keys = ["product_code", "month_start"]
    supplier_totals = (
        purchases.filter("quantity > 0 AND amount > 0")
        .dropna(subset=["supplier_code", "product_code", "doc_date"])
        .groupBy(
            "supplier_code",
            "product_code",
            F.trunc("doc_date", "month").alias("month_start"),
        )
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    )
    market_prices = supplier_totals.groupBy(product_month_keys).agg(
        (F.sum("amount").cast("double") / F.sum("quantity")).alias("unit_cost"),
        F.count("*").alias("suppliers"),
    )
    return (
        join_lookup(
            supplier_totals, market_prices.filter("suppliers > 1"), product_month_keys
        )
        .groupBy("supplier_code", "month_start")
        .agg(
            F.count("*").alias("product_count"),
            total("amount").alias("paid"),
            F.sum(F.col("quantity") * F.col("unit_cost")).alias("at_mean_cost"),
        )
        .withColumn("price_index", F.col("paid") / F.col("at_mean_cost"))
    )
