"""Monthly brand performance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.aggregates import estimate_distinct
from stockyard.functions.decimals import sum_or_zero
from stockyard.operators.warehouse.calendar import Calendar, year_and_month


def compute_house_brand_share(
    sales: DataFrame, house_brand: str, amount_col: str = "amount"
) -> DataFrame:
    """Compute the house brand's revenue share per month, region and segment, with the previous month's share.

    `sales` is the output of `marts.enrich_sales`, or the stored brand mart with `amount_col="total_amount"`.
    `analogue_amount` is the house brand's revenue from products that replace a European brand.
    """
    is_house_brand = F.col("brand") == house_brand
    revenue = F.col(amount_col)
    monthly_revenue = sales.groupBy(
        *year_and_month("date_id"), "region", "segment"
    ).agg(
        sum_or_zero(revenue).alias("total_amount"),
        sum_or_zero(F.when(is_house_brand, revenue)).alias("house_amount"),
        sum_or_zero(F.when(~is_house_brand, revenue)).alias("other_amount"),
        sum_or_zero(
            F.when(is_house_brand & F.col("analog_eu_brand").isNotNull(), revenue)
        ).alias("analogue_amount"),
    )
    house_amount = F.col("house_amount").cast("double")
    total_amount = F.col("total_amount").cast("double")
    month_index = F.col("year") * 12 + F.col("month")
    previous_month_window = (
        Window.partitionBy("region", "segment")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    shares = monthly_revenue.withColumn(
        "house_share", F.when(total_amount > 0, house_amount / total_amount)
    )
    return shares.withColumn(
        "previous_share", F.max("house_share").over(previous_month_window)
    )


def estimate_brand_reach(
    lines: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count sales lines and approximate distinct clients and documents per brand and month.

    Only fixed-size sketches are shuffled, rather than every client code and document ID.
    """
    return (
        lines.filter(calendar.holds("doc_date"))
        .join(products.select("product_code", "brand").distinct(), "product_code")
        .groupBy("brand", F.trunc("doc_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            estimate_distinct("client_code").alias("client_count"),
            estimate_distinct("doc_id").alias("document_count"),
        )
    )
