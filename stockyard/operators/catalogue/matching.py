"""Match supplier articles to one another and to the product master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of, first_match
from stockyard.functions.decimals import coalesce_zero
from stockyard.functions.text import UNCATEGORISED, clean_name, clean_sku
from stockyard.operators.components import connected_components
from stockyard.operators.joins import join_lookup
from stockyard.session import materialize


def find_cross_feed_conflicts(catalogue: DataFrame) -> DataFrame:
    """Return SKUs found in multiple feeds, with their counts of distinct categories, manufacturers and countries."""
    placeholders = {
        "category": ["", UNCATEGORISED],
        "manufacturer": [""],
        "country": [""],
    }
    # Files overlap heavily, so pre-aggregating shrinks the input to the distinct counts, which replicate each row.
    variants = catalogue.groupBy("sku", "source_system", *placeholders).agg(
        F.count("*").alias("files")
    )
    counts = variants.groupBy("sku").agg(
        F.count_distinct("source_system").alias("feed_count"),
        F.sum("files").alias("file_count"),
        *(
            F.count_distinct(
                F.when(~F.col(field).isin(ignored_values), F.col(field))
            ).alias(f"{field}_count")
            for field, ignored_values in placeholders.items()
        ),
    )
    has_conflict = any_of(F.col(f"{field}_count") > 1 for field in placeholders)
    return counts.filter(F.col("feed_count") > 1).withColumn(
        "conflicting", has_conflict
    )


def match_products(
    records: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each cleaned SKU in the feeds or the product master, with its match status and sales totals."""
    feed_skus = records.groupBy(clean_sku("sku").alias("sku")).agg(
        F.count_distinct("source_system").alias("feed_count")
    )
    sales_totals = sales.groupBy("product_code").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    master_skus = (
        products.select("product_code")
        .distinct()
        .join(sales_totals, "product_code", "left")
        .groupBy(clean_sku("product_code").alias("sku"))
        .agg(
            F.count("*").alias("code_count"),
            F.sum("lines").alias("sales_lines"),
            F.sum("amount").alias("amount"),
        )
    )
    status_rules = [
        (F.col("code_count").isNull(), "catalogue_only"),
        (F.col("feed_count").isNull(), "master_only"),
    ]
    # Filter null SKUs after the join; otherwise predicate pushdown would run `clean_sku` on every sales line.
    joined = feed_skus.join(master_skus, "sku", "full").filter(F.col("sku").isNotNull())
    return joined.select(
        "sku",
        first_match(status_rules, "both").alias("status"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("feed_count", "code_count", "sales_lines")
        ),
        coalesce_zero("amount").alias("sales_amount"),
    )


def group_matching_skus(records: DataFrame) -> DataFrame:
    """Group SKUs that are transitively connected by shared names and may be the same renumbered article.

    Each SKU is linked to the minimum SKU with the same name, so a common name adds one edge per SKU rather than
    one per pair. Each group is identified by its minimum SKU.
    """
    sku_names = materialize(
        records.select("sku", "name")
        .distinct()
        .select(
            clean_sku("sku").alias("node"), F.lower(clean_name("name")).alias("name")
        )
    ).filter(F.col("node").isNotNull())
    shared_names = (
        sku_names.filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("node").alias("least"), F.max("node").alias("greatest"))
        .filter(F.col("least") != F.col("greatest"))
    )
    edges = join_lookup(sku_names, shared_names, "name").select(
        F.col("least").alias("a"), F.col("node").alias("b")
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return (
        sku_names.select("node")
        .distinct()
        .join(join_lookup(components, groups, "component"), "node", "left")
        .select(
            F.col("node").alias("clean_sku"),
            F.coalesce("least", "node").alias("group_sku"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
