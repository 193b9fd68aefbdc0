"""Market basket analysis: finding products that are sold in the same documents."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import nested_literal, lookup_literal
from stockyard.operators.joins import union_by_name
from stockyard.operators.partitions import make_partitioner
from stockyard.session import materialize
from stockyard.sources.files import Staging

_ASSOCIATION_RULE_TYPE = """struct<
    product_code string, other_code string, pair_documents bigint, product_documents bigint, other_documents bigint>"""

# Approximate number of items to pair, or pairs to count, per task.
_ROWS_PER_TASK = 500_000


def find_copurchased_products(lines: DataFrame, n_large_docs: int = 16) -> DataFrame:
    """Return every ordered pair of products that co-occur in at least two documents, with its confidence and lift.

    Only lines with a document, a product and a positive quantity are counted. Pairs are generated within documents,
    except for the `n_large_docs` largest, where most pairs would occur only once and be discarded. Instead, each
    product gets a bitmask with one bit per large document, and the bits that two products share are counted. The
    result is exact.

    Most other pairs are also rare, so map-side aggregation would use a lot of memory for little gain. They are
    repartitioned first, with the partition count derived from the number of pairs. Only a pair of popular products
    can exceed the per-task row target; such pairs are few, and are pre-aggregated before the shuffle to avoid skew.
    """
    if not 0 <= n_large_docs < 64:
        raise ValueError(
            "The large documents must fit the 63 bits of a positive number"
        )
    with Staging(lines.sparkSession) as staging:
        items = staging.keep(
            lines.filter("quantity > 0")
            .select("doc_id", "product_code")
            .dropna()
            .distinct()
        )
        doc_sizes = staging.keep(items.groupBy("doc_id").count())
        doc_bits = {
            row.doc_id: 1 << n
            for n, row in enumerate(
                doc_sizes.orderBy(F.desc("count"), "doc_id").take(n_large_docs)
            )
        }
        items = items.withColumn(
            "bit", F.coalesce(lookup_literal("doc_id", doc_bits, "long"), F.lit(0))
        )
        products = items.groupBy("product_code").agg(
            F.count("*").alias("documents"), F.bit_or("bit").alias("bits")
        )
        products = staging.keep(products.filter("documents > 1"))
        product_flags = products.select(
            "product_code",
            "bits",
            (F.col("documents") > _ROWS_PER_TASK).alias("popular"),
        )

        doc_pair_masks = nested_literal(
            [a | b for a, b in combinations(doc_bits.values(), 2)], "array<long>"
        )
        matching_masks = F.filter(
            doc_pair_masks, lambda mask: F.col("bits").bitwiseAND(mask) == mask
        )
        overlap_items = product_flags.withColumn("both", F.explode(matching_masks))
        basket_sizes = union_by_name(
            [
                doc_sizes.filter(~F.col("doc_id").isin(list(doc_bits))),
                overlap_items.groupBy("both").count(),
            ]
        )
        n_items, n_pairs = (
            n or 0
            for n in basket_sizes.selectExpr(
                "sum(count)", "sum(count * (count - 1) DIV 2)"
            ).first()
        )
        partition_by_doc = make_partitioner(
            "doc_id", n_rows=n_items, per_task=_ROWS_PER_TASK
        )
        partition_by_pair = make_partitioner(
            "a", "b", n_rows=n_pairs, per_task=_ROWS_PER_TASK
        )

        regular_items = items.filter("bit = 0").join(product_flags, "product_code")
        rare_pairs = partition_by_pair(
            _generate_all_pairs(partition_by_doc(regular_items), overlap_items).filter(
                "NOT popular"
            )
        )
        popular_pairs = _generate_all_pairs(
            partition_by_doc(regular_items.filter("popular")),
            overlap_items.filter("popular"),
        )
        frequent_pairs = union_by_name(
            map(
                _filter_frequent_pairs,
                (
                    [rare_pairs]
                    if product_flags.filter("popular").isEmpty()
                    else [rare_pairs, popular_pairs]
                ),
            )
        )
        for side in "ab":
            frequent_pairs = frequent_pairs.join(
                products.drop("bits").toDF(side, f"{side}_documents"), side
            )

        rule_structs = [
            F.struct(x, y, "shared", f"{x}_documents", f"{y}_documents").cast(
                _ASSOCIATION_RULE_TYPE
            )
            for x, y in ("ab", "ba")
        ]
        rules = frequent_pairs.select(F.inline(F.array(*rule_structs)))
        rules = rules.selectExpr(
            "*", "pair_documents / product_documents AS confidence"
        )
        return materialize(
            rules.withColumn(
                "lift",
                F.col("confidence") * doc_sizes.count() / F.col("other_documents"),
            )
        )


def _generate_all_pairs(
    regular_items: DataFrame, overlap_items: DataFrame
) -> DataFrame:
    return union_by_name(
        [
            _generate_basket_pairs(regular_items, "doc_id", weight=1),
            _generate_basket_pairs(overlap_items, "both", weight=0),
        ]
    )


def _generate_basket_pairs(items: DataFrame, basket_col: str, weight: int) -> DataFrame:
    """Generate each basket's product pairs, with their shared `large` document count and whether both are `popular`."""
    items = items.select(basket_col, "product_code", "bits", "popular")
    left, right = (
        items.toDF(basket_col, side, f"{side}_bits", f"{side}_popular") for side in "ab"
    )
    pair_exprs = (
        "bit_count(a_bits & b_bits) AS large",
        "a_popular AND b_popular AS popular",
    )
    return (
        left.join(right, basket_col)
        .filter("a < b")
        .selectExpr("a", "b", f"{weight} AS n", *pair_exprs)
    )


def _filter_frequent_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy("a", "b")
        .agg((F.sum("n") + F.max("large")).alias("shared"))
        .filter("shared > 1")
    )
