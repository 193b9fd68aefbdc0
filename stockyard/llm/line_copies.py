"""Keeps line dedup from cutting near copies to scraps, which a later search for near copies would not recognise."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.bitmaps import split_by_bitmap
from stockyard.llm.documents import DOC_KEY, bind, doc_rank, join_decisions
from stockyard.llm.sketches import SimilarityConfig
from stockyard.operators.joins import join_lookup
from stockyard.session import materialize
from stockyard.sources.files import Staging


def skip_near_duplicate_edits(
    docs: DataFrame, cuts: DataFrame, uncut: Column, cut: Column, rule: SimilarityConfig
) -> DataFrame:
    """`cuts` with null `starts` for the documents that `drop_near_duplicates` will drop under `rule`.

    `uncut` and `cut` give the text of a `doc` with and without its passages. A document is spared if its uncut text is
    similar to both texts of its `source`, by their full shingle sets. So it is similar to an earlier document of
    the result, whether or not that one is spared as well.
    """
    wanted = cuts.filter("source IS NOT NULL").select(
        F.explode(F.array("rank", "source")).alias("rank")
    )
    _, involved = split_by_bitmap(
        docs.select("doc_id", "text", doc_rank()), wanted, "rank"
    )

    def sized(text: Column) -> Column:
        return F.struct(
            text.alias("text"),
            F.size(_shingle_hashes(text, rule)).cast("long").alias("size"),
        )

    def is_similar(original: Column) -> Column:
        own = F.col("own")
        common = F.size(
            F.array_intersect(
                _shingle_hashes(own["text"], rule),
                _shingle_hashes(original["text"], rule),
            )
        )
        both_sizes = own["size"] + original["size"]
        could_be = rule.holds(F.least(own["size"], original["size"]), both_sizes)
        return F.when(could_be, rule.holds(common.cast("long"), both_sizes)).otherwise(
            False
        )

    versions = F.transform(F.array_distinct(F.array(uncut, cut)), sized).alias(
        "versions"
    )
    with Staging(docs.sparkSession) as staging:
        texts = staging.keep(
            join_decisions(involved, cuts, "left").select(*DOC_KEY, "source", versions)
        )
        sources = texts.groupBy(F.col("rank").alias("source")).agg(
            F.min("versions").alias("originals")
        )
        copies = texts.filter("source IS NOT NULL").selectExpr(
            *DOC_KEY, "source", "versions[0] AS own"
        )
        pairs = join_lookup(copies, sources, "source")
        spared = (
            pairs.filter(F.forall("originals", is_similar))
            .select(*DOC_KEY, F.lit(True).alias("spared"))
            .distinct()
        )
        judged = cuts.join(spared, DOC_KEY, "left")
        return materialize(
            judged.withColumn(
                "starts", F.when(F.isnull("spared"), F.col("starts"))
            ).drop("spared")
        )


def _shingle_hashes(text: Column, rule: SimilarityConfig) -> Column:
    """The shingles of `Similarity.shingles`, hashed by built-in functions."""

    def hashed(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - rule.shingle_words + 1, F.lit(1))
        )
        return F.array_distinct(
            F.transform(
                starts, lambda at: F.xxhash64(F.slice(words, at, rule.shingle_words))
            )
        )

    return bind(
        F.regexp_extract_all(
            F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(r"\S+"), 0
        ),
        hashed,
    )
