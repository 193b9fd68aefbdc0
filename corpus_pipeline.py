"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a Spark session, the output of the previous stage, and the input table directory. All stages except
the last preserve their input columns. Edge cases are handled as documented by each stage's operator: null and empty
texts pass every filter, and near-duplicate removal keeps only one of the rows with the same id and text, provided
the text contains at least one word.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.decontamination import drop_contaminated
from stockyard.llm.line_dedup import deduplicate_lines
from stockyard.llm.near_dedup import drop_near_duplicates
from stockyard.llm.packing import pack_documents
from stockyard.llm.queries import read_table, toxicity_model
from stockyard.llm.sketches import SimilarityConfig
from stockyard.llm.tokens import Tokenizer
from stockyard.llm.toxicity import drop_toxic
from stockyard.session import materialize
from stockyard.sources.files import Staging

# Shared by both dedup stages: documents that line dedup skips as near-duplicates must be dropped by near dedup.
NEAR_DEDUP_CONFIG = SimilarityConfig()


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_repeated_runs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated runs, boilerplate and duplicate passages, and update `n_chars`.

    A document is dropped only if the removal leaves it blank. It keeps its duplicate passages only if an exact
    comparison shows that the next stage will drop the whole document.
    """
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = deduplicate_lines(
        docs.select("doc_id", "text", row_without_text), spare=NEAR_DEDUP_CONFIG
    )
    is_unchanged = F.col("n_removed_lines") + F.col("n_removed_words") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item of the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences; see `pack_documents` for the output columns."""
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_runs),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    with Staging(spark) as staging:
        for _, stage in STAGES:
            docs = staging.keep(stage(spark, docs, sf_dir))
        return materialize(docs)
