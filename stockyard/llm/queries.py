"""Queries that run each operator with its production settings on a directory of tables.

The directory contains `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id, text), `pages`
(page_id, url) and `conversations` (conv_id, turn, role, text), each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.chat import format_conversations, summarize_windows
from stockyard.llm.decontamination import find_contamination
from stockyard.llm.exact_dedup import find_exact_duplicates
from stockyard.llm.line_dedup import deduplicate_lines
from stockyard.llm.near_dedup import find_near_duplicates
from stockyard.llm.packing import pack_documents
from stockyard.llm.pii import pseudonymize_pii
from stockyard.llm.sharding import assign_shards
from stockyard.llm.tokens import Tokenizer
from stockyard.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from stockyard.llm.url_filter import UrlRule, evaluate_url_rules, create_rules_df

N_SHARDS = 24

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Spark config entry for the surrogate HMAC key. The default key is public and only suitable for testing.
SURROGATE_KEY_SETTING = "spark.stockyard.surrogates.secret"
_PUBLIC_KEY = "not a secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document chunk in training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), Tokenizer(spark))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, keeping identical texts together.

    `law` names the balancing metric. `grown_shard` is null because adding a shard would move every shard boundary.
    """
    manifest = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated content from each text: runs of 3 lines or 200 characters, boilerplate and 50-word passages."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively, linking those that share at least 75% of their five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII replaced by surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_KEY).encode()
    return pseudonymize_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def formatted_chat_summary(conversations: DataFrame) -> DataFrame:
    """Format conversations as windows of 2,048 tokens, then summarize each conversation from its windows."""
    return summarize_windows(
        format_conversations(conversations, Tokenizer(conversations.sparkSession))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return evaluate_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are `held_out` for evaluation."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), "text"
    )
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", "held_out", "score", "predicted"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
