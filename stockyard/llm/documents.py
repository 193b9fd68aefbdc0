"""Document keys and helpers for joining decisions computed on narrow rows back to the full documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.bitmaps import split_by_bitmap
from stockyard.session import materialize

# Composite key that orders documents by id and distinguishes different texts with the same id or a null id.
DOC_KEY = ["rank", "text_hash"]

_NULL_ID_RANK = 2**63 - 1


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def doc_rank() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK)).alias("rank")


def text_hash() -> Column:
    return F.xxhash64(text_bytes()).alias("text_hash")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each document, as a `doc` struct, to its decisions on `DOC_KEY`. A hash join avoids sorting the texts."""
    keyed_docs = docs.select(F.struct("*").alias("doc"), doc_rank(), text_hash())
    return keyed_docs.join(decisions.hint("shuffle_hash"), DOC_KEY, how)


def split_by_decisions(
    docs: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the documents known to have no decision, unshuffled, and the rest left-joined with `join_decisions`."""
    decisions = materialize(decisions)
    unmatched, candidates = split_by_bitmap(
        docs.select(F.struct("*").alias("doc"), doc_rank()), decisions, "rank"
    )
    return unmatched.select("doc.*"), join_decisions(
        candidates.select("doc.*"), decisions, "left"
    )


def apply_edit(df: DataFrame, edit: Column, *count_cols: str) -> DataFrame:
    """Flatten `doc`, taking `text` and the `count_cols` fields from `edit`. A null edit leaves the text unchanged."""
    # Use a generator so the edit is evaluated once; a plain column would be inlined into a downstream filter.
    edited = df.select("doc", F.explode(F.array(edit)).alias("edit"))
    updated = edited.withColumn(
        "doc", F.col("doc").withField("text", F.coalesce("edit.text", "doc.text"))
    )
    return updated.select(
        "doc.*",
        *(F.coalesce(F.col("edit")[name], F.lit(0)).alias(name) for name in count_cols)
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `docs` for each document marked as kept in `decisions` (`doc_id`, `text_hash`, `kept`)."""
    kept_keys = decisions.filter("kept").select(doc_rank(), "text_hash")
    return (
        join_decisions(docs, kept_keys, "left_semi")
        .dropDuplicates(DOC_KEY)
        .select("doc.*")
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and set the given fields as top-level columns."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def bind(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often lambdas inside `func` reference it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
