"""Sort-based exact deduplication. Full texts are compared, so hash collisions cannot cause false matches."""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.documents import DOC_KEY, filter_kept_documents, doc_rank, text_hash
from stockyard.operators.joins import join_lookup
from stockyard.session import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITE_SPACE_PATTERN = r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]"
_SPLITTER_BYTES = 32
_RUN_SCHEMA = "members array<struct<rank bigint, text_hash bigint, doc_id bigint>>, text_sha256 string, open_text binary"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` for every input row.

    Texts are duplicates if their bytes match after collapsing each run of ASCII whitespace to one space; `text_sha256`
    is the digest of the normalized bytes. Each group keeps the row with the lowest id, `keep_id`. If several rows
    share that id, exactly one of them is kept.

    Spark samples range boundaries and sorts each partition externally. The partition key is a text prefix, a hash of
    the full text and the id. It stays small regardless of text length, and avoids skew from both common prefixes and
    large duplicate groups. Within a partition, full texts are sorted and compared.
    """
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), _WHITE_SPACE_PATTERN, " "
    ).cast("binary")
    keyed_docs = docs.select(
        doc_rank(),
        text_hash(),
        F.col("doc_id").cast("long"),
        normalized.alias("content"),
    ).withColumns(
        {
            "opening": F.substring("content", 1, _SPLITTER_BYTES),
            "hash": F.xxhash64("content"),
        }
    )
    sorted_docs = keyed_docs.repartitionByRange(
        "opening", "hash", "rank"
    ).sortWithinPartitions("opening", "hash", "content", *DOC_KEY)
    runs = materialize(
        sorted_docs.mapInArrow(_group_adjacent_duplicates, _RUN_SCHEMA).withColumn(
            "run", F.monotonically_increasing_id()
        )
    )

    leader = F.struct(F.col("members")[0].alias("member"), "run")
    run_size = F.size("members").cast("long")
    complete_runs = runs.filter("open_text IS NULL").withColumns(
        {"leader": leader, "group_size": run_size}
    )
    partial_runs = runs.filter("open_text IS NOT NULL")
    merged_runs = partial_runs.groupBy("open_text").agg(
        F.min(leader).alias("leader"), F.sum(run_size).alias("group_size")
    )
    groups = complete_runs.unionByName(
        join_lookup(partial_runs, merged_runs, "open_text")
    )
    return groups.select(
        "*", F.posexplode("members").alias("place", "member")
    ).selectExpr(
        "member.doc_id",
        "leader.member.doc_id AS keep_id",
        "group_size",
        "place = 0 AND run = leader.run AS kept",
        "text_sha256",
        "member.text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, preserving the input schema."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _group_adjacent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of adjacent duplicates. Runs that may span batches retain their text for a later merge."""
    for batch in filter(len, batches):
        content, hashes = batch["content"], batch["hash"].to_numpy()
        differs_from_prev = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.r_[True, differs_from_prev])
        may_span_batches = np.isin(hashes[run_starts], hashes[[0, -1]])
        members = batch.select([*DOC_KEY, "doc_id"]).to_struct_array()
        yield pa.record_batch(
            {
                "members": pa.ListArray.from_arrays(
                    np.r_[run_starts, len(batch)], members
                ),
                "text_sha256": [
                    sha256(content[start].as_buffer()).hexdigest()
                    for start in run_starts
                ],
                "open_text": content.take(pa.array(run_starts, mask=~may_span_batches)),
            }
        )
