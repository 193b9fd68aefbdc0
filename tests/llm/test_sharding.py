import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stockyard.llm import queries
from stockyard.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tests.support import rows


def optimal_max_partition_size(sizes: list[int], n_partitions: int) -> int:
    """Return the minimum size of the largest partition over all contiguous splits, using dynamic programming."""
    prefix_sums = best = [0, *accumulate(sizes)]
    for _ in range(n_partitions - 1):
        best = [
            min(
                max(best[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return best[-1]


def get_shard_sizes(manifest: list) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("seed, n_shards", [(1, 7), (2, 2), (3, 1)])
def test_minimizes_largest_shard_over_contiguous_splits(
    spark, spread_out, seed, n_shards
):
    rng = random.Random(seed)
    texts = ["x" * int(rng.paretovariate(1.5) * 20) for _ in range(300)]
    manifest = assign_shards(
        make_documents_df(spark, enumerate(texts)),
        n_shards,
        F.expr("doc_id DIV 3"),
        nearby=2,
    ).collect()
    group_sizes = [
        sum(len(text) + 8 for text in texts[start : start + 3])
        for start in range(0, 300, 3)
    ]
    assert max(get_shard_sizes(manifest).values()) == optimal_max_partition_size(
        group_sizes, n_shards
    )
    assert [
        row.doc_id for row in sorted(manifest, key=lambda row: (row.shard, row.slot))
    ] == list(range(300))
    assert len({(row.doc_id // 3, row.shard) for row in manifest}) == 100


def test_isolates_skewed_group_and_balances_remaining_shards(spark, spread_out):
    docs_df = make_documents_df(spark, [(i, "xx") for i in range(300)])
    manifest = assign_shards(
        docs_df, 5, F.when(F.col("doc_id") >= 100, F.col("doc_id"))
    ).collect()
    assert get_shard_sizes(manifest) == {0: 1000, 1: 500, 2: 500, 3: 500, 4: 500}


@pytest.mark.parametrize("n_docs, used", [(0, 0), (3, 3), (7, 6)])
def test_shards_are_empty_only_with_fewer_groups_than_shards(spark, n_docs, used):
    manifest = assign_shards(
        make_documents_df(spark, [(i, str(i)) for i in range(n_docs)]), 6
    ).collect()
    assert len(manifest) == n_docs and sorted(get_shard_sizes(manifest)) == list(
        range(used)
    )


def test_written_shards_contain_all_edge_case_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    manifest_df = assign_shards(docs_df, 3)
    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert rows(written_df, "doc_id", "shard", "slot") == rows(
        manifest_df, "doc_id", "shard", "slot"
    )
    assert set(rows(written_df, "size", "rank")) == {("size", "rank")}


def test_sample_documents_fill_all_shards_and_duplicates_are_colocated(
    spark, data_dir, given_documents
):
    manifest = queries.balanced_shards(spark, data_dir).collect()
    texts = {doc_id: (text or "").encode() for doc_id, text in given_documents}
    assert {(row.doc_id, row.size, row.text_crc32) for row in manifest} == {
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )
    sizes = get_shard_sizes(manifest)
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) < 1.1 * sizes.total() / 24
    )
