import random
import re
from itertools import combinations

import pytest

from stockyard.llm import queries
from stockyard.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from stockyard.llm.sketches import SimilarityConfig, find_spanning_edges
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
)
from tests.support import rows

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_dedup(records: list[tuple]) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity, comparing raw shingles rather than hashes."""
    shingle_sets = {}
    for doc_id, text in records:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
            if words
        }
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and 100 * overlap >= 75 * (len(shingles_a) + len(shingles_b) - overlap)
            and component[a] != component[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in component.items()
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def test_threshold_boundary_transitive_matches_and_short_texts(spark, spread_out):
    words = random_text("base", 2000, 10**9).split()
    texts = [
        " ".join(words[:304]),
        " ".join(words[:404]),
        " ".join(words[500:803]),
        " ".join(words[500:904]),
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(1000, 1400, 10)]
    texts += [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a a",
        "a a a a",
    ]
    ids = random.Random(1).sample(range(1000), len(texts))
    actual = rows(
        find_near_duplicates(make_documents_df(spark, zip(ids, texts))), *RESULT_COLUMNS
    )
    assert actual == brute_force_near_dedup(list(zip(ids, texts)))
    assert sum(kept for *_, kept in actual) == 10


def test_large_cluster_keeps_edges_across_blocks(spark, spread_out):
    base = random_text("family", 120, 10**9)
    variants = [apply_random_edits(base, i % 7, i) for i in range(140)]
    # Each of these matches exactly one variant, which is in a different block.
    near_duplicates = [apply_random_edits(text, 1, text) for text in variants[6::7]]
    boilerplate = [
        f"{random_text(i, 10 + i % 30, 10**9)} {random_text('footer', 60, 10**9)}"
        for i in range(60)
    ]
    records = list(enumerate([*variants, *near_duplicates, *boilerplate]))
    assert rows(
        find_near_duplicates(make_documents_df(spark, records), block_weight=1),
        *RESULT_COLUMNS,
    ) == brute_force_near_dedup(records)


def test_keeps_one_row_per_group_for_edge_cases(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, f"{LONG_TEXT} and more")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == sort_rows(set(EDGE_CASE_ROWS))


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_emits_only_spanning_edges():
    config = SimilarityConfig()
    base = random_text("copies", 300, 10**9)
    shingle_sets = [
        config.shingles(apply_random_edits(base, 1, i).encode()) for i in range(200)
    ]
    assert len(list(find_spanning_edges(shingle_sets, range(200), config))) == 199
    assert (
        len(
            list(find_spanning_edges(shingle_sets, [i % 2 for i in range(200)], config))
        )
        == 1
    )


def test_overlap_filter_is_exact_for_sets_within_sketch_size():
    min_overlaps = SimilarityConfig().least_overlaps
    assert [min_overlaps[size] for size in (1, 4, 40)] == [
        1,
        3,
        30,
    ] and 25 < min_overlaps[-1] < 32
    with pytest.raises(ValueError):
        SimilarityConfig(percent=10, sketch_size=8)


def test_matches_brute_force_on_sample_documents(spark, data_dir, given_documents):
    assert rows(queries.near_duplicates(spark, data_dir)) == brute_force_near_dedup(
        given_documents
    )
