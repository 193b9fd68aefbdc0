from collections import Counter, defaultdict
from itertools import islice

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockyard.llm import queries
from stockyard.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import rows

COSTS = {10: 12.0, 20: 20.0, 40: 44.0}


def test_places_item_in_fullest_bin_that_fits():
    assert best_fit_decreasing([14, 12, 7, 6, 1], COSTS) == [
        (20, [0, 3]),
        (20, [1, 2, 4]),
    ]


def test_opens_costlier_bin_only_when_needed_and_fills_it_with_small_items():
    assert best_fit_decreasing([15, 25, 15], COSTS) == [(40, [1, 0]), (20, [2])]


def test_shrinks_bin_to_fit_unless_smaller_capacity_costs_more():
    assert best_fit_decreasing([19, 4, 3], COSTS) == [(20, [0]), (10, [1, 2])]
    assert best_fit_decreasing([4], {10: 30.0, 20: 20.0}) == [(20, [0])]


@given(st.lists(st.integers(1, 40)))
def test_assigns_each_item_to_one_bin_of_minimal_capacity(sizes):
    bins = best_fit_decreasing(sizes, COSTS)
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(sizes))
    )
    for capacity, items in bins:
        assert capacity == min(
            size for size in COSTS if size >= sum(sizes[item] for item in items)
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t\x1c\x85\xa0\u2003ab's1.é中"), min_size=2))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    expected = list(map(tokenizer.encoding.encode_ordinary, texts))
    assert list(map(tokenizer.encoder(), texts)) == expected
    assert tokenizer.count(pa.array(texts)[1:]).tolist() == list(map(len, expected[1:]))


def test_very_long_words_and_whitespace_round_trip(tokenizer):
    text = "x" * 300_000 + " " * 300_000 + "end"
    token_ids = tokenizer.encoder()(text)
    assert tokenizer.encoding.decode(token_ids) == text and tokenizer.count(
        pa.array([text])
    ) == [len(token_ids)]


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, tokenizer, spread_out):
    records = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|>"),
        *((i, random_text(i % 9, 40)) for i in range(10, 60)),
    ]
    records += [(None, "again and again")] * 500
    docs_df = make_documents_df(spark, records)
    costs = {128: 140.0, 256: 256.0, 1024: 1200.0}
    placements_df = pack_documents(docs_df, tokenizer, costs, pool_size=100)

    actual = Counter()
    for sequence in assemble_sequences(docs_df, placements_df, tokenizer).collect():
        assert len(sequence.input_ids) == sequence.capacity
        token_ids = iter(sequence.input_ids)
        actual.update(
            (doc_id, tuple(islice(token_ids, n)))
            for doc_id, n in zip(sequence.doc_ids, sequence.lengths)
        )
        assert set(token_ids) <= {tokenizer.end_of_text}
    expected = Counter()
    for doc_id, text in records:
        token_ids = [
            *tokenizer.encoding.encode_ordinary(text or ""),
            tokenizer.end_of_text,
        ]
        expected.update(
            (doc_id, tuple(token_ids[start : start + 1024]))
            for start in range(0, len(token_ids), 1024)
        )
    assert actual == expected
    assert rows(
        pack_documents(docs_df.repartition(5), tokenizer, costs, pool_size=100)
    ) == rows(placements_df)


def test_empty_input(spark, tokenizer):
    docs_df = make_documents_df(spark, [])
    assert (
        assemble_sequences(
            docs_df, pack_documents(docs_df, tokenizer), tokenizer
        ).collect()
        == []
    )


def test_packs_sample_documents_contiguously_with_little_padding(
    spark, data_dir, given_documents
):
    placements = queries.packed_sequences(spark, data_dir).collect()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(placements, key=lambda chunk: chunk.position):
        assert chunk.position == sequence_lengths[chunk.sequence_id, chunk.capacity]
        sequence_lengths[chunk.sequence_id, chunk.capacity] += chunk.n_tokens
    assert all(
        length <= capacity in SEQUENCE_COSTS
        for (_, capacity), length in sequence_lengths.items()
    )
    assert sum(sequence_lengths.values()) > 0.99 * sum(
        capacity for _, capacity in sequence_lengths
    )
    assert {chunk.doc_id for chunk in placements} == {
        doc_id for doc_id, _ in given_documents
    }
