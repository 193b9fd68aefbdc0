import random
import re

import pytest
from pyspark.sql import functions as F

from stockyard.llm import line_passages
from stockyard.llm.line_passages import remove_repeated_passages
from stockyard.llm.sketches import SimilarityConfig
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_passes_columns_through,
    make_documents_df,
    sort_rows,
    random_text,
)
from tests.support import rows

RESULT_COLUMNS = ("doc_id", "text", "n_removed_words")


def brute_force_passage_dedup(records: list[tuple], min_words: int = 50) -> list[tuple]:
    """Remove the character span of every word n-gram that occurs in an earlier record."""
    seen, result = set(), []
    for doc_id, text in records:
        matches = list(re.finditer(r"\S+", text or "", re.ASCII))
        words, removed_words, removed_chars = (
            [match.group() for match in matches],
            set(),
            set(),
        )
        ngram_hashes = [
            hash(tuple(words[start : start + min_words]))
            for start in range(len(words) - min_words + 1)
        ]
        for start, ngram_hash in enumerate(ngram_hashes):
            if ngram_hash in seen:
                removed_words.update(range(start, start + min_words))
                removed_chars.update(
                    range(matches[start].start(), matches[start + min_words - 1].end())
                )
        seen.update(ngram_hashes)
        deduped_text = text and "".join(
            char for pos, char in enumerate(text) if pos not in removed_chars
        )
        result.append((doc_id, deduped_text, len(removed_words)))
    return result


def test_removes_fifty_word_repeats_at_any_position_and_keeps_shorter_ones(spark):
    passage = random_text("passage", 50)
    records = [
        (1, f"first {passage} here"),
        (2, f"\n 😀 before {passage} after\n"),
        (3, passage.replace(" ", "\r\n", 7)),
        (4, f"almost {passage.partition(' ')[2]} all"),
        (5, f"{passage} {passage} twice {passage}"),
    ]
    assert rows(
        remove_repeated_passages(make_documents_df(spark, records)), *RESULT_COLUMNS
    ) == [
        (*records[0], 0),
        (2, "\n 😀 before  after\n", 50),
        (3, "", 50),
        (*records[3], 0),
        (5, "  twice ", 150),
    ]


def test_detects_passage_at_every_offset_after_long_prefix(spark):
    prefixes = {n_words: random_text(n_words, n_words) for n_words in range(970, 1030)}
    passage = random_text("passage", 50)
    records = [
        (0, passage),
        *(
            (doc_id, f"{prefix} {passage} end{doc_id}")
            for doc_id, prefix in prefixes.items()
        ),
    ]
    assert rows(
        remove_repeated_passages(make_documents_df(spark, records)), *RESULT_COLUMNS
    ) == brute_force_passage_dedup(records)


@pytest.mark.parametrize("min_words", [1, 6, 40])
def test_matches_brute_force_when_all_words_are_frequent(
    spark, spread_out, monkeypatch, min_words
):
    # Shrink the bitmap to force the key collisions that occur in a large corpus.
    monkeypatch.setattr("stockyard.llm.bitmaps._BITMAP_ROWS", 1)
    rng = random.Random(min_words)
    phrases = ["a ", "b\n", "é é  ", "\t", "a " * 17, f"{random_text(1, 19, 4)} "]
    records = [
        (i, "".join(rng.choices(phrases, k=rng.randrange(20)))) for i in range(80)
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, records), min_words)
    assert rows(result_df, *RESULT_COLUMNS) == brute_force_passage_dedup(
        records, min_words
    )


def test_can_skip_near_duplicates_while_removing_quoted_passages(spark):
    words = random_text("article", 400).split()
    near_duplicate = " ".join(
        "edit" if i % 90 == 0 else word for i, word in enumerate(words)
    )
    records = [
        (1, " ".join(words)),
        (2, near_duplicate),
        (3, f"quote {' '.join(words[100:170])}"),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, records), spare=SimilarityConfig()
    )
    assert rows(result_df, "doc_id", "text") == [*records[:2], (3, "quote ")]


def test_preserves_edge_case_rows_and_removes_long_duplicate_passage(spark):
    identical_rows = [(9100, random_text("same id", 60))] * 2
    long_duplicate = (None, f"own {' '.join(LONG_TEXT.split())}")
    result_df = remove_repeated_passages(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *identical_rows, long_duplicate, long_duplicate]
        )
    )
    assert_passes_columns_through(result_df)
    assert rows(result_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS, *identical_rows, (None, "own "), (None, "own ")]
    )
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_single_spaced_texts_skip_per_word_regex_matching(spark, monkeypatch):
    original_split = F.split
    error_expr = F.raise_error("matched word by word").cast("array<string>")
    monkeypatch.setattr(
        F,
        "split",
        lambda text, pattern: (
            original_split(text, pattern) if len(pattern) == 1 else error_expr
        ),
    )
    monkeypatch.setattr(F, "regexp_extract_all", lambda *_: error_expr)
    passage_a = random_text("one", 50)
    passage_b = random_text("other", 50)
    texts = [
        f"{passage_a} and {passage_b}",
        f"é 😀\t{passage_a}\v{passage_b}\n",
        passage_a.replace(" ", "\n", 9),
        f"{passage_b}\fü\r{passage_a} end",
    ]
    records = list(enumerate(texts))
    assert rows(
        remove_repeated_passages(make_documents_df(spark, records)), *RESULT_COLUMNS
    ) == brute_force_passage_dedup(records)


@pytest.mark.parametrize("n_passages", [1, 8, 9])
def test_split_is_consistent_across_passage_counts(spark, n_passages):
    text = F.lit("é" + " a\nb ü" * n_passages)
    starts = F.lit(list(range(1, 3 * n_passages, 3)))
    (parts,) = (
        spark.range(1).select(line_passages.split_at_passages(text, starts, 2)).first()
    )
    assert parts == ["é ", *["a\nb", " ü "] * (n_passages - 1), "a\nb", " ü"]
