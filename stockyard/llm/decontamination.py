"""Detects benchmark questions and answers in documents with a single Aho-Corasick scan of each text."""

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.documents import (
    DOC_KEY,
    doc_rank,
    text_bytes,
    text_hash,
    join_decisions,
)
from stockyard.llm.tasks import map_values
from stockyard.operators.joins import union_by_name
from stockyard.session import materialize

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps everything else to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SPANS_TYPE = "array<struct<first_word bigint, end_word bigint, start bigint, end bigint, item_ids array<string>>>"
_CONTAMINATION_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": _SPANS_TYPE,
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_pattern_bytes: int = 4_000_000,
) -> DataFrame:
    """Return the documents with `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` columns added.

    Words are sequences of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each of a benchmark
    item's `fields`, such as its question and answer, is split into n-grams of `window` words. A shorter field yields
    one n-gram, and a field that is null or has no words yields none. A document word is a hit if it is part of a
    matching n-gram. `spans` holds the contiguous ranges of hits as word offsets and character offsets into the original
    text, with exclusive ends. `item_ids` is sorted lexicographically. Items that share an id count as one item, and
    items with a null id produce hits but are not listed. Each row is evaluated independently, including duplicates.

    The automaton is broadcast and uses about 50 bytes of memory on each worker per byte of n-grams. N-grams beyond
    `max_pattern_bytes` go into additional automata, each of which costs an extra scan but does not change the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    sc = docs.sparkSession.sparkContext
    *other_automata, last_automaton = map(
        sc.broadcast,
        _build_automata(
            _iter_benchmark_ngrams(benchmark, fields, window), max_pattern_bytes
        ),
    )

    docs = docs.drop(*_CONTAMINATION_FIELDS, "contaminated")
    null_spans = F.lit(None).cast(_SPANS_TYPE)
    scan_input = docs.select(F.struct("*").alias("doc"), null_spans.alias("earlier"))
    if other_automata:
        partial_results = []
        for automaton in other_automata:
            scanned = docs.select(
                doc_rank(),
                text_hash(),
                _scan(automaton, text_bytes(), null_spans)["spans"].alias("spans"),
            )
            partial_results.append(materialize(scanned.filter("size(spans) > 0")))
            automaton.destroy()
        prior_spans = (
            union_by_name(partial_results)
            .groupBy(*DOC_KEY)
            .agg(F.flatten(F.collect_set("spans")).alias("earlier"))
        )
        scan_input = join_decisions(docs, prior_spans, "left")
    scan_result = _scan(
        last_automaton,
        F.coalesce("doc.text", F.lit("")).cast("binary"),
        F.col("earlier"),
    )
    return scan_input.select("doc", scan_result.alias("found")).selectExpr(
        "doc.*", "found.*", "found.n_hit > 0 AS contaminated"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the input schema."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, **kwargs)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _to_search_string(words: list[bytes]) -> str:
    """Decode words to one character per byte, surrounding each word with spaces so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _iter_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> Iterator[tuple[str | None, list[bytes]]]:
    texts = F.explode(F.array(*(F.col(field).cast("binary") for field in fields)))
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), texts
    ).toLocalIterator():
        if words := _split_words(bytes(text or b"")):
            for start in range(max(1, len(words) - window + 1)):
                yield item_id, words[start : start + window]


def _build_automata(
    ngrams: Iterator[tuple[str | None, list[bytes]]], max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield one or more automata, each mapping an n-gram to its word count and the ids of the items containing it."""
    automaton, used_bytes = ahocorasick.Automaton(), 0
    for item_id, words in ngrams:
        pattern = _to_search_string(words)
        if pattern not in automaton:
            if used_bytes and used_bytes + len(pattern) > max_bytes:
                automaton.make_automaton()
                yield automaton
                automaton, used_bytes = ahocorasick.Automaton(), 0
            automaton.add_word(pattern, (len(words), set()))
            used_bytes += len(pattern)
        if item_id is not None:
            automaton.get(pattern)[1].add(item_id)
    automaton.make_automaton()
    yield automaton


def _scan(automaton: Broadcast, text: Column, prior_spans: Column) -> Column:
    def make_scanner():
        return lambda row: _scan_document(
            automaton.value, row["text"], row["earlier"] or []
        )

    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in _CONTAMINATION_FIELDS.items()
    )
    return map_values(
        F.struct(text.alias("text"), prior_spans.alias("earlier")),
        make_scanner,
        result_type,
    )


def _scan_document(
    automaton: ahocorasick.Automaton, text: bytes, prior_spans: list[dict]
) -> tuple:
    words = _split_words(text)
    search_text = _to_search_string(words)
    hits = [
        (span["first_word"], span["end_word"], span["item_ids"]) for span in prior_spans
    ]
    prev_match_end = end_word = 0
    for match_end, (length, item_ids) in (
        automaton.iter(search_text) if len(automaton) else ()
    ):
        prev_match_end, end_word = match_end, end_word + search_text.count(
            " ", prev_match_end, match_end
        )
        hits.append((end_word - length, end_word, item_ids))
    if not hits:
        return len(words), 0, [], []

    merged_spans: list[list] = []
    for start, end, item_ids in sorted(hits, key=lambda hit: hit[0]):
        if not merged_spans or start > merged_spans[-1][1]:
            merged_spans.append([start, end, set()])
        merged_spans[-1][1] = max(merged_spans[-1][1], end)
        merged_spans[-1][2].update(item_ids)
    char_starts, char_ends = _word_offsets(text)
    spans = [
        (start, end, char_starts[start], char_ends[end - 1], sorted(item_ids))
        for start, end, item_ids in merged_spans
    ]
    all_ids = set().union(*(item_ids for _, _, item_ids in merged_spans))
    return (
        len(words),
        sum(end - start for start, end, _ in merged_spans),
        sorted(all_ids),
        spans,
    )


def _word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of each word in the original text."""
    normalized = np.frombuffer(text.translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    boundaries = np.flatnonzero(np.diff(normalized != 32, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(normalized & 0xC0 == 0x80)
    boundaries -= np.searchsorted(continuation_bytes, boundaries)
    return boundaries[::2], boundaries[1::2]
