import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from stockyard.llm import queries
from stockyard.llm.line_dedup import deduplicate_lines, remove_repeated_runs
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    assert_passes_columns_through,
    make_documents_df,
    sort_rows,
    random_text,
)
from tests.support import rows

RESULT_COLUMNS = ("doc_id", "text", "n_removed_lines", "n_removed_words")


def brute_force_duplicate_lines(
    records: list[tuple],
    min_lines: int = 3,
    min_chars: int = 200,
    min_texts: int | None = None,
) -> list[set[int]]:
    """Return each record's duplicate line numbers: those in previously seen runs that are long enough or boilerplate."""
    seen, result = set(), []
    texts = {text for _, text in records if text}
    doc_freq = Counter(
        line
        for text in texts
        for line in {line.strip(" \t\r") for line in text.split("\n")}
    )
    for _, text in records:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            run_hash, n_chars = (), 0
            for n_lines, (line_no, line) in enumerate(non_blank[start:], 1):
                run_hash = hash((run_hash, line))
                n_chars = n_chars + len(line)
                is_boilerplate = (
                    min_texts and n_lines == 1 and doc_freq[line] >= min_texts
                )
                if run_hash in seen and (
                    n_lines >= min_lines or n_chars >= min_chars or is_boilerplate
                ):
                    removed.update(range(non_blank[start][0], line_no + 1))
                seen.add(run_hash)
        for (prev_line_no, _), (next_line_no, _) in pairwise(non_blank):
            if {prev_line_no, next_line_no} <= removed:
                removed.update(range(prev_line_no, next_line_no))
        result.append(removed)
    return result


def brute_force_line_dedup(
    records: list[tuple], min_lines: int = 3, min_chars: int = 200
) -> list[tuple]:
    result = []
    for (doc_id, text), removed in zip(
        records, brute_force_duplicate_lines(records, min_lines, min_chars)
    ):
        deduped_text = "\n".join(
            line
            for line_no, line in enumerate((text or "").split("\n"))
            if line_no not in removed
        )
        result.append((doc_id, text and deduped_text, len(removed)))
    return result


def brute_force_combined_dedup(
    records: list[tuple], min_words: int = 50
) -> list[tuple]:
    """Remove duplicate lines and every word n-gram that occurs in the original text of an earlier record."""
    seen, result = set(), []
    for (doc_id, text), removed_lines in zip(
        records, brute_force_duplicate_lines(records, min_texts=20)
    ):
        matches, removed_chars = list(re.finditer(r"\S+", text or "", re.ASCII)), set()
        words = [match.group() for match in matches]
        ngram_hashes = [
            hash(tuple(words[start : start + min_words]))
            for start in range(len(words) - min_words + 1)
        ]
        for start, ngram_hash in enumerate(ngram_hashes):
            if ngram_hash in seen:
                removed_chars.update(
                    range(matches[start].start(), matches[start + min_words - 1].end())
                )
        seen.update(ngram_hashes)
        deduped_text = ""
        n_removed_words = 0
        prev_line = None
        word_starts = {match.start() for match in matches}
        for line_no, line in enumerate(re.finditer(r"^.*", text or "", re.MULTILINE)):
            if line_no not in removed_lines:
                deduped_text += (
                    "\n"
                    if prev_line
                    and not {prev_line.end(), line.start() - 1} <= removed_chars
                    else ""
                )
                deduped_text += "".join(
                    text[pos] for pos in range(*line.span()) if pos not in removed_chars
                )
                n_removed_words += len(
                    removed_chars.intersection(range(*line.span())) & word_starts
                )
                prev_line = line
        result.append(
            (doc_id, text and deduped_text, len(removed_lines), n_removed_words)
        )
    return result


def test_removes_repeated_runs_and_keeps_short_repeats(spark):
    paragraph = "A long paragraph. " * 12
    records = [
        (1, f"a\nb\nc\nd\n{paragraph}"),
        (2, "x\n a\r\n\nb\nc\n\ny"),
        (3, "a\nb\nz"),
        (4, f"intro\n{paragraph}\noutro"),
        (5, "p\nq\nr\ns\np\nq\nr"),
        (6, "b\nc\nd"),
    ]
    result_df = remove_repeated_runs(make_documents_df(spark, records))
    assert_no_python_udfs(result_df)
    assert rows(result_df, "doc_id", "text", "n_removed_lines") == [
        (1, records[0][1], 0),
        (2, "x\n\ny", 4),
        (3, "a\nb\nz", 0),
        (4, "intro\noutro", 1),
        (5, "p\nq\nr\ns", 3),
        (6, "", 3),
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(1, 200), (3, 9), (4, 200)])
def test_matches_brute_force_when_all_lines_are_frequent(
    spark, spread_out, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["a", "bb", "ccc", "dddd", "eeeeeeeee", "f", " a", ""]
    records = [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(16)))) for i in range(80)
    ]
    result_df = remove_repeated_runs(
        make_documents_df(spark, records), min_lines, min_chars
    )
    assert rows(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(records, min_lines, min_chars)


def test_preserves_edge_case_rows_and_removes_long_duplicate_run(spark):
    result_df = remove_repeated_runs(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (None, f"own\n{LONG_TEXT}")])
    )
    assert_passes_columns_through(result_df)
    assert rows(result_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS, (None, "own")]
    )
    assert remove_repeated_runs(make_documents_df(spark, [])).collect() == []


def test_removes_entire_passage_when_inner_lines_are_a_repeated_run(spark):
    passage = "\n".join(random_text(("line", i), 15) for i in range(5))
    records = [(1, f"first {passage} here"), (2, f"before {passage} after")]
    result_df = deduplicate_lines(make_documents_df(spark, records))
    assert_no_python_udfs(result_df)
    assert_passes_columns_through(result_df)
    assert rows(result_df, *RESULT_COLUMNS) == [
        (*records[0], 0, 0),
        (2, "before  after", 3, 30),
    ]


def test_removes_boilerplate_line_found_in_twenty_distinct_texts(spark):
    at_threshold = [(i, f"own {i}\nShare") for i in range(20)]
    # This line appears in 38 rows but only 19 distinct texts.
    below_threshold = [(100 + i, f"other {i % 19}\nThanks") for i in range(38)]
    assert rows(
        deduplicate_lines(make_documents_df(spark, at_threshold + below_threshold)),
        "doc_id",
        "text",
    ) == [
        at_threshold[0],
        *((i, f"own {i}") for i in range(1, 20)),
        *below_threshold,
    ]


def test_combined_dedup_matches_brute_force_when_runs_and_passages_overlap(
    spark, spread_out
):
    rng = random.Random(0)
    lines = [*(random_text(i, 3, 3) for i in range(16)), " w0\tw1  w2 \r", "é", "", " "]
    records = [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for i in range(30)
    ]
    records += [(30 + i, f"w1 {records[i][1]}\n{records[-i][1]} w2") for i in range(5)]
    assert rows(
        deduplicate_lines(make_documents_df(spark, records), min_words=8),
        *RESULT_COLUMNS,
    ) == brute_force_combined_dedup(records, 8)


def test_matches_brute_force_on_sample_documents(spark, data_dir, given_documents):
    assert rows(
        queries.deduplicated_lines(spark, data_dir)
    ) == brute_force_combined_dedup(given_documents)
