import random

from stockyard.llm import queries, queries_sql
from stockyard.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_passes_columns_through,
    make_documents_df,
    sort_rows,
)
from tests.support import make_df, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic benchmark items.
    items = [
        (10, "What is the größte Fluß in town?", "The Grün river"),
        (9, "the größte Fluß in", None),
    ]
    benchmark_df = make_df(
        spark, "item_id bigint, question string, answer string", items
    )
    text = "😀 Né? WHAT is -- the größte\nFluß, in Bonn. Not the grün rivers, but THE  Grün river!"
    (row,) = find_contamination(
        make_documents_df(spark, [(1, text)]),
        benchmark_df,
        ["question", "answer"],
        window=4,
    ).collect()
    assert [(text[span.start : span.end], span.item_ids) for span in row.spans] == [
        ("WHAT is -- the größte\nFluß, in", ["10", "9"]),
        ("THE  Grün river", ["10"]),
    ]
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        17,
        9,
        ["10", "9"],
        True,
    )


def test_single_and_multiple_automata_match_brute_force(spark, spread_out):
    rng = random.Random(4)
    items = [(i, rng.choices("abc", k=rng.randrange(3, 9))) for i in range(6)]
    texts = [rng.choices("abc", k=rng.randrange(40)) for _ in range(60)]
    expected = []
    for doc_id, words in enumerate(texts):
        matched_positions, matched_ids = set(), set()
        for item_id, item in items:
            for ngram in (
                item[start : start + 5] for start in range(max(1, len(item) - 4))
            ):
                for pos in (
                    pos
                    for pos in range(len(words))
                    if words[pos : pos + len(ngram)] == ngram
                ):
                    matched_positions.update(range(pos, pos + len(ngram)))
                    matched_ids.add(str(item_id))
        expected.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        )

    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_df(
        spark, ITEMS_SCHEMA, [(item_id, " ".join(item)) for item_id, item in items]
    )
    single_df, multi_df = (
        find_contamination(docs_df, benchmark_df, window=5, max_pattern_bytes=limit)
        for limit in (10_000, 50)
    )
    assert rows(single_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    assert rows(multi_df) == rows(single_df)


def test_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-11:])
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, None), (2, ""), (3, "?!"), (None, "中文"), (4, suffix), (4, suffix)],
    )
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result_df = find_contamination(docs_df, benchmark_df)
    assert_passes_columns_through(result_df)
    assert rows(result_df.filter("contaminated"), "doc_id", "n_hit", "item_ids") == [
        (-7, 1, []),
        (9006, 11, ["4"]),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row[0] not in (-7, 9006)
    )


def test_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        data_dir,
        queries_sql.BENCHMARK_CONTAMINATION,
    )
