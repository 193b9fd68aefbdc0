from hashlib import sha256

from stockyard.llm import queries, queries_sql
from stockyard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    sort_rows,
)
from tests.support import rows


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a \t\r\n\x0b\x0cb", "a\nb", "a b ", "A b", "a\xa0b", None, "", " "]
    actual = rows(
        find_exact_duplicates(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "keep_id",
        "text_sha256",
    )
    assert [keep_id for _, keep_id, _ in actual] == [0, 0, 0, 3, 4, 5, 6, 6, 8]
    assert actual[1][2] == sha256(b"a b").hexdigest()


def test_merges_groups_across_batches_and_range_partitions(spark, spread_out):
    texts = [
        "a shared opening that is longer than a splitter " + str(min(i % 30, 9))
        for i in range(300)
    ]
    result_df = find_exact_duplicates(make_documents_df(spark, enumerate(texts)))
    assert rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (doc_id, texts.index(text), texts.count(text), texts.index(text) == doc_id)
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_one_row_per_group_for_edge_cases(spark, spread_out):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(5, "again")] * 20,
            (None, LONG_TEXT),
            (1, f"{LONG_TEXT}."),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {*EDGE_CASE_ROWS, (5, "again"), (1, f"{LONG_TEXT}.")} - {
        (9002, ""),
        (None, None),
    }
    assert rows(deduped_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        data_dir,
        queries_sql.EXACT_DUPLICATES,
    )
