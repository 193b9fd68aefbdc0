import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.llm.test_toxicity import LABELS_SCHEMA, text
from tests.support import make_arrow_table, rows

QUESTION = random_text("question", 20)
PASSAGE = random_text("passage", 60)
ARTICLE = random_text("article", 200)

CLEAN_RECORDS = [(1, ARTICLE), (2, f"{random_text(2, 20)}\n{PASSAGE}")]
REJECTED_BY_STAGE = {
    "toxicity": (3, text(3, True)),
    "line_dedup": (4, ARTICLE),
    "near_dedup": (5, f"{ARTICLE} and so on"),
    "decontamination": (6, f"{random_text(6, 40)} {QUESTION.upper()}?"),
}
DUPLICATE_LINES_RECORD = (7, f"{PASSAGE}\n{random_text(7, 20)}")
DUPLICATE_PASSAGE_RECORD = (8, f"{random_text(8, 20)} {PASSAGE} the end")
RECORDS = [
    *CLEAN_RECORDS,
    *REJECTED_BY_STAGE.values(),
    DUPLICATE_LINES_RECORD,
    DUPLICATE_PASSAGE_RECORD,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labeled_ids = range(100, 500)
    for name, schema, records in [
        (
            "documents",
            "doc_id bigint, text string",
            RECORDS + [(n, text(n, n % 5 == 0)) for n in labeled_ids],
        ),
        ("labels", LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in labeled_ids]),
        ("benchmark", "item_id bigint, text string", [(1, QUESTION)]),
    ]:
        pq.write_table(make_arrow_table(schema, records), path / f"{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_records_and_preserves_schema(
    spark, folder, tmp_path
):
    docs_df = make_documents_df(spark, RECORDS + EDGE_CASE_ROWS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected = RECORDS + EDGE_CASE_ROWS
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected.remove(REJECTED_BY_STAGE[name])
        if name == "line_dedup":
            expected[expected.index(DUPLICATE_LINES_RECORD)] = (7, random_text(7, 20))
            expected[expected.index(DUPLICATE_PASSAGE_RECORD)] = (
                8,
                f"{random_text(8, 20)}  the end",
            )
        if name == "near_dedup":
            expected = list(set(expected))
        assert docs_df.dtypes == expected_dtypes and rows(
            docs_df, "doc_id", "text"
        ) == sort_rows(expected)
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    placements_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).filter(
        "first_token = 0"
    )
    assert rows(placements_df, "doc_id") == rows(docs_df, "doc_id")


def test_removes_repeated_passage_unless_document_is_dropped(spark, folder):
    shared = random_text("shared", 600)
    addition = random_text("addition", 55)
    records = [
        (1, f"{random_text(1, 400)} {shared}"),
        (2, f"{shared} {random_text(2, 400)}"),
        # A near-duplicate of document 2 only until the shared passage is removed from that document.
        (3, f"{shared} {random_text(2, 400)} more"),
        (4, ARTICLE),
        (5, f"{ARTICLE} {addition}"),
        (6, f"quote {addition}"),
    ]
    line_deduped_df = corpus_pipeline.without_repeated_runs(
        spark, make_documents_df(spark, records), folder
    )
    near_deduped_df = corpus_pipeline.without_near_copies(
        spark, line_deduped_df, folder
    )
    expected = [
        records[0],
        (2, f" {random_text(2, 400)}"),
        (3, " more"),
        records[3],
        (6, "quote "),
    ]
    assert rows(near_deduped_df, "doc_id", "text") == expected


def test_every_stage_handles_empty_input(spark, folder):
    assert all(
        stage(spark, make_documents_df(spark, []), folder).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_end_to_end_run_packs_only_clean_documents(spark, folder):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert packed_ids == {
        1,
        2,
        7,
        8,
        *(doc_id for doc_id in range(100, 500) if doc_id % 5),
    }
