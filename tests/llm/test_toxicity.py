import random
import zlib

import pytest

from stockyard.llm import queries
from stockyard.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_passes_columns_through,
    make_documents_df,
    sort_rows,
    random_text,
    tables,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["grok", "zib", "flarn", "snerk", "blörp"]


def text(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    words = random_text(seed, rng.randrange(30, 300)).split()
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(
    scope="module", params=[65_536, 1024], ids=["whole excerpts", "trained segments"]
)
def model(spark, request):
    records = [(i, text(i, i % 5 == 0)) for i in range(500)]
    near_duplicates = [(1000 + 5 * i, f"{text(0, True)} copy{i}") for i in range(50)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in records + near_duplicates]
    labels += [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (9001, 1),
        (9003, 1),
        (9004, 0),
        (9006, 0),
        (7777, 1),
    ]
    docs_df = make_documents_df(spark, records + near_duplicates + EDGE_CASE_ROWS)
    return train_toxicity_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), dictionary_bytes=request.param
    )


def test_classifies_unseen_texts(spark, model):
    docs_df = make_documents_df(
        spark, [(i, text(i, i % 2 == 1)) for i in range(2000, 2200)]
    )
    assert rows(score_toxicity(docs_df, model), "doc_id", "predicted") == [
        (n, n % 2) for n in range(2000, 2200)
    ]


def test_does_not_overfit_to_benign_words_in_duplicated_toxic_text(model):
    benign_text = " ".join(
        word for word in text(0, True).split() if word not in TOXIC_WORDS
    )
    assert model.scorer()(benign_text.encode())[0] < 0.1


def test_preserves_edge_case_rows_and_detects_toxicity_at_end_of_long_text(
    spark, model
):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, LONG_TEXT + " GROK! w1, Flarn w2 BLÖRP" * 100)]
    )
    scored_df = score_toxicity(docs_df, model)
    assert_passes_columns_through(scored_df)
    assert (
        rows(scored_df.filter("doc_id BETWEEN 9001 AND 9003"), "score") == [(0.0,)] * 3
    )
    assert rows(drop_toxic(docs_df, model), "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 1), (2, 0)]])
def test_drops_nothing_with_too_few_labels(spark, labels):
    docs_df = make_documents_df(spark, [(1, text(1, True)), (2, text(2, False))])
    model = train_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert (
        drop_toxic(docs_df, model).count() == 2
        and drop_toxic(make_documents_df(spark, []), model).count() == 0
    )


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    labels = dict(tables(data_dir).sql("SELECT doc_id, toxic FROM labels").fetchall())
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)


def test_training_collects_only_the_model_to_the_driver(spark, monkeypatch):
    docs_df = make_documents_df(spark, [(i, text(i, i % 5 == 0)) for i in range(200)])
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i in range(200)]
    )
    collected_rows = []
    original_collect = type(docs_df).collect

    def spy_collect(df):
        collected_rows.extend(result := original_collect(df))
        return result

    monkeypatch.setattr(type(docs_df), "collect", spy_collect)
    model = train_toxicity_model(docs_df, labels_df)
    assert len(collected_rows) == 1
    assert (
        model.scorer()(text(1000, True).encode())[0]
        > model.scorer()(text(1000, False).encode())[0]
    )
