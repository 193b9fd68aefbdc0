"""Tests for the catalogue load and maintenance jobs."""

import random
from dataclasses import astuple
from datetime import date, datetime, timedelta
from unittest.mock import MagicMock

import pytest

from stockyard.operators.catalogue import categories, matching, normalize, quality
from stockyard.operators.components import connected_components
from stockyard.plans import catalogue_load as loading
from stockyard.plans import catalogue_upkeep as upkeep
from stockyard.presets.catalogue import FEEDS
from stockyard.sources import csv_chunks
from stockyard.sources.exports import export_jdbc
from stockyard.sources.layouts import CsvFormat, Feed
from stockyard.sources.store import Update
from tests import by_hand
from tests.support import (
    EDGE_CASE_OBJECTS,
    RUN_TIME,
    make_df,
    rows,
    session_settings,
    table,
    write_bucket,
)

LATER_RUN_TIME = RUN_TIME + timedelta(hours=1)

GERMAN_FEED_KEY = "raw/german_catalog/year=2024/month=03/day=20/прайс 1.csv"
MOVEMENTS_KEY = "erp/warehouse/moves.csv"
MISSING_NAME_KEY = "raw/turkish_factory/year=2024/month=03/day=19/a.csv"

OBJECTS = {
    GERMAN_FEED_KEY: "Kategorie,Artikelnummer,Bezeichnung,Preis\nFan,a_1,AXIAL FAN,1\n,B-2,x\nSeal,ERP-A-1,y\nx,,z\nx,A--1,z\n",
    MOVEMENTS_KEY: "Артикул,Наименование,Категория,Склад\n1С_я,ЗАМОК,Замок,Тула\n".encode(
        "cp1251"
    ),
    MISSING_NAME_KEY: "URUN_KODU,KATEGORI\n1,fan\n",
    "raw/german_catalog_old/a.csv": "Artikelnummer,Bezeichnung,Kategorie\n1,x,x\n",
    "raw/german_catalog/a.csv.tmp": "Artikelnummer,Bezeichnung,Kategorie\n1,x,x\n",
}


@pytest.fixture
def bucket(tmp_path):
    return write_bucket(tmp_path / "bucket", OBJECTS)


def make_feed_rows(spark, *records: dict, file: str = "f", day: int = 1):
    metadata = {
        "source_file": file,
        "source_system": "german_catalog",
        "feed_date": date(2024, 3, day),
    }
    return table(
        spark,
        "feed_rows",
        [metadata | {"row_no": n} | row for n, row in enumerate(records, 1)][::-1],
    )


def test_load_writes_rows_quality_log_and_manifest_and_skips_loaded_files(
    store, bucket
):
    summary = loading.load_catalogue(bucket, store, RUN_TIME)
    assert summary == loading.LoadSummary("load_20240320_120000", 3, 2, 0, 1, 3)
    with pytest.raises(loading.LoadError, match="1 unreadable"):
        summary.check()
    assert rows(
        store.read(loading.MANIFEST_TABLE), "source_file", "status", "error"
    ) == [
        (MOVEMENTS_KEY, "success", None),
        (GERMAN_FEED_KEY, "success", None),
        (MISSING_NAME_KEY, "skipped", "no name column"),
    ]

    assert loading.load_catalogue(bucket, store, LATER_RUN_TIME) == loading.LoadSummary(
        "load_20240320_130000", 3, 0, 2, 1, 0
    )
    assert rows(
        store.read(loading.CATALOGUE_TABLE),
        "sku",
        "name",
        "category",
        "country",
        "specifications",
    ) == [
        ("A-1", "Axial Fan", "вентиляторы", "", '{"load_date":"2024-03-20"}'),
        ("B-2", "x", "other", "", '{"load_date":"2024-03-20"}'),
        (
            "Я",
            "Замок",
            "промышленная фурнитура",
            "",
            '{"warehouse":"Тула","load_date":"2024-03-20"}',
        ),
    ]
    counts = rows(
        store.read(loading.QUALITY_LOG_TABLE),
        "total_rows",
        "null_skus",
        "unique_skus",
        "duplicates_found",
    )
    assert counts == [(1, 0, 1, 0), (5, 1, 2, 3)]


def test_retry_after_failed_manifest_write_creates_no_duplicates(
    store, bucket, monkeypatch
):
    original_append = Update.append

    def fail_on_manifest(txn, name, *args):
        if name == loading.MANIFEST_TABLE:
            raise InterruptedError
        original_append(txn, name, *args)

    assert (
        loading.load_catalogue(
            bucket, store, RUN_TIME, day=date(2024, 3, 20)
        ).total_files
        == 1
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Update, "append", fail_on_manifest)
        loading.load_catalogue(bucket, store, LATER_RUN_TIME, resume=True)
    assert (
        loading.load_catalogue(bucket, store, LATER_RUN_TIME, resume=True).rows_loaded
        == 1
    )
    assert (
        loading.load_catalogue(bucket, store, LATER_RUN_TIME, resume=True).total_files
        == 0
    )
    assert rows(store.read(loading.CATALOGUE_TABLE), "sku") == [
        ("A-1",),
        ("B-2",),
        ("Я",),
    ]


def test_daily_load_does_not_list_other_date_partitions(store, tmp_path):
    bucket = write_bucket(tmp_path / "bucket", OBJECTS)
    symlink_loop = (tmp_path / "bucket" / MISSING_NAME_KEY).with_name("loop")
    symlink_loop.symlink_to(symlink_loop)
    assert (
        loading.load_catalogue(
            bucket, store, RUN_TIME, day=date(2024, 3, 20)
        ).rows_loaded
        == 2
    )


def test_manifest_records_every_object_regardless_of_name_or_size(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 10_000)
    monkeypatch.setattr(csv_chunks, "MAX_BLOCK_BYTES", 100_000)
    bucket = write_bucket(
        tmp_path / "bucket",
        {key: content for key, (content, _) in EDGE_CASE_OBJECTS.items()},
    )
    assert (
        loading.load_catalogue(
            bucket, store, RUN_TIME, arrived_before=datetime.max
        ).rows_loaded
        == 4
    )
    assert max(rows(store.read(loading.MANIFEST_TABLE), "total_rows")) == (50_001,)
    assert dict(rows(store.read(loading.MANIFEST_TABLE), "source_file", "error")) == {
        key: error for key, (_, error) in EDGE_CASE_OBJECTS.items()
    }


def test_named_files_load_once_and_missing_files_do_not_abort_load(
    spark, store, bucket
):
    keys = [
        "raw/german_catalog/a.csv.tmp",
        "raw/german_catalog/a.csv.tmp",
        "raw/*.csv",
        "raw",
        MISSING_NAME_KEY,
    ]
    requests_df = make_df(
        spark,
        "object_key string, source_system string",
        [(key, "german_catalog") for key in keys],
    )
    summaries = [
        loading.load_named_files(bucket, store, run_time, requests_df)
        for run_time in (RUN_TIME, LATER_RUN_TIME)
    ]
    assert [astuple(summary)[1:] for summary in summaries] == [
        (4, 1, 2, 1, 1),
        (4, 0, 3, 1, 0),
    ]


def test_empty_file_is_reported_once_and_loaded_on_redelivery(store, tmp_path):
    bucket = write_bucket(tmp_path / "bucket", {GERMAN_FEED_KEY: ""})
    assert [
        loading.load_catalogue(bucket, store, RUN_TIME, resume=True).skipped_files
        for _ in range(2)
    ] == [1, 0]
    write_bucket(tmp_path / "bucket", {GERMAN_FEED_KEY: OBJECTS[GERMAN_FEED_KEY]})
    assert (
        loading.load_catalogue(bucket, store, LATER_RUN_TIME, resume=True).rows_loaded
        == 2
    )


def test_run_summary_includes_runs_without_files(store, bucket):
    loading.load_catalogue(bucket, store, RUN_TIME, day=date(2020, 1, 1)).check()
    assert rows(loading.summarise_runs(store)) == [
        ("load_20240320_120000", 0, 0, 0, 0, 0)
    ]


def test_new_feed_requires_only_configuration(store, tmp_path):
    headers = {"sku": "Réf", "name": "Nom", "category": "Famille", "colour": "Couleur"}
    feed = Feed(
        "french",
        "in/fr",
        headers,
        {"country": "France"},
        CsvFormat("cp1252", ";", skip_rows=1),
    )
    content = "Tarif\nRéf;Nom;Famille;Couleur\nx;CŒUR;Joint;doré\n".encode("cp1252")
    bucket = write_bucket(tmp_path / "bucket", {"in/fr/a.csv": content})
    loading.load_catalogue(
        bucket, store, RUN_TIME, [feed], keywords={"seals": ["joint"]}
    )
    assert rows(
        store.read(loading.CATALOGUE_TABLE),
        "name",
        "category",
        "country",
        "specifications",
    ) == [("Cœur", "seals", "France", '{"colour":"doré","load_date":"2024-03-20"}')]


def test_deduplication_keeps_first_record_in_file_order(spark):
    feed_df = make_feed_rows(
        spark, *({"sku": sku} for sku in ("a_1", "B-2", "ERP-A-1", "", "A--1", None))
    )
    assert rows(quality.find_duplicate_sku_records(feed_df), "row_no", "kept") == [
        (1, True),
        (3, False),
        (5, False),
    ]


def test_quality_log_retains_previous_loads(spark, store):
    for run_time in (RUN_TIME, LATER_RUN_TIME, LATER_RUN_TIME):
        log_df = upkeep.log_quality(
            store, make_feed_rows(spark, {"sku": "a"}), run_time
        )
    assert rows(log_df, "load_id") == [
        ("load_20240320_120000",),
        ("load_20240320_130000",),
    ]


def test_merge_deliveries_is_order_independent_and_idempotent(spark, store):
    deliveries = [
        make_feed_rows(spark, {"sku": "a", "name": ""}, file="z", day=9),
        make_feed_rows(
            spark,
            {"sku": "a", "name": "old"},
            {"sku": "b", "name": "gone"},
            file="x",
            day=1,
        ),
        make_feed_rows(spark, {"sku": "a", "name": "tied"}, file="y", day=9),
    ]
    for feed_df in (*deliveries, deliveries[1]):
        normalized_df = normalize.normalize_records(
            feed_df, FEEDS, RUN_TIME.date(), keep=["feed_date"]
        )
        current_df = upkeep.merge_deliveries(store, normalized_df)
    assert rows(
        current_df, "sku", "name", "source_file", "first_seen", "file_count"
    ) == [
        ("A", None, "z", date(2024, 3, 1), 3),
        ("B", "gone", "x", date(2024, 3, 1), 1),
    ]


def test_sketches_merge_late_file_idempotently_and_count_distinct_skus(spark, store):
    for file, day, skus in (
        ("f", 1, "abc"),
        ("g", 2, "bx"),
        ("late", 1, "d"),
        ("late", 1, "d"),
    ):
        feed_df = make_feed_rows(
            spark, *({"sku": sku} for sku in skus), file=file, day=day
        )
        sketches_df = upkeep.update_sku_sketches(store, feed_df)
    estimates = rows(
        quality.estimate_distinct_skus(sketches_df), "level", "row_count", "unique_skus"
    )
    assert estimates == [("all", 6, 5), ("day", 2, 2), ("day", 4, 4), ("feed", 6, 5)]


def test_persisted_model_scores_new_files(spark, store):
    unlabelled_df = categories.label_records(
        make_feed_rows(spark, {"name": "quiet BLOWER"}, {"name": "rubber gasket"})
    )
    upkeep.train_category_model(store, unlabelled_df)
    assert rows(
        upkeep.suggest_categories(store, unlabelled_df), "predicted_category"
    ) == [(None,), (None,)]

    train_df = make_feed_rows(
        spark,
        {"name": "Big blower", "category": "fan"},
        {"name": "GASKET 5", "category": "seal"},
    )
    upkeep.train_category_model(store, categories.label_records(train_df))
    predictions = rows(
        upkeep.suggest_categories(store, unlabelled_df), "row_no", "predicted_category"
    )
    assert predictions == [(1, "вентиляторы"), (2, "уплотнители")]


def test_blank_names_and_missing_skus_do_not_create_matches(spark):
    pairs = [
        ("c", "X  y"),
        ("b", "x Y"),
        ("b", "z"),
        ("a", "Z"),
        ("d", " "),
        ("e", " "),
        ("", "z"),
        ("NA", None),
    ]
    groups_df = matching.group_matching_skus(
        make_feed_rows(spark, *({"sku": sku, "name": name} for sku, name in pairs))
    )
    assert rows(groups_df) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
        ("NA", "NA", 1),
    ]


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("stockyard.operators.components._EDGES_PER_TASK", 20)
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1001 + n) for n in range(200)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(250)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(connected_components(make_df(spark, "a long, b long", edges)))
    groups = {}
    for node, component in actual:
        groups.setdefault(component, set()).add(node)
    assert sorted(groups.values(), key=min) == sorted(
        by_hand.components(edges), key=min
    )
    assert len(actual) == sum(map(len, groups.values()))


def test_jdbc_export_appends_in_batches_with_limited_connections():
    mock_df = MagicMock()
    export_jdbc(
        mock_df,
        "jdbc:example:parts",
        "catalogue",
        {"isolationLevel": "NONE"},
        connections=2,
    )
    expected = {"batchsize": "1000", "numPartitions": "2", "isolationLevel": "NONE"}
    mock_df.write.jdbc.assert_called_once_with(
        "jdbc:example:parts", "catalogue", mode="append", properties=expected
    )
