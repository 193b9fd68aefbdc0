"""Tests for streaming jobs across multiple micro-batches, restarts and late data."""

import random
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from stockyard.plans.catalogue_load import (
    CATALOGUE_TABLE,
    MANIFEST_TABLE,
    QUALITY_LOG_TABLE,
)
from stockyard.plans.star_schema import StarView
from stockyard.presets.alerts import RULES_BY_NAME
from stockyard.sources import csv_chunks
from stockyard.sources.logs import stream_log_files
from stockyard.sources.store import Store
from stockyard.sources.tables import InputTables
from stockyard.streaming import catalogue, logs, sales, windows
from tests.small_warehouse import (
    RECORDS,
    TENTH,
    TWENTIETH,
    CALENDAR_2024,
    make_raw_tables,
    make_sale,
)
from tests.support import (
    EDGE_CASE_OBJECTS,
    RUN_TIME,
    time_at,
    rows,
    seconds,
    table,
    write_bucket,
    write_table,
)

HIGH_LOAD_RULE = RULES_BY_NAME["high_cpu_load"]


@pytest.fixture
def deliver(spark, store, tmp_path) -> Callable:
    """Return a helper that appends a file to an input table, then restarts a streaming job and runs it to completion."""

    def run(
        table_name: str, records: list, start_job: Callable, *args, **kwargs
    ) -> None:
        write_table(tmp_path, table_name, records)
        start_job(
            InputTables(spark, str(tmp_path)).stream(table_name), store, *args, **kwargs
        ).awaitTermination()

    return run


def split_into_batches(records: list, num_batches: int = 3) -> list[list]:
    """Split time-ordered records into batches, simulating late arrival for up to about 10% of them."""
    rng = random.Random(6)
    batches = [[] for _ in range(num_batches)]
    for index, record in enumerate(records):
        batch_index = index * num_batches // len(records)
        batches[
            (
                rng.randrange(batch_index, num_batches)
                if rng.random() < 0.1
                else batch_index
            )
        ].append(record)
    return batches


def test_future_dated_event_does_not_mark_other_events_late(store, deliver):
    for offsets in ([0], [86_400], [40, 50], [70]):
        events = [(time_at(offset), "x", "counter", 1.0) for offset in offsets]
        deliver(
            "statsd_events", events, windows.start_metric_rollup, lateness=seconds(120)
        )
    assert rows(store.read(windows.METRIC_ROLLUP).selectExpr("sum(event_count)")) == [
        (5,)
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_sales_are_counted_exactly_once_after_mid_batch_failure(
    spark, store, deliver, monkeypatch, published
):
    job_args = (RUN_TIME, StarView(make_raw_tables(spark), RUN_TIME), CALENDAR_2024)
    original_publish = Store._try_to_publish

    def failing_publish(*args):
        if published:
            original_publish(*args)
        raise InterruptedError

    deliver("raw_sales", RECORDS["raw_sales"], sales.start_warehouse_mart, *job_args)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_try_to_publish", failing_publish)
        deliver(
            "raw_sales",
            [make_sale(TENTH, "C1", "P1", "W1", None, 1, 1000)],
            sales.start_warehouse_mart,
            *job_args,
        )
    deliver("raw_sales", [], sales.start_warehouse_mart, *job_args)
    assert rows(
        store.read(sales.LIVE_WAREHOUSE_MART),
        "date_id",
        "total_quantity",
        "total_amount",
        "total_orders",
    ) == [
        (TENTH, 3, 1330, 3),
        (TWENTIETH, 7, 125, 3),
    ]


def test_supplier_files_are_loaded_incrementally_exactly_once(store, tmp_path):
    header = "Artikelnummer,Bezeichnung,Kategorie\n"
    for files in (
        {"a b.csv": f"{header}1\n", "bad.csv": "Preis\n"},
        {"b.csv": f"{header}2\n", "b.txt": "x"},
        {},
    ):
        bucket = write_bucket(
            tmp_path / "bucket",
            {f"raw/german_catalog/{key}": text for key, text in files.items()},
        )
        catalogue.watch_bucket(bucket, store).awaitTermination()
    assert rows(store.read(CATALOGUE_TABLE), "sku", "source_file") == [
        ("1", "raw/german_catalog/a b.csv"),
        ("2", "raw/german_catalog/b.csv"),
    ]
    assert rows(store.read(MANIFEST_TABLE), "error") == [
        ("no sku column",),
        (None,),
        (None,),
    ]
    assert store.read(QUALITY_LOG_TABLE).count() == 2


def test_watch_bucket_records_every_object_in_manifest_regardless_of_name_or_size(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 10_000)
    monkeypatch.setattr(csv_chunks, "MAX_BLOCK_BYTES", 100_000)
    bucket = write_bucket(
        tmp_path / "bucket",
        {key: content for key, (content, _) in EDGE_CASE_OBJECTS.items()},
    )
    catalogue.watch_bucket(bucket, store).awaitTermination()
    assert dict(rows(store.read(MANIFEST_TABLE), "source_file", "error")) == {
        k: e for k, (_, e) in EDGE_CASE_OBJECTS.items()
    }
    assert store.read(CATALOGUE_TABLE).count() == 4


def test_log_files_are_labelled_and_stored_exactly_once(spark, store, tmp_path):
    file_batches = (
        {"n1/1/var/log/syslog": "up\n\nup\n", "n1/1/var/log/jobs/run.log": "stray\n"},
        {"n1/2/var/log/a+b.log": "later\n", "misplaced.log": "stray\n"},
    )
    for files in file_batches:
        lines_df = stream_log_files(spark, write_bucket(tmp_path / "logs", files))
        logs.start_labelled_logs(lines_df, store).awaitTermination()
    assert rows(
        logs.read_labelled_logs(store), "line", "job", "filename", "container_name"
    ) == [
        ("", "varlogs", "/var/log/syslog", None),
        ("later", "varlogs", "/var/log/a+b.log", None),
        *[("up", "varlogs", "/var/log/syslog", None)] * 2,
    ]
