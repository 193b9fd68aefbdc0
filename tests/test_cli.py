"""End-to-end tests for the CLI commands, invoked as a scheduler would invoke them."""

import pytest

from stockyard.cli import main
from stockyard.plans import marts, monitoring
from stockyard.queries.index import QUERIES
from stockyard.streaming import sales, windows
from tests.small_warehouse import RECORDS, make_extract_files
from tests.support import (
    RUN_TIME,
    time_at,
    rows,
    make_series,
    write_bucket,
    write_table,
)


@pytest.fixture
def run(store):
    return lambda *args: main([*map(str, args), "--store", store.root])


def test_warehouse_commands_end_to_end(run, store, tmp_path):
    assert run("rebuild-star") == 1
    write_table(tmp_path, "raw_sales", RECORDS["raw_sales"])
    commands = (
        ("load-raw", write_bucket(tmp_path / "bucket", make_extract_files())),
        ("rebuild-star", "--calendar", "2024-01-01", "2024-12-31"),
        ("replace-day", "2024-01-10"),
        ("refresh-star",),
        ("refresh-brands",),
        ("merge-history", "client"),
        ("upsert", "product"),
        (
            "rebuild-mart",
            marts.CLIENT_MART,
            "--house-brand",
            "H",
            "--run-time",
            "2024-03-20T15:00+03:00",
        ),
        ("stream-sales", tmp_path / "raw_sales.parquet"),
    )
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert rows(store.read(marts.CLIENT_MART), "house_brand_amount", "load_dttm")[
        -1
    ] == (330, RUN_TIME)
    assert rows(store.read(marts.BRAND_MART), "total_amount") == [(7,), (50,), (330,)]
    assert rows(store.read(sales.LIVE_WAREHOUSE_MART), "total_amount") == [
        (125,),
        (330,),
    ]


def test_unreadable_supplier_file_fails_command_but_valid_files_load(
    run, store, tmp_path
):
    files = {
        "raw/german_catalog/a.csv": "Artikelnummer,Bezeichnung,Kategorie\n1\n",
        "raw/german_catalog/b.csv": "x\n",
    }
    assert run("load-catalogue", write_bucket(tmp_path / "bucket", files)) == 1
    assert store.read("catalogue").count() == 1


def test_load_file_accepts_key_outside_feed_prefix(run, store, tmp_path):
    bucket = write_bucket(
        tmp_path / "bucket",
        {"raw/export.csv": "Артикул,Наименование,Категория\n1\n2\n"},
    )
    assert run("load-file", bucket, "raw/mistyped.csv", "russian_factory") == 1
    assert run("load-file", bucket, "raw/export.csv", "russian_factory") == 0
    assert run("export", "catalogue", tmp_path / "csv", "--where", "sku = '2'") == 0
    assert rows(
        store.spark.read.csv(str(tmp_path / "csv"), header=True), "sku", "country"
    ) == [("2", "Russia")]


def test_report_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in help_text and query.__doc__
        for name, query in QUERIES.items()
    )


def test_telemetry_commands_end_to_end(run, store, tmp_path):
    write_table(tmp_path, "metric_samples", make_series("pg_up", {0: 0, 60: 0}))
    write_table(
        tmp_path, "statsd_events", [(time_at(0), "a.ti_failures", "counter", 1.0)]
    )
    commands = (
        ("evaluate-alerts", "--inputs", tmp_path),
        ("export-events", "--inputs", tmp_path),
        (
            "stream-telemetry",
            "rollup",
            tmp_path / "statsd_events.parquet",
            "--lateness",
            60,
        ),
        ("report", "target_availability", tmp_path),
    )
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert rows(store.read(monitoring.NOTIFICATION_GROUPS_TABLE), "common_summary") == [
        ("PostgreSQL is down",)
    ]
    assert rows(store.read(monitoring.EXPORTED_SERIES_TABLE), "labels") == [
        ({"airflow_id": "a"},)
    ]
    assert rows(store.read(windows.METRIC_ROLLUP), "metric") == [("a_ti_failures",)]
    assert rows(store.read("report_target_availability"), "outage_count") == [(1,)]
