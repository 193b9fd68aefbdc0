"""Tests that compare the landing file queries with a pure-Python reference implementation."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stockyard.presets.raw_tables import RAW_SALES, RAW_TABLES
from stockyard.queries import catalogue, catalogue_sql, warehouse, warehouse_sql
from stockyard.sources.extracts import VIOLATION_TYPES
from stockyard.sources.tables import SCHEMAS
from tests import by_hand
from tests.support import (
    RUN_TIME,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    database,
)


@pytest.fixture(scope="module")
def objects(data_dir):
    return (
        database(data_dir)
        .sql("SELECT object_key, content FROM landing_files")
        .fetchall()
    )


@pytest.fixture(scope="module")
def arrivals(data_dir):
    return dict(
        database(data_dir)
        .sql("SELECT object_key, modified_at FROM landing_files")
        .fetchall()
    )


@pytest.fixture(scope="module")
def extracts(objects):
    return list(by_hand.read_extracts(objects))


@pytest.fixture(scope="module")
def feed_files(objects):
    return by_hand.read_feed_files(objects)


@pytest.fixture(scope="module")
def parsed_dir(spark, extracts, feed_files, tmp_path_factory) -> str:
    """Write the parsed records as Parquet input tables for the downstream reference SQL and return their directory."""
    output_dir = tmp_path_factory.mktemp("parsed")
    for table in RAW_TABLES:
        valid_rows = [
            row
            for _, target, _, rows, violations in extracts
            if target is table and not violations
            for row in rows
        ]
        records = [
            (raw_id, *row, table.source_system, RUN_TIME)
            for raw_id, row in enumerate(valid_rows)
        ]
        pq.write_table(
            make_arrow_table(table.schema, records),
            output_dir / f"{table.name}.parquet",
        )
    records = [
        (*row[:3], RUN_TIME.date(), *row[3:])
        for rows in feed_files.values()
        for row in rows or []
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["feed_rows"], records),
        output_dir / "feed_rows.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def skus(parsed_dir, feed_files):
    counts = database(parsed_dir).sql(
        f"SELECT source_file, unique_skus FROM ({catalogue_sql.FILE_QUALITY})"
    )
    return dict.fromkeys(feed_files, 0) | dict(counts.fetchall())


def test_extract_validation_report(spark, data_dir, extracts):
    expected = [
        (
            key,
            table.name,
            file_error,
            *(
                [None] * 6
                if file_error
                else [len(rows), *(violations[rule] for rule in VIOLATION_TYPES)]
            ),
        )
        + (not file_error and not violations,)
        for key, table, file_error, rows, violations in extracts
    ]
    assert_same_rows(
        warehouse.extract_validation_report(spark, data_dir).collect(), expected
    )


def test_read_sales_extracts(spark, data_dir, extracts):
    valid_files = [
        (key, rows)
        for key, table, _, rows, violations in extracts
        if table is RAW_SALES and not violations
    ]
    expected = [
        (key, *row, "1C", RUN_TIME) for key, rows in valid_files for row in rows
    ]
    assert_same_rows(warehouse.read_sales_extracts(spark, data_dir).collect(), expected)


def test_raw_layer_load(spark, data_dir, extracts):
    def get_expected_outcome(table, file_error, rows, violations):
        if file_error or violations:
            return "rejected", 0, None
        amounts = [
            row[-1]
            for row in rows
            if table.columns[-1].name == "amount" and row[-1] is not None
        ]
        return "loaded", len(rows), sum(amounts) if amounts else None

    expected = [
        (key, table.name, table.source_system, *get_expected_outcome(table, *parsed))
        for key, table, *parsed in extracts
    ]
    assert_same_rows(warehouse.raw_layer_load(spark, data_dir).collect(), expected)


def test_warehouse_end_to_end(spark, data_dir, parsed_dir):
    assert_matches_sql(
        warehouse.warehouse_end_to_end(spark, data_dir),
        parsed_dir,
        warehouse_sql.MART_TOTALS,
    )


def test_read_supplier_feeds(spark, data_dir, parsed_dir):
    expected_sql = "SELECT * EXCLUDE (feed_date) FROM feed_rows"
    assert_matches_sql(
        catalogue.read_supplier_feeds(spark, data_dir), parsed_dir, expected_sql
    )


def test_catalogue_load(spark, data_dir, parsed_dir):
    assert_matches_sql(
        catalogue.catalogue_load(spark, data_dir),
        parsed_dir,
        catalogue_sql.NORMALIZED_RECORDS,
    )


def test_catalogue_daily_load(spark, data_dir, feed_files, skus):
    actual = catalogue.catalogue_daily_load(spark, data_dir).collect()
    expected = [
        (
            key,
            "skipped" if rows is None else "success",
            len(rows or []),
            skus[key],
            rows is None,
        )
        for key, rows in feed_files.items()
        if "/year=2024/month=03/day=20/" in key
    ]
    assert_same_rows(
        [
            (r.source_file, r.status, r.total_rows, r.rows_inserted, bool(r.error))
            for r in actual
        ],
        expected,
    )


def test_catalogue_load_resume(spark, data_dir, feed_files, skus, arrivals):
    run_by_file = {
        key: 1 if arrivals[key] < datetime(2024, 3, 18) else 2 for key in feed_files
    }
    expected = [
        (key, None if rows is None else run_by_file[key], skus[key], skus[key])
        for key, rows in feed_files.items()
    ]
    assert_same_rows(
        catalogue.catalogue_load_resume(spark, data_dir).collect(), expected
    )


def test_catalogue_load_summary(spark, data_dir, feed_files, skus, arrivals):
    readable = {key for key, rows in feed_files.items() if rows is not None}
    first_batch = {
        key for key in feed_files if arrivals[key] < datetime(2024, 3, 19, 12)
    }

    def summarize_load(input_files, already_loaded):
        loaded = (input_files & readable) - already_loaded
        return (
            len(input_files),
            len(loaded),
            len(already_loaded),
            len(input_files - readable),
            sum(map(skus.get, loaded)),
        )

    expected = [
        ("load_20240319_120000", *summarize_load(first_batch, set())),
        (
            "load_20240320_120000",
            *summarize_load(set(feed_files), first_batch & readable),
        ),
    ]
    assert_same_rows(
        catalogue.catalogue_load_summary(spark, data_dir).collect(), expected
    )


def test_catalogue_named_load(spark, data_dir, objects, tmp_path):
    files = by_hand.read_feed_files(objects, any_name=True)
    records = [
        (*record[:3], RUN_TIME.date(), *record[3:])
        for rows in files.values()
        for record in rows or []
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["feed_rows"], records), tmp_path / "feed_rows.parquet"
    )
    columns = "source_file, total_rows, null_skus, duplicates_found, unique_skus"
    quality_sql = f"SELECT {columns} FROM ({catalogue_sql.FILE_QUALITY})"
    counts = {
        key: file_counts
        for key, *file_counts in database(str(tmp_path)).sql(quality_sql).fetchall()
    }
    statuses = {"raw/russian_factory_export.csv": "failed"}
    statuses |= {
        key: "skipped" if rows is None else "success" for key, rows in files.items()
    }
    expected = [
        (key, status, *counts.get(key, [0] * 4), status != "success")
        for key, status in statuses.items()
    ]
    actual = (
        catalogue.catalogue_named_load(spark, data_dir).drop("source_system").collect()
    )
    assert_same_rows([(*row[:-1], bool(row.error)) for row in actual], expected)
