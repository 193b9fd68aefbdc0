"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockyard.sources.tables import SCHEMAS, MissingTableError

RUN_TIME = datetime(2024, 3, 20, 12)
START_TIME = datetime(2024, 3, 20, 10)

_SINGLE_ARTICLE_CSV = "Artikelnummer,Bezeichnung,Kategorie\n1\n"

# Supplier files that are easily missed, as (content, expected error). The errors assume a 100,000-byte block limit.
EDGE_CASE_OBJECTS = {
    "raw/german_catalog/_b.csv": (_SINGLE_ARTICLE_CSV, None),
    "raw/german_catalog/.c.csv": (_SINGLE_ARTICLE_CSV, None),
    "raw/german_catalog/_re/1/2/3/d.csv": (_SINGLE_ARTICLE_CSV, None),
    "raw/german_catalog/empty.csv": ("", "empty"),
    "raw/german_catalog/huge.csv": (
        _SINGLE_ARTICLE_CSV + _SINGLE_ARTICLE_CSV.partition("\n")[2] * 50_000,
        None,
    ),
    "raw/german_catalog/huge_and_nameless.csv": (
        "Artikelnummer\n" + "a\n" * 50_000,
        "no name column",
    ),
    "raw/german_catalog/open.csv": (
        '"' + _SINGLE_ARTICLE_CSV * 5000,
        "a block of records is larger than 100000 bytes",
    ),
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def time_at(offset_seconds: float) -> datetime:
    return START_TIME + seconds(offset_seconds)


def make_arrow_table(ddl: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    For dicts, `raw_id` defaults to the row number, `load_dttm` to `START_TIME` and other columns to null.
    """
    schema = StructType.fromDDL(ddl)

    def build_row(row_number: int, record: dict | tuple) -> dict:
        if isinstance(record, tuple):
            return dict(zip(schema.names, record, strict=True))
        assert set(record) <= set(schema.names)
        return {"raw_id": row_number, "load_dttm": START_TIME} | record

    return pa.Table.from_pylist(
        [build_row(*item) for item in enumerate(records, 1)], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, ddl: str, records: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, records), ddl)


def table(spark: SparkSession, name: str, records: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return make_df(spark, SCHEMAS[name], records)


def make_series(
    metric: str, values: dict[float, float] | Iterable[tuple[float, float]], **labels
) -> list[tuple]:
    """Build `metric_samples` rows from (seconds after `START_TIME`, value) pairs."""
    pairs = values.items() if isinstance(values, dict) else values
    return [(metric, labels, time_at(offset), float(value)) for offset, value in pairs]


def seconds(count: float) -> timedelta:
    return timedelta(seconds=count)


class InMemoryTables(dict):
    """In-memory table reader that maps table names to DataFrames, usable wherever a job reads tables."""

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(name)
        return self[name]


def write_table(data_dir: Path, name: str, records: Iterable[dict | tuple]) -> None:
    """Append a Parquet file to the named input table under `data_dir`."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[name], records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_bucket(root: Path, objects: dict[str, str | bytes]) -> str:
    for key, content in objects.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def _row_sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so floating-point error cannot misalign compared rows."""
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def sort_rows(records: Iterable[tuple]) -> list[tuple]:
        return sorted(
            map(tuple, records),
            key=lambda row: ([isinstance(v, float) for v in row], _row_sort_key(row)),
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, without: Sequence[str] = ()
) -> None:
    """Assert that `df`, excluding the `without` columns, has the column names, types and rows of the SQL result."""
    df = df.drop(*without)
    expected = database(data_dir).sql(sql)
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_approx_matches_sql(
    df: DataFrame, data_dir: str, sql: str, estimated: int
) -> None:
    """Assert that `df` matches the SQL result, allowing an error of max(2, 5%) in the last `estimated` columns."""
    exact_by_key = {
        row[:-estimated]: row[-estimated:]
        for row in database(data_dir).sql(sql).fetchall()
    }
    actual = rows(df)
    assert_same_rows((row[:-estimated] for row in actual), exact_by_key)
    for row in actual:
        for estimate, exact in zip(row[-estimated:], exact_by_key[row[:-estimated]]):
            assert abs(estimate - exact) <= max(2, 0.05 * exact), row
