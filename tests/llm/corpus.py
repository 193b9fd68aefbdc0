"""Small test corpora and shared assertions. All texts are synthetic."""

import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "rank",
    "text_hash",
    "row",
    "node",
    "size",
    "group",
    "found",
    "runs",
    "count",
    "a.b",
    "_",
]

# Force multiple partitions and Arrow batches on small inputs, and disable auto-broadcast so joins run as they do at scale.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def random_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


LONG_TEXT = "\n".join(random_text(("long", line), 6) for line in range(30_000))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (None, random_text("no id", 30)),
    (None, None),
    (9004, random_text("twice", 30)),
    (9004, random_text("twice", 30)),
    (9005, random_text("one id", 30)),
    (9005, random_text("two texts", 30)),
    (-7, "Größe 😀 \x00 中文 ÀB"),
    (9006, LONG_TEXT),
]


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame plus the CONFLICTING_COLUMNS, each holding its own name as a literal."""
    df = make_df(spark, "doc_id bigint, text string", records).coalesce(2)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_passes_columns_through(df: DataFrame) -> None:
    assert df.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


@cache
def tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages", "conversations"):
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = tables(data_dir).sql(sql)
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())
