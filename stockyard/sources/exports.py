"""Export DataFrames to CSV files and JDBC databases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write `df` to a new directory as UTF-8 CSV files with headers, preserving values exactly.

    Quotes are escaped by doubling, and leading and trailing whitespace is kept. Empty strings are written as `""`
    and nulls as empty cells.
    """
    df.write.csv(
        output_dir,
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
    connections: int = 8,
) -> None:
    """Append `df` to a database table with batched prepared statements, using at most `connections` writers.

    Delivery is at-least-once: each partition commits independently, so a task lost just after its commit writes
    its rows again on retry. The target table should have a unique key or an engine that deduplicates rows.
    """
    options = {
        "batchsize": str(batch_size),
        "numPartitions": str(connections),
        **(properties or {}),
    }
    df.write.jdbc(url, table, mode="append", properties=options)
