"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run a job
create a new store in the session's shared directory and read their result from the job's output. The `*_sql`
modules implement the same queries in DuckDB SQL as an independent check.
"""

from datetime import datetime

from pyspark.sql import DataFrame

# Fixed run timestamp written to query results so that they are reproducible.
RUN_TIME = datetime(2024, 3, 20, 12)


def format_labels(df: DataFrame) -> DataFrame:
    """Replace the label map with its string form, which any tool can sort, compare and export."""
    return df.drop("labels", "series_hash").withColumnRenamed("label_text", "labels")
