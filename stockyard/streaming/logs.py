"""Labels log lines as they arrive."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.operators.telemetry.relabel import (
    Target,
    label_log_lines,
    get_target_label_names,
)
from stockyard.presets.labels import LOG_TARGETS
from stockyard.sources.store import Store
from stockyard.streaming.batches import stream_writer

LABELLED_LOGS = "labelled_logs"


def start_labelled_logs(
    lines_df: DataFrame,
    store: Store,
    targets: Sequence[Target] = LOG_TARGETS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Label log lines from known targets and append them to a table partitioned by day.

    The output is append-only, so Spark's built-in file sink is enough for exactly-once writes.
    """
    labelled_df = label_log_lines(lines_df, targets).withColumn(
        "day", F.col("ts").cast("date")
    )
    writer = stream_writer(labelled_df, store, LABELLED_LOGS, every)
    return (
        writer.format("parquet")
        .partitionBy("day")
        .start(f"{store.root}/{LABELLED_LOGS}")
    )


def read_labelled_logs(
    store: Store, targets: Sequence[Target] = LOG_TARGETS
) -> DataFrame:
    """Read the labelled log lines from all committed micro-batches."""
    labels_ddl = "".join(
        f"`{name}` string, " for name in get_target_label_names(targets)
    )
    reader = store.spark.read.schema(
        f"ts timestamp_ntz, line string, {labels_ddl}day date"
    )
    return reader.parquet(f"{store.root}/{LABELLED_LOGS}")
