"""Streaming source for completed log files that hosts ship to a shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.labels import label_map
from stockyard.functions.times import from_micros
from stockyard.sources.files import Folder
from stockyard.sources.tables import file_stream_reader


def stream_log_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files at `<root>/<host>/<shipment>/<path>`, using the `log_lines` schema.

    Each line is labelled with its `__host__` and original `__path__`, and timestamped with the file's modification time.
    Spark reads each file only once, so ship complete rotated files instead of appending. Spark ignores files and
    folders whose names begin with `_` or `.`, so upload under such a name and rename when the upload is complete.
    """
    lines_df = (
        file_stream_reader(spark, files_per_batch)
        .option("recursiveFileLookup", True)
        .text(root)
    )
    relative_path = Folder(spark, root).name_of("_metadata.file_path")
    labels = {
        "__host__": F.substring_index(relative_path, "/", 1),
        "__path__": F.regexp_replace(relative_path, r"\A[^/]+/[^/]+/", "/"),
    }
    return lines_df.select(
        from_micros(F.unix_micros("_metadata.file_modification_time")).alias("ts"),
        F.col("value").alias("line"),
        label_map(labels).alias("labels"),
    )
