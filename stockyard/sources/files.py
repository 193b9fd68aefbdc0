"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import new_work_dir


class Folder:
    """A folder whose contents are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(f"{self.path}/")
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without the scheme or bucket."""
        return self._system.makeQualified(self._root).toUri().getPath().rstrip("/")

    def name_of(self, uri_col: str) -> Column:
        """Convert a column of file URIs to paths relative to this folder."""
        path = F.regexp_replace(uri_col, "^[^/]*:(//[^/]*)?", "")
        # Escape plus signs: they are literal in a URI, but form decoding would turn them into spaces.
        decoded_path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
        return F.substr(decoded_path, F.lit(len(f"{self.absolute_path()}/") + 1))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every path that matches a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._locate(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of `names` in sort order, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._locate(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._locate(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        temp_path = self._locate(temp_name)
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            self._system.delete(temp_path, False)
            raise (FileExistsError if self.exists(name) else OSError)(
                f"Cannot create {self.path}/{name}"
            )


class Staging(Folder):
    """A uniquely named temporary folder for a job's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_work_dir(spark))

    def __enter__(self) -> "Staging":
        self._system.mkdirs(self._root)
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._root, True)

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back.

        Unlike a checkpoint, the result supports pruning and has accurate size statistics.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)
