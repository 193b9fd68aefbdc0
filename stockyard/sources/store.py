"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder deletes the old table before the new one is complete, and it cannot update
two tables atomically. Instead, jobs write to new folders and then commit a small JSON *version file* that
lists the folders of every table:

    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/_editions/<number>.json
    <root>/_editions/hint                 a recent version, from which readers probe forward to avoid a listing

Readers use the latest version. A job that stops before committing has no visible effect, and a job's
progress markers are committed together with the rows they describe. This module never deletes data;
`unused_paths` reports what a retention policy can remove.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.session import new_work_dir
from stockyard.sources.files import Folder
from stockyard.sources.tables import MissingTableError

_VERSION_HINT_FILE = "_editions/hint"


class ConflictError(RuntimeError):
    """Raised when a concurrent job commits to the same table first."""


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict = field(default_factory=dict)


def _version_file_path(version: int) -> str:
    return f"_editions/{version:012d}.json"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _filter_partition_folders(folders: list[str], partitions: set[str]) -> list[str]:
    return [folder for folder in folders if _partition_value(folder) in partitions]


class _SnapshotReader(ABC):
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    @abstractmethod
    def _tables(self) -> dict[str, _TableMetadata]: ...

    def _table(self, name: str) -> _TableMetadata:
        table = self._tables().get(name)
        if table is None:
            raise MissingTableError(f"No table {name} in {self.root}")
        return table

    def __contains__(self, name: str) -> bool:
        return name in self._tables()

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, or only the given partitions. Other partitions are pruned before file listing."""
        table = self._table(name)
        partition_values = None if partitions is None else set(map(str, partitions))
        return self._scan(
            name,
            table,
            (
                table.folders
                if partition_values is None
                else _filter_partition_folders(table.folders, partition_values)
            ),
        )

    def _scan(self, name: str, table: _TableMetadata, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        base_path = f"{self.root}/{name}"
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(
            StructType(schema.fields[:]).add("write", "string")
        ).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def partitions(self, name: str) -> set[str]:
        return set(map(_partition_value, self._table(name).folders))

    def mark(self, name: str, key: str, default=None):
        """Return a table's progress marker for `key`. Overwriting the whole table clears its markers."""
        table = self._tables().get(name)
        return table.marks.get(key, default) if table else default


class Update(_SnapshotReader):
    """A set of writes that are committed atomically. Reads within a transaction see its uncommitted writes.

    Partition columns must hold non-null dates or integers. `serial` names a surrogate key column to fill with ids
    that the table has never used. Ids are generated in the write tasks, so a retried task cannot duplicate
    another task's ids. Rows that already have an id keep it.
    """

    def __init__(self, store: "Store"):
        super().__init__(store.spark, store.root)
        self.before = store._tables()
        self.changed: dict[str, _TableMetadata] = {}

    def _tables(self) -> dict[str, _TableMetadata]:
        return self.before | self.changed

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table of that name."""
        self.changed[name] = _TableMetadata(schema.jsonValue())

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        serial: str | None = None,
    ) -> None:
        """Overwrite the whole table with `df`."""
        self._write(name, None, df, partition_by, serial)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        serial: str | None = None,
    ) -> None:
        """Append rows, creating the table with `partition_by` if it does not exist."""
        self._write(name, self._tables().get(name), df, partition_by, serial)

    def merge(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> set[str]:
        """Merge rows into the table and return the affected partitions.

        Affected partitions that already exist are rewritten as `merge_fn(existing_df, new_df)`.
        `df` is evaluated once, and no other partition is read or written.
        """
        existing_folders = self._table(name).folders if name in self else []
        self.append(name, df, partition_by)
        table = self._table(name)
        new_folders = table.folders[len(existing_folders) :]
        affected_partitions = set(map(_partition_value, new_folders))
        if overlapping_partitions := affected_partitions.intersection(
            map(_partition_value, existing_folders)
        ):
            self.drop_partitions(name, overlapping_partitions)
            self.append(
                name,
                merge_fn(
                    *(
                        self._scan(
                            name,
                            table,
                            _filter_partition_folders(folders, overlapping_partitions),
                        )
                        for folders in (existing_folders, new_folders)
                    )
                ),
            )
        return affected_partitions

    def drop_partitions(self, name: str, partitions: Iterable) -> None:
        """Drop partitions from the table without rewriting the remaining ones."""
        table = self._table(name)
        dropped_partitions = set(map(str, partitions))
        if not table.partition_by:
            raise ValueError(f"Table {name} has no partitions")
        remaining_folders = [
            folder
            for folder in table.folders
            if _partition_value(folder) not in dropped_partitions
        ]
        self.changed[name] = replace(table, folders=remaining_folders)

    def set_marks(self, name: str, **markers) -> None:
        table = self._table(name)
        self.changed[name] = replace(table, marks=table.marks | markers)

    def _write(
        self,
        name: str,
        table: _TableMetadata | None,
        df: DataFrame,
        partition_by: str | None,
        serial: str | None,
    ) -> None:
        last_serial = table.marks.get("last_serial", 0) if table else 0
        observation = Observation()
        if serial:
            existing_id = F.col(serial) if serial in df.columns else F.lit(None)
            row_id = F.coalesce(
                existing_id, F.monotonically_increasing_id() + (last_serial + 1)
            )
            with_ids_df = df.select(row_id.alias(serial), *df.drop(serial).columns)
            df = with_ids_df.observe(observation, F.max(serial).alias("last"))
        table, folder = (
            table or _TableMetadata(df.schema.jsonValue(), partition_by),
            f"write={uuid.uuid4().hex}",
        )
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(table.schema)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise TypeError(
                f"Table {name} has columns {expected_dtypes}, not {dict(df.dtypes)}"
            )

        df.write.parquet(f"{self.root}/{name}/{folder}", partitionBy=table.partition_by)
        written_folders = [folder]
        if table.partition_by:
            written_folders = [
                f"{folder}/{partition}"
                for partition in self._folder.names(f"{name}/{folder}/*=*")
            ]
        self.changed[name] = replace(table, folders=table.folders + written_folders)
        if serial:
            self.set_marks(
                name, last_serial=max(observation.get.get("last") or 0, last_serial)
            )


class Store(_SnapshotReader):
    """A folder of committed tables on storage shared by all executors."""

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared work directory."""
        return cls(spark, new_work_dir(spark))

    def _edition(self) -> tuple[int, dict[str, _TableMetadata]]:
        version = self._recent_number()
        while self._folder.exists(_version_file_path(version + 1)):
            version += 1
        snapshot = (
            json.loads(self._folder.read_text(_version_file_path(version)))
            if version
            else {}
        )
        return version, {
            name: _TableMetadata(**table) for name, table in snapshot.items()
        }

    def _recent_number(self) -> int:
        """Return the version in the hint file.

        Falls back to listing version files if the hint is missing, partially written or points to a deleted version.
        """
        with suppress(Py4JJavaError, ValueError):
            hinted_version = (
                int(self._folder.read_text(_VERSION_HINT_FILE))
                if self._folder.exists(_VERSION_HINT_FILE)
                else 0
            )
            if self._folder.exists(_version_file_path(hinted_version)):
                return hinted_version
        return int(
            (self._folder.last_name("_editions/*.json") or "0").removesuffix(".json")
        )

    def _tables(self) -> dict[str, _TableMetadata]:
        return self._edition()[1]

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction that commits when the block exits. Nothing is committed if the block raises."""
        txn = Update(self)
        yield txn
        while txn.changed and not self._try_to_publish(txn):
            continue

    def _try_to_publish(self, txn: Update) -> bool:
        version, tables = self._edition()
        for name in txn.changed:
            if tables.get(name) != txn.before.get(name):
                raise ConflictError(
                    f"Table {name} changed while this job was writing it"
                )
        snapshot = {
            name: asdict(table) for name, table in (tables | txn.changed).items()
        }
        try:
            self._folder.create_text(
                _version_file_path(version + 1), json.dumps(snapshot)
            )
        except FileExistsError:
            return False
        # The hint is best effort: the commit is valid without it, since readers probe forward from an older hint.
        with suppress(Py4JJavaError):
            self._folder.write_text(_VERSION_HINT_FILE, str(version + 1))
        return True

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table and return its stored contents."""
        with self.update() as txn:
            txn.replace(name, df)
        return txn.read(name)

    def unused_paths(self) -> list[str]:
        """Return old version files and unreferenced data folders.

        Unreferenced folders hold replaced data or uncommitted writes from stopped or still-running jobs.
        """
        paths = [
            f"{self.root}/_editions/{name}"
            for name in self._folder.names("_editions/*.json")[:-1]
        ]
        for name, table in self._tables().items():
            live_write_dirs, live_folders = {
                folder.partition("/")[0] for folder in table.folders
            }, set(table.folders)
            candidates = [
                write_dir
                for write_dir in self._folder.names(f"{name}/write=*")
                if write_dir not in live_write_dirs
            ]
            for write_dir in sorted(live_write_dirs):
                candidates += [
                    f"{write_dir}/{partition}"
                    for partition in self._folder.names(f"{name}/{write_dir}/*=*")
                ]
            paths += [
                f"{self.root}/{name}/{folder}"
                for folder in candidates
                if folder not in live_folders
            ]
        return paths
