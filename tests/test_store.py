"""Tests for table commits and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from stockyard.session import build_session, get_shared_dir
from stockyard.sources.files import Folder, Staging
from stockyard.sources.store import ConflictError
from stockyard.sources.tables import MissingTableError
from tests.support import make_df, rows


@pytest.fixture
def notes(spark):
    return lambda *records: make_df(spark, "day int, note string", records)


def test_failed_transaction_commits_nothing(store, notes):
    store.replace("a", notes((1, "old")))
    with pytest.raises(PySparkException), store.update() as txn:
        txn.replace("a", notes((1, "new")))
        assert rows(txn.read("a")) == [(1, "new")]
        txn.replace("b", notes((1, "x")).selectExpr("int(note) AS number"))
    assert rows(store.read("a")) == [(1, "old")]
    assert len(store.unused_paths()) == 1
    with pytest.raises(MissingTableError):
        store.read("b")


def test_overwriting_table_from_itself_preserves_existing_snapshots(store, notes):
    snapshot_df = store.replace("a", notes((1, "old")))
    assert rows(store.replace("a", snapshot_df.union(snapshot_df))) == [(1, "old")] * 2
    assert rows(snapshot_df) == [(1, "old")]
    old_manifest_path, old_data_path = store.unused_paths()
    assert (
        old_manifest_path.endswith("001.json")
        and old_data_path in snapshot_df.inputFiles()[0]
    )


@pytest.mark.parametrize(
    "hint", ["1", "", "99"], ids=["old", "half written", "without an edition"]
)
def test_reads_latest_version_despite_stale_or_invalid_hint(spark, store, notes, hint):
    for note in ("old", "new"):
        store.replace("a", notes((1, note)))
    Folder(spark, store.root).write_text("_editions/hint", hint)
    assert rows(store.read("a")) == [(1, "new")]


def test_build_session_sets_missing_configs_without_overriding_existing_ones(spark):
    skew_join_conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    spark.conf.unset(skew_join_conf_key)
    assert build_session().conf.get(skew_join_conf_key) == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path.as_uri())
    folder.create_text("a/b.json", "первый")
    with pytest.raises(FileExistsError):
        folder.create_text("a/b.json", "second")
    assert (folder.names("a/*"), folder.read_text("a/b.json")) == (["b.json"], "первый")


def test_concurrent_writes_conflict_only_on_same_table(store, notes):
    with store.update() as txn:
        txn.replace("a", notes((1, "slow")))
        store.replace("b", notes((1, "quick")))
    assert "a" in store and "b" in store
    with pytest.raises(ConflictError), store.update() as txn:
        txn.append("a", notes((2, "loser")))
        store.replace("a", notes((2, "winner")))
    assert rows(store.read("a")) == [(2, "winner")]


def test_merge_rewrites_only_affected_partitions(store, notes):
    with store.update() as txn:
        txn.merge("a", notes((1, "kept"), (2, "old")), "day", DataFrame.union)
    unaffected_files = store.read("a", [1]).inputFiles()
    with store.update() as txn:
        assert txn.merge(
            "a", notes((2, "new"), (3, "added")), "day", DataFrame.union
        ) == {"2", "3"}
        assert txn.merge("a", notes(), "day", DataFrame.union) == set()
    assert rows(store.read("a")) == [(1, "kept"), (2, "new"), (2, "old"), (3, "added")]
    assert store.read("a", [1]).inputFiles() == unaffected_files
    assert rows(store.read("a", [9])) == []


def test_serial_ids_are_never_reused(store, notes):
    for batch_df in (notes((1, "a"), (1, "a")), notes(), notes((2, "b"))):
        with store.update() as txn:
            txn.append("a", batch_df, serial="id")
    assert len(set(rows(store.read("a"), "id"))) == 3


def test_task_retries_do_not_duplicate_rows_or_ids(spark, store):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    with store.update() as txn:
        txn.append(
            "a",
            spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id long"),
            serial="number",
        )
    serial_ids, ids = zip(*rows(store.read("a")))
    assert len(set(serial_ids)) == 100 and sorted(ids) == list(range(100))


def test_append_rejects_schema_mismatch(store, notes):
    store.replace("a", notes())
    with pytest.raises(TypeError), store.update() as txn:
        txn.append("a", notes((1, "x")).drop("note"))


def test_staging_removes_only_its_own_directory(spark, notes):
    with Staging(spark) as staging:
        assert rows(staging.keep(notes((1, "x")))) == [(1, "x")]
    staging_dir = Path(staging.absolute_path())
    assert not staging_dir.exists() and staging_dir.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert [get_shared_dir(configured_session)] == checkpoint_dirs == ["hdfs:///work"]
