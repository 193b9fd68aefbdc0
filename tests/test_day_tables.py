import re
from datetime import date

from stockyard.plans import day_tables
from tests.support import make_df, rows, session_settings
from tests.test_plans import explain_plan

LINES_SCHEMA = "raw_id bigint, date_id date, note string"
HEAVY = date(2024, 1, 1)
LIGHT = date(2024, 1, 2)
OTHER = date(2024, 1, 3)


def test_merge_uses_single_shuffle_and_splits_skewed_partition(
    spark, store, monkeypatch
):
    monkeypatch.setattr(day_tables, "_ROWS_PER_PART", 10)
    existing_rows = [
        *((n, HEAVY, "old") for n in range(60)),
        (1, HEAVY, "old"),
        (70, LIGHT, "old"),
        (80, OTHER, "old"),
    ]
    new_rows = [(1, HEAVY, "new"), (71, LIGHT, "new")]
    plans = []
    with store.update() as txn:
        day_tables.overwrite_all_partitions(
            txn, "lines", make_df(spark, LINES_SCHEMA, existing_rows), serial="id"
        )
    unchanged_rows = rows(store.read("lines").filter("raw_id != 1"))

    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_table_conf), store.update() as txn:
        original_append = txn.append

        def capture_plan_and_append(name, df, serial):
            plans.append(explain_plan(df))
            original_append(name, df, serial=serial)

        monkeypatch.setattr(txn, "append", capture_plan_and_append)
        deletes_df = make_df(spark, LINES_SCHEMA, new_rows[:1])
        inserts_df = make_df(spark, LINES_SCHEMA, new_rows)
        day_tables.merge_into_partitions(
            txn, "lines", [HEAVY, LIGHT], deletes_df, inserts_df, "raw_id", serial="id"
        )

    merged_df = store.read("lines")
    assert (
        len(re.findall(r"\(\d+\) Exchange", plans[0])) == 1
        and len(store.read("lines", [HEAVY]).inputFiles()) > 1
    )
    assert (
        rows(merged_df.filter("note = 'old'")) == unchanged_rows
        and rows(merged_df.filter("note = 'new'").drop("id")) == new_rows
    )
    assert len(set(rows(merged_df, "id"))) == len(unchanged_rows) + len(new_rows)
