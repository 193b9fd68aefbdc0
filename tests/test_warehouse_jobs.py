"""Tests for the warehouse load, rebuild, recovery and maintenance jobs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stockyard.operators.keys import assign_ids
from stockyard.operators.warehouse.calendar import END_OF_TIME
from stockyard.plans import (
    marts,
    master_data,
    raw_layer,
    star_refresh,
    star_schema,
    warehouse,
)
from stockyard.plans.star_schema import PURCHASES, SALES
from stockyard.presets.warehouse import CLIENTS, PRODUCTS
from stockyard.sources.tables import AsOfTables, MissingTableError
from tests.small_warehouse import (
    FIFTH,
    RECORDS,
    TENTH,
    TWENTIETH,
    CALENDAR_2024,
    make_extract_files,
    make_raw_tables,
    make_sale,
)
from tests.support import RUN_TIME, START_TIME, rows, table, write_bucket


def test_invalid_value_rejects_only_its_own_file(store, tmp_path):
    # These data quality errors are synthetic.
    cases = {
        "a b+%/raw_sales": (
            "amount,doc_id,price\n-1.00005,007,+99999999999.99994\n,NA\n",
            None,
        ),
        "dates/raw_sales": (
            "doc_date\n2023-02-29\n2024\n2024-1-01\n2024-02-29\n",
            "bad_dates=3",
        ),
        "numbers/raw_sales": ('price\n1e3\n.5\n5.\n 1\n"1,5"\n٣\n', "bad_numbers=6"),
        "large/raw_sales": (
            f"price,amount\n99999999999.99995,{'9' * 60}\n",
            "overflows=2",
        ),
        "long/raw_products": (
            f"product_code,brand\n{'я' * 101}\n{'я' * 100}\n,x\n",
            "too_long=1, missing_required=1",
        ),
        "omitted/raw_suppliers": ("city\nTula\n", "missing_required=1"),
        "twice/raw_suppliers": ("supplier_code,supplier_code\n", "unknown_column"),
        "strange/raw_clients_crm": ("client_code,phone\n", "unknown_column"),
        "none/raw_purchases": ("purchase_doc\n", None),
        "empty/raw_purchases": ("", "empty"),
    }
    objects = {f"extracts/{key}.csv": content for key, (content, _) in cases.items()}
    bucket = write_bucket(
        tmp_path / "bucket",
        objects | {"extracts/x/notes.csv": "?", "extracts/raw_sales.csv": "?"},
    )
    for _ in range(2):
        report_df = raw_layer.load_raw_layer(bucket, store, RUN_TIME)
    assert dict(rows(report_df, "object_key", "reason")) == {
        f"extracts/{k}.csv": reason for k, (_, reason) in cases.items()
    }
    assert rows(
        store.read("raw_sales"),
        "doc_id",
        "amount",
        "price",
        "doc_date",
        "source_system",
    ) == [
        ("007", Decimal("-1.0001"), Decimal("99999999999.9999"), None, "1C"),
        ("NA", None, None, None, "1C"),
    ]
    assert store.read("raw_products").isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    store, tmp_path, monkeypatch
):
    bucket = write_bucket(tmp_path / "bucket", make_extract_files())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "build_mart", raise_interrupted)
        warehouse.run_warehouse(bucket, store, RUN_TIME, CALENDAR_2024, "H")
    assert SALES in store and marts.BRAND_MART not in store

    monkeypatch.setattr(warehouse, "append_extracts", raise_interrupted)
    assert rows(
        warehouse.run_warehouse(bucket, store, RUN_TIME, CALENDAR_2024, "H")
    ) == [
        (marts.CLIENT_MART, 3, 407, None),
        (marts.CLIENT_MARGIN_MART, 1, 660, 2000),
        (marts.PRODUCT_MARGIN_MART, 4, 477, 1009),
        (marts.BRAND_MART, 3, 387, None),
        (marts.WAREHOUSE_MART, 2, 455, None),
    ]
    with pytest.raises(InterruptedError):
        warehouse.run_warehouse(
            bucket, store, RUN_TIME + timedelta(1), CALENDAR_2024, "H"
        )


def test_missing_raw_table_fails_rebuild_before_any_write(spark, store):
    raw_tables = make_raw_tables(spark)
    del raw_tables["raw_purchases"]
    with pytest.raises(MissingTableError):
        star_schema.rebuild_star_schema(store, RUN_TIME, raw_tables)
    assert CLIENTS.table not in store


def test_sales_are_stored_in_date_order_with_undated_rows_last(spark, store):
    raw_tables = make_raw_tables(spark, raw_sales=RECORDS["raw_sales"][::-1] * 200)
    star_schema.rebuild_star_schema(store, RUN_TIME, raw_tables, CALENDAR_2024)
    sales_df = spark.read.parquet(f"{store.root}/{SALES}")
    stored_dates = [
        row[-1]
        for row in rows(
            sales_df, "_metadata.file_path", "_metadata.row_index", "date_id"
        )
    ]
    assert stored_dates == [TENTH] * 400 + [TWENTIETH] * 800 + [END_OF_TIME] * 200


def test_replace_sales_day_does_not_rewrite_other_partitions(spark, store):
    star_schema.rebuild_star_schema(
        store, RUN_TIME, make_raw_tables(spark), CALENDAR_2024
    )
    original_files = store.read(SALES, [TWENTIETH]).inputFiles()
    sales_df = table(
        spark,
        "raw_sales",
        [
            make_sale(day, "C2", "P2", "W1", 1, 1, 1)
            for day in (TENTH, TENTH, TWENTIETH)
        ],
    )
    for day in (TENTH, TENTH, END_OF_TIME):
        star_schema.replace_sales_day(store, day, sales_df, RUN_TIME, CALENDAR_2024)

    facts_df = store.read(SALES)
    assert rows(star_schema.build_daily_sales_report(store)) == [
        (TENTH, 2, 2, 2),
        (TWENTIETH, 4, 8, 132),
    ]
    assert store.read(SALES, [TWENTIETH]).inputFiles() == original_files
    assert len(set(rows(facts_df, "sale_id"))) == 6
    client_keys = rows(store.read(CLIENTS.table), "client_id", "client_code")
    assert set(rows(facts_df, "client_id", "client_code")) <= {
        *client_keys,
        (None, None),
    }


def test_active_files_exclude_deleted_partition(spark, store):
    star_schema.rebuild_star_schema(
        store, RUN_TIME, make_raw_tables(spark), CALENDAR_2024
    )
    star_schema.replace_sales_day(
        store, TENTH, table(spark, "raw_sales", []), RUN_TIME, CALENDAR_2024
    )
    active_df = spark.read.parquet(*store.read(SALES).inputFiles())
    assert rows(active_df, "raw_id") == [(3,), (4,), (5,), (6,), (7,)]
    assert any(path.endswith(f"/date_id={TENTH}") for path in store.unused_paths())


def test_late_arriving_dimension_members_repair_only_affected_facts(spark, store):
    late_load = {"load_dttm": RUN_TIME}
    raw_tables = make_raw_tables(
        spark,
        raw_clients_crm=[
            *RECORDS["raw_clients_crm"],
            {"client_code": "C1"} | late_load,
            {"client_code": "C9"} | late_load,
        ],
        raw_suppliers=[*RECORDS["raw_suppliers"], {"supplier_code": "V9"} | late_load],
        raw_sales=[
            *RECORDS["raw_sales"],
            make_sale(None, "C1", "P1", "W1", 1, 1, 1, **late_load),
        ],
    )
    star_refresh.refresh_star_schema(
        store, START_TIME, AsOfTables(raw_tables, RUN_TIME), CALENDAR_2024
    )
    original_facts = rows(store.read(SALES))
    original_clients = rows(store.read(CLIENTS.table))
    original_files = store.read(SALES, [TENTH]).inputFiles()
    for _ in range(2):
        star_refresh.refresh_star_schema(store, RUN_TIME, raw_tables, CALENDAR_2024)

    assert rows(star_refresh.build_refresh_report(store)) == [
        (PURCHASES, FIFTH, 3, 4, 0, 1, 1013),
        (SALES, TENTH, 2, 2, 0, 0, 330),
        (SALES, TWENTIETH, 4, 4, 0, 1, 132),
        (SALES, END_OF_TIME, 1, 2, 1, 0, 21),
    ]
    assert (
        len(set(original_facts) & set(rows(store.read(SALES)))) == 6
        and len(set(rows(store.read(SALES), "sale_id"))) == 8
    )
    assert (
        rows(store.read(CLIENTS.table))[:-1] == original_clients
        and store.read(SALES).filter("client_id IS NULL").isEmpty()
    )
    assert store.read(SALES, [TENTH]).inputFiles() == original_files


def test_incremental_refresh_rebuilds_only_days_with_new_rows(spark, store):
    star = star_schema.StarView(make_raw_tables(spark), RUN_TIME, CALENDAR_2024)
    late_load_time = START_TIME + timedelta(hours=1)
    sales_df = table(
        spark,
        "raw_sales",
        [
            *RECORDS["raw_sales"],
            make_sale(TENTH, "C1", "P1", "W1", 1, 10, 10, load_dttm=late_load_time),
        ],
    )
    assert marts.refresh_brand_mart(
        store, star.raw["raw_sales"], START_TIME, star, CALENDAR_2024
    ) == [TENTH, TWENTIETH]
    assert marts.refresh_brand_mart(
        store, sales_df, late_load_time, star, CALENDAR_2024
    ) == [TENTH]
    assert (
        marts.refresh_brand_mart(store, sales_df, RUN_TIME, star, CALENDAR_2024) == []
    )
    assert rows(store.read(marts.BRAND_MART), "date_id", "avg_price", "load_dttm") == [
        (TENTH, 80, late_load_time),
        (TWENTIETH, 7, START_TIME),
        (TWENTIETH, 10, START_TIME),
    ]


def test_scd2_merge_adds_one_version_per_change_and_is_idempotent(spark, store):
    def make_clients_df(*records):
        columns = ("raw_id", "client_code", "load_dttm", "region")
        dated_records = [
            (raw_id, code, datetime(2024, 1, day), region)
            for raw_id, code, day, region in records
        ]
        return table(
            spark,
            "raw_clients_crm",
            [dict(zip(columns, record)) for record in dated_records],
        )

    first_df = make_clients_df(
        (1, "C", 1, "typo"),
        (2, "C", 1, "north"),
        (3, "C", 2, "north"),
        (4, None, 1, "x"),
        (5, "D", 1, None),
    )
    second_df = make_clients_df(
        (6, "C", 5, None), (7, "C", 6, None), (8, "C", 9, "north")
    )
    for batch_df in (first_df, second_df, second_df):
        history_df = master_data.merge_dimension_history(store, CLIENTS, batch_df)
    assert rows(
        history_df, "client_code", "valid_from", "valid_to", "is_current", "region"
    ) == [
        ("C", date(2024, 1, 1), date(2024, 1, 4), False, "north"),
        ("C", date(2024, 1, 5), date(2024, 1, 8), False, None),
        ("C", date(2024, 1, 9), END_OF_TIME, True, "north"),
        ("D", date(2024, 1, 1), END_OF_TIME, True, None),
    ]


def test_upsert_preserves_surrogate_keys_and_ignores_stale_loads(spark, store):
    def make_products_df(day, **brands):
        records = [
            {"product_code": c, "brand": b, "load_dttm": datetime(2024, 1, day)}
            for c, b in brands.items()
        ]
        return table(spark, "raw_products", records)

    master_data.upsert_dimension(
        store, PRODUCTS, make_products_df(1, A="x", B="x", C="x")
    )
    changes_df = master_data.upsert_dimension(
        store, PRODUCTS, make_products_df(2, A=None, B="x", D="y")
    )
    assert rows(
        changes_df.selectExpr(
            "product_code", "brand", "change_type", "product_id = previous_id"
        )
    ) == [
        ("A", None, "updated", True),
        ("B", "x", "unchanged", True),
        ("C", "x", "unchanged", True),
        ("D", "y", "inserted", None),
    ]
    replayed_df = master_data.upsert_dimension(
        store, PRODUCTS, make_products_df(1, A="x")
    )
    assert rows(replayed_df, "product_id", "brand") == rows(
        changes_df, "product_id", "brand"
    )
    assert len(set(rows(replayed_df, "product_id"))) == 4


def test_ids_are_unique_despite_hash_collisions_and_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        rows(
            assign_ids(
                spark.range(50, numPartitions=n), "n", ["id"], after=100, slots=3
            )
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        len({assigned_id for assigned_id, _ in single_partition_rows}) == 50
        and single_partition_rows[0][0] > 100
    )
