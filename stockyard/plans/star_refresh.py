"""Incrementally loads the star schema and reprocesses facts affected by late-arriving dimension members."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of
from stockyard.functions.decimals import total
from stockyard.functions.times import timestamp_literal
from stockyard.operators.joins import union_by_name, null_safe_anti_join
from stockyard.operators.warehouse.calendar import Calendar
from stockyard.operators.warehouse.dimensions import Dimension, build_dimension
from stockyard.plans import star_schema
from stockyard.plans.day_tables import merge_into_partitions
from stockyard.plans.star_schema import (
    PURCHASE_DIMENSIONS,
    PURCHASES,
    SALES,
    SALES_DIMENSIONS,
)
from stockyard.presets.raw_tables import RAW_TABLES
from stockyard.presets.warehouse import CALENDAR, DIMENSIONS
from stockyard.session import run_concurrently
from stockyard.sources.files import Staging
from stockyard.sources.store import Store, Update
from stockyard.sources.tables import TableSource

FACT_CHANGES_TABLE = "fact_changes"

_DATE_COLUMN_BY_TABLE = {SALES: "date_id", PURCHASES: "purchase_date"}


def refresh_star_schema(
    store: Store,
    run_time: datetime,
    raw: TableSource | None = None,
    calendar: Calendar = CALENDAR,
) -> None:
    """Incrementally update the dimensions and facts to match a full rebuild, except for surrogate keys and timestamps.

    Existing members keep their surrogate keys. Facts are inserted for new lines and replaced for existing lines whose
    business key has a new dimension member. Other facts are preserved, and unchanged sales partitions are not rewritten.

    Raw tables must be append-only with increasing `load_dttm`. Each table's latest value is committed with the
    facts as a watermark, so interrupted or repeated runs are safe. If there are no watermarks (on the first run
    or after a full rebuild), everything is built.
    """
    with store.update() as txn, Staging(store.spark) as staging:
        raw, watermarks = raw or txn, txn.mark(SALES, "loaded_until")
        max_load_times_df = union_by_name(
            raw.read(t.name).agg(F.lit(t.name).alias("name"), F.max("load_dttm"))
            for t in RAW_TABLES
        )
        new_watermarks = {
            name: (load_time or datetime.min).isoformat()
            for name, load_time in max_load_times_df.collect()
        }
        if new_watermarks == watermarks:
            return
        if watermarks:
            changes_df = _apply_incremental_load(
                txn, staging, raw, watermarks, run_time, calendar
            )
        else:
            star_schema.write_star_schema(txn, raw, run_time, calendar)
            facts_by_table = {
                name: txn.read(name).withColumn("is_new", F.lit(True))
                for name in _DATE_COLUMN_BY_TABLE
            }
            changes_df = union_by_name(
                _compute_fact_changes(name, facts_df.limit(0), facts_df)
                for name, facts_df in facts_by_table.items()
            )
        txn.replace(FACT_CHANGES_TABLE, changes_df)
        txn.set_marks(SALES, loaded_until=new_watermarks)


def build_refresh_report(star: TableSource) -> DataFrame:
    """Summarize the last refresh per fact table and date: rows before and after, new and repaired lines, and total amount."""
    current_totals_df = union_by_name(
        star.read(name)
        .groupBy(*_report_key_columns(name))
        .agg(F.count("*").alias("rows_after"), total("amount").alias("amount"))
        for name in _DATE_COLUMN_BY_TABLE
    )
    count_columns = ("rows_after", "new_lines", "repaired_lines")
    combined_df = union_by_name(
        [current_totals_df, star.read(FACT_CHANGES_TABLE)]
    ).fillna(0, [*count_columns, "rows_gained"])
    return combined_df.groupBy("table_name", "fact_date").agg(
        F.sum(F.col("rows_after") - F.col("rows_gained")).alias("rows_before"),
        *(F.sum(name).alias(name) for name in count_columns),
        total("amount").alias("total_amount"),
    )


def _apply_incremental_load(
    txn: Update,
    staging: Staging,
    raw: TableSource,
    watermarks: dict[str, str],
    run_time: datetime,
    calendar: Calendar,
) -> DataFrame:
    is_new = {
        table: F.col("load_dttm") > timestamp_literal(datetime.fromisoformat(watermark))
        for table, watermark in watermarks.items()
    }

    def append_new_members(dimension: Dimension) -> tuple[str, DataFrame]:
        members_df = build_dimension(
            raw.read(dimension.raw.name).filter(is_new[dimension.raw.name]),
            dimension,
            run_time,
        )
        if dimension.distinct:
            members_df = null_safe_anti_join(
                members_df, txn.read(dimension.table), dimension.columns
            )
        txn.append(dimension.table, members_df)
        codes_df = members_df.select(
            dimension.code, F.lit(True).alias(f"new_{dimension.subject}")
        ).distinct()
        # Staging gives Spark accurate size statistics, so it broadcasts a small key set instead of shuffling all lines.
        return dimension.code, staging.keep(codes_df)

    new_codes_by_column = dict(
        run_concurrently(txn.spark, append_new_members, DIMENSIONS)
    )

    def get_lines_to_process(
        table: str, dimensions: tuple[Dimension, ...]
    ) -> DataFrame:
        lines_df = raw.read(table).withColumn("is_new", is_new[table])
        for dimension in dimensions:
            lines_df = lines_df.join(
                new_codes_by_column[dimension.code], dimension.code, "left"
            )
        return lines_df.filter(
            F.col("is_new")
            | any_of(F.col(f"new_{dimension.subject}") for dimension in dimensions)
        )

    def stage_stale_keys(
        table: str, existing_df: DataFrame, facts_df: DataFrame
    ) -> DataFrame:
        return staging.keep(
            existing_df.select("raw_id", _DATE_COLUMN_BY_TABLE[table]).join(
                facts_df, "raw_id", "left_semi"
            )
        )

    def upsert_sales() -> DataFrame:
        lines_df = get_lines_to_process("raw_sales", SALES_DIMENSIONS)
        facts_df = staging.keep(
            star_schema.derive_sales_facts(
                lines_df, txn, run_time, calendar, carried=["is_new"]
            )
        )
        # Safe to collect: at most one entry per calendar day, plus one for undated sales.
        affected_days = facts_df.agg(F.collect_set("date_id")).first()[0]
        stale_keys_df = stage_stale_keys(
            SALES, txn.read(SALES, affected_days), facts_df
        )
        merge_into_partitions(
            txn,
            SALES,
            affected_days,
            stale_keys_df,
            facts_df.drop("is_new"),
            "raw_id",
            serial="sale_id",
        )
        return _compute_fact_changes(SALES, stale_keys_df, facts_df)

    def upsert_purchases() -> DataFrame:
        lines_df = get_lines_to_process("raw_purchases", PURCHASE_DIMENSIONS)
        facts_df = staging.keep(
            star_schema.derive_purchase_facts(
                lines_df, txn, run_time, carried=["is_new"]
            )
        )
        existing_df = txn.read(PURCHASES)
        stale_keys_df = stage_stale_keys(PURCHASES, existing_df, facts_df)
        txn.replace(
            PURCHASES,
            union_by_name(
                [
                    existing_df.join(stale_keys_df, "raw_id", "left_anti"),
                    facts_df.drop("is_new"),
                ]
            ),
        )
        return _compute_fact_changes(PURCHASES, stale_keys_df, facts_df)

    return union_by_name(
        run_concurrently(
            txn.spark, lambda upsert: upsert(), (upsert_sales, upsert_purchases)
        )
    )


def _report_key_columns(table: str) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.col(_DATE_COLUMN_BY_TABLE[table]).alias("fact_date"),
    ]


def _compute_fact_changes(
    table: str, stale_keys_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Return the net row change and the new and repaired line counts per date when `facts_df` replaces the stale rows."""
    signed_df = union_by_name(
        [
            facts_df.withColumn("sign", F.lit(1)),
            stale_keys_df.withColumn("sign", F.lit(-1)),
        ]
    )
    line_deltas_df = signed_df.groupBy(*_report_key_columns(table), "raw_id").agg(
        F.sum("sign").alias("gain"), F.max("is_new").alias("is_new")
    )
    return line_deltas_df.groupBy("table_name", "fact_date").agg(
        F.sum("gain").alias("rows_gained"),
        F.count_if("is_new").alias("new_lines"),
        F.count_if(~F.col("is_new")).alias("repaired_lines"),
    )
