"""Loads CSV extracts into the six raw tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.functions.columns import switch
from stockyard.functions.decimals import total
from stockyard.functions.times import timestamp_literal
from stockyard.presets.raw_tables import RAW_TABLES
from stockyard.session import run_concurrently
from stockyard.sources import extracts
from stockyard.sources.files import Staging
from stockyard.sources.landing import read_landing
from stockyard.sources.layouts import RawTable
from stockyard.sources.store import Store, Update

LOAD_REPORT_TABLE = "raw_load_report"

log = logging.getLogger(__name__)


def load_raw_layer(location: str, store: Store, run_time: datetime) -> DataFrame:
    """Reload the raw tables from the extracts at `location` and return the per-file load report.

    The truncate and load are committed in one transaction, so a failed load leaves the existing tables intact.
    """
    with store.update() as txn:
        reset_raw_tables(txn)
        append_extracts(txn, location, run_time)
    return store.read(LOAD_REPORT_TABLE)


def reset_raw_tables(txn: Update) -> None:
    """Create or replace each raw table as an empty table with its declared schema."""
    for table in RAW_TABLES:
        txn.create(table.name, StructType.fromDDL(table.schema))


def append_extracts(txn: Update, location: str, run_time: datetime) -> None:
    """Append the valid extracts at `location` to their raw tables, and write the load report.

    A single invalid value rejects its entire file without affecting other files. Files are parsed once and
    staged, partitioned by table, for reuse by the validation step and the six table loads.
    """
    files_df = read_landing(txn.spark, location, [extracts.EXTRACTS_FOLDER])
    with Staging(txn.spark) as staging:
        records_df = staging.keep(
            extracts.parse_extract_records(files_df, RAW_TABLES),
            partition_by="table_name",
        )
        observation = Observation()
        report_df = _build_load_report(records_df).observe(
            observation, F.expr("count_if(status = 'rejected') AS rejected")
        )
        txn.replace(LOAD_REPORT_TABLE, report_df)
        file_status_df = txn.read(LOAD_REPORT_TABLE).withColumn(
            "accepted", F.col("status") == "loaded"
        )

        def load_table(table: RawTable) -> None:
            accepted_df = extracts.select_accepted_rows(
                records_df, file_status_df, table
            ).drop("object_key")
            txn.append(
                table.name, add_lineage(accepted_df, table, run_time), serial="raw_id"
            )

        run_concurrently(txn.spark, load_table, RAW_TABLES)
    if rejected_count := observation.get.get("rejected"):
        log.warning(
            "%d extracts were rejected; table %s gives the reasons",
            rejected_count,
            LOAD_REPORT_TABLE,
        )


def add_lineage(df: DataFrame, table: RawTable, run_time: datetime) -> DataFrame:
    """Add the source system and load timestamp columns."""
    return df.withColumns(
        {
            "source_system": F.lit(table.source_system),
            "load_dttm": timestamp_literal(run_time),
        }
    )


def _build_load_report(records_df: DataFrame) -> DataFrame:
    """Return each file's load status, rejection reason and control totals for reconciliation with the source system."""
    is_accepted = F.col("accepted")
    total_amount = total(extracts.typed_column(RAW_TABLES, "amount"))
    return extracts.validate_extracts(
        records_df, RAW_TABLES, total_amount.alias("amount")
    ).select(
        "object_key",
        "table_name",
        switch(
            "table_name", {table.name: table.source_system for table in RAW_TABLES}
        ).alias("source_system"),
        F.when(is_accepted, "loaded").otherwise("rejected").alias("status"),
        F.when(is_accepted, F.col("record_count")).otherwise(0).alias("rows_loaded"),
        F.when(is_accepted, F.col("amount")).alias("total_amount"),
        extracts.rejection_reason().alias("reason"),
    )
