"""Discover, validate and cast CSV extracts of the raw tables.

An extract is an object with the key `extracts/<delivery>/<table>.csv`. Columns are matched by header name. There is
no schema inference: strings are kept verbatim, so codes such as 007 or NA are preserved, and only empty cells are null.
"""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import first_match, lookup_literal, switch
from stockyard.sources.csv_files import (
    FILE_METADATA_ROW_NO,
    FileFormats,
    open_files,
    read_records,
)
from stockyard.sources.layouts import CsvFormat, RawColumn, RawTable

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"

EXTRACTS_FOLDER = "extracts"
VIOLATION_TYPES = (
    "bad_dates",
    "bad_numbers",
    "overflows",
    "too_long",
    "missing_required",
)


def parse_extract_records(
    objects_df: DataFrame, tables: Sequence[RawTable]
) -> DataFrame:
    """Parse all extracts of the given tables into string records in a single scan.

    `cells` follows the declared column order of the row's `table_name`, regardless of the order in the file.
    """
    names_pattern = "|".join(re.escape(table.name) for table in tables)
    table_name = F.regexp_extract(
        "object_key", rf"\A{EXTRACTS_FOLDER}/[^/]+/({names_pattern})\.csv\z", 1
    )
    extracts_df = objects_df.filter(
        F.col("object_key").startswith(f"{EXTRACTS_FOLDER}/") & (table_name != "")
    )
    formats = FileFormats("table_name", {table.name: CsvFormat() for table in tables})

    columns_by_table = {
        table.name: [column.name for column in table.columns] for table in tables
    }
    # array_intersect deduplicates, so a duplicate header name fails this check just like an unknown one.
    fault_sql = "coalesce(fault, if(size(array_intersect(header, wanted)) < size(header), 'unknown_column', NULL))"
    opened_df = open_files(
        extracts_df.drop("modified_at").withColumn("table_name", table_name), formats
    )
    opened_df = opened_df.withColumn(
        "wanted", lookup_literal("table_name", columns_by_table, "array<string>")
    )
    return read_records(opened_df.withColumn("fault", F.expr(fault_sql)), formats)


def validate_extracts(
    records_df: DataFrame, tables: Sequence[RawTable], *extra_aggs: Column
) -> DataFrame:
    """Return one row per extract with either its file-level fault or its record and violation counts.

    `extra_aggs` are additional per-file aggregates computed in the same pass.
    """
    count_exprs = {"record_count": "max(row_no)"} | {
        violation: f"sum(array_size(violations) - array_size(array_remove(violations, '{violation}')))"
        for violation in VIOLATION_TYPES
    }
    agg_exprs = (
        f"if(file_fault IS NULL, coalesce({expr}, 0), NULL) AS {name}"
        for name, expr in count_exprs.items()
    )
    return (
        records_df.withColumn("violations", _record_violations(tables))
        .withColumnRenamed("fault", "file_fault")
        .groupBy("object_key", "table_name", "file_fault")
        .agg(*map(F.expr, agg_exprs), *extra_aggs)
        .selectExpr("*", f"{' + '.join(VIOLATION_TYPES)} <=> 0 AS accepted")
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a `validate_extracts` row, such as 'malformed' or 'bad_dates=2'."""
    messages = (
        F.when(F.col(violation) > 0, F.format_string(f"{violation}=%d", violation))
        for violation in VIOLATION_TYPES
    )
    return F.when(~F.col("accepted"), F.concat_ws(", ", "file_fault", *messages))


def select_accepted_rows(
    records_df: DataFrame, validation_df: DataFrame, table: RawTable
) -> DataFrame:
    """Return the rows of the table's accepted extracts, cast to their declared types, with their `object_key`."""
    rejected_df = validation_df.filter(
        ~F.col("accepted") & (F.col("table_name") == table.name)
    ).select("object_key")
    typed_df = records_df.filter(
        (F.col("table_name") == table.name) & (F.col("row_no") != FILE_METADATA_ROW_NO)
    ).select(
        "object_key",
        *(
            _cast_cell(cell, column).alias(column.name)
            for cell, column in _cells_with_columns(table)
        ),
    )
    return typed_df.join(rejected_df, "object_key", "left_anti")


def typed_column(tables: Sequence[RawTable], column_name: str) -> Column:
    """Cast a column from `parse_extract_records` to its declared type, returning null for tables that lack it."""
    casts_by_table = {
        t.name: _cast_cell(cell, column)
        for t in tables
        for cell, column in _cells_with_columns(t)
        if column.name == column_name
    }
    return switch("table_name", casts_by_table)


def _cells_with_columns(table: RawTable) -> list[tuple[Column, RawColumn]]:
    return [(F.get("cells", i), column) for i, column in enumerate(table.columns)]


def _cast_cell(cell: Column, column: RawColumn) -> Column:
    return (
        F.nullif(cell, F.lit(""))
        if column.type == "string"
        else cell.try_cast(column.type)
    )


def _record_violations(tables: Sequence[RawTable]) -> Column:
    """Return an array with each cell's violation type (one of `VIOLATION_TYPES`), or null for valid cells."""
    column_specs = list(
        dict.fromkeys(
            replace(column, name="") for table in tables for column in table.columns
        )
    )
    spec_indexes = {
        table.name: [
            column_specs.index(replace(column, name="")) for column in table.columns
        ]
        for table in tables
    }

    def validate_cell(cell: Column, spec_index: Column) -> Column:
        return switch(
            spec_index,
            {i: _cell_violation(cell, spec) for i, spec in enumerate(column_specs)},
        )

    return F.zip_with(
        "cells", lookup_literal("table_name", spec_indexes, "array<int>"), validate_cell
    )


def _cell_violation(cell: Column, column: RawColumn) -> Column:
    cases = [
        (
            F.isnull(F.nullif(cell, F.lit(""))),
            "missing_required" if column.required else None,
        )
    ]
    if column.type == "date":
        cases.append(
            (
                ~cell.rlike(_DATE_PATTERN) | F.isnull(_cast_cell(cell, column)),
                "bad_dates",
            )
        )
    if column.type.startswith("decimal"):
        cases += [
            (~cell.rlike(_NUMBER_PATTERN), "bad_numbers"),
            (F.isnull(_cast_cell(cell, column)), "overflows"),
        ]
    if column.max_length:
        cases.append((F.length(cell) > column.max_length, "too_long"))
    return first_match(cases, F.expr("string(NULL)"))
