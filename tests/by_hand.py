"""Naive Python reference implementations for checking Spark logic that cannot be expressed in SQL."""

import csv
import io
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from stockyard.presets.catalogue import FEEDS
from stockyard.presets.raw_tables import RAW_TABLES
from stockyard.sources.layouts import CsvFormat, RawColumn

FEED_FIELDS = "sku name category subcategory material manufacturer country warehouse quantity operation_type".split()


def split_csv(
    content: bytes, csv_format: CsvFormat = CsvFormat()
) -> tuple[str | None, list[str], list[list[str]]]:
    """Parse a file with the standard library's CSV reader and return its error, header and padded records."""
    try:
        text = content.decode(csv_format.encoding).removeprefix("\N{BOM}")
    except UnicodeDecodeError:
        return "undecodable", [], []
    lines = io.StringIO(text, newline="\n").readlines()[csv_format.skip_rows :]
    # Append a sentinel line to detect an unterminated quote, which would absorb it into the preceding field.
    *rows, sentinel_row = filter(
        None, csv.reader([*lines, "end"], delimiter=csv_format.delimiter)
    )
    *_, quoted_sentinel_row = filter(
        None, csv.reader([*lines, '"end"'], delimiter=csv_format.delimiter)
    )
    if not sentinel_row == quoted_sentinel_row == ["end"]:
        return "malformed", [], []
    if not rows:
        return "empty", [], []
    header, *records = rows
    if any(len(record) > len(header) for record in records):
        return "malformed", [], []
    return (
        None,
        header,
        [record + [""] * (len(header) - len(record)) for record in records],
    )


def _convert_cell(cell: str, column: RawColumn):
    """Return the cell's typed value and the name of the validation rule it violates, if any."""
    if not cell:
        return None, "missing_required" if column.required else None
    if column.type == "string":
        return cell, (
            "too_long" if column.max_length and len(cell) > column.max_length else None
        )
    if column.type == "date":
        try:
            value = date.fromisoformat(cell)
        except ValueError:
            return None, "bad_dates"
        return value, None if value.isoformat() == cell else "bad_dates"
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cell):
        return None, "bad_numbers"
    value = Decimal(cell).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=len(cell) + 5)
    )
    return value, (
        "overflows"
        if len(value.as_tuple().digits) > int(re.findall(r"\d+", column.type)[0])
        else None
    )


def read_extracts(objects):
    """Yield the key, table, error, typed rows and rule violation counts of each extract."""
    for key, content in objects:
        for table in RAW_TABLES:
            if re.fullmatch(rf"extracts/[^/]+/{table.name}\.csv", key):
                error, header, records = split_csv(content)
                if len({column.name for column in table.columns} & set(header)) < len(
                    header
                ):
                    error, records = "unknown_column", []
                record_dicts = [dict(zip(header, record)) for record in records]
                converted_records = [
                    [_convert_cell(record.get(c.name, ""), c) for c in table.columns]
                    for record in record_dicts
                ]
                violation_counts = Counter(
                    rule for record in converted_records for _, rule in record if rule
                )
                yield key, table, error, [
                    tuple(value for value, _ in record) for record in converted_records
                ], violation_counts


def read_feed_files(objects, any_name: bool = False) -> dict[str, list[tuple] | None]:
    """Map each feed file's key to its records, or to None if the file is unreadable.

    With `any_name`, include every object whose key starts with a feed's prefix.
    """
    rows_by_key = {}
    for key, content in objects:
        for feed in FEEDS:
            if re.fullmatch(
                re.escape(feed.prefix) + (".*" if any_name else r"/.*\.csv"),
                key,
                re.DOTALL,
            ):
                _, header, records = split_csv(content, feed.format)
                column_indexes = {
                    field: header.index(name)
                    for field, name in feed.headers.items()
                    if name in header
                }
                record_dicts = [
                    {field: record[index] for field, index in column_indexes.items()}
                    for record in records
                ]
                field_values = [
                    map((record | feed.constants).get, FEED_FIELDS)
                    for record in record_dicts
                ]
                rows = [
                    (key, row_no, feed.name, *values)
                    for row_no, values in enumerate(field_values, 1)
                ]
                rows_by_key[key] = (
                    rows if {"sku", "name", "category"} <= set(column_indexes) else None
                )
    return rows_by_key


def components(edges) -> list[set]:
    """Return the connected components of a graph as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(src, {src}),
                component_by_node.setdefault(dst, {dst}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
