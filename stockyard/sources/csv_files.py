"""Parse a DataFrame of CSV objects into records, with a validation result for each file.

Spark's CSV source assumes one header for all files and cannot reject a file as a whole, whereas here each
file has its own header, encoding and faults. Files are therefore parsed with built-in expressions in two steps:

1. `open_files` scans each file once to extract the header, detect structural faults and split the text into
   blocks of complete records. Objects still in a bucket are streamed and split with the same patterns; see
   `csv_chunks`.
2. `read_records` repartitions the blocks before splitting them into cells, so that a very large file is
   converted and cleaned by many tasks in parallel.

Quoted cells may contain delimiters, line breaks and doubled quotes, and text after a closing quote is appended
to the cell. Lines end in LF or CRLF. Empty lines and a leading byte order mark are ignored, and records shorter
than the header are padded with empty cells.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of, first_match
from stockyard.sources.csv_chunks import Dialect, split_objects_into_blocks
from stockyard.sources.layouts import CsvFormat, get_code_page

RECORDS_PER_BLOCK = 2000

# The `row_no` reserved for each file's metadata row.
FILE_METADATA_ROW_NO = 0

_RECORD_END_PATTERN = r"(?:(?:\r?\n)++|\z)"


@dataclass(frozen=True)
class FileFormats:
    """Per-file CSV formats, looked up in `by_name` by the value of the `key` column."""

    key: str
    by_name: Mapping[str, CsvFormat]

    def each(self, build_expr: Callable[..., Column], *options: str) -> Column:
        """Return a CASE expression that applies `build_expr` to each file's values for the given format options."""
        groups: dict[tuple, list[str]] = {}
        for name, csv_format in self.by_name.items():
            groups.setdefault(
                tuple(getattr(csv_format, option) for option in options), []
            ).append(name)
        *others, default = groups
        return first_match(
            (
                (F.col(self.key).isin(groups[values]), build_expr(*values))
                for values in others
            ),
            build_expr(*default),
        )


def open_files(files_df: DataFrame, formats: FileFormats) -> DataFrame:
    """Replace `content` or `bucket` with `header` (column names), `fault` and `blocks`, numbered from `first_block`.

    `fault` is 'undecodable', 'empty' (no header), 'malformed' (an unclosed quote, or a record with more cells than
    the header) or null. A file that already has a fault keeps it and is not opened. A large object read from a
    bucket produces multiple rows.
    """
    if "fault" not in files_df.columns:
        files_df = files_df.selectExpr("*", "string(NULL) AS fault")
    opened_df = (
        _open_from_content(files_df, formats)
        if "content" in files_df.columns
        else _open_from_object_store(files_df, formats)
    )
    return opened_df.withColumn(
        "header", F.expr(f"transform(header, name -> {_unquote_sql('name')})")
    )


def read_records(opened_df: DataFrame, formats: FileFormats) -> DataFrame:
    """Return one row per record for files without a `fault`, with `row_no` starting at 1.

    The `wanted` column lists the header names to select from each file, and `cells` holds the corresponding
    values: null if the file lacks the column, and '' for an empty cell. Every file, even one with a fault, also
    produces a metadata row (row 0, no cells) so that per-file reports do not need a second scan.
    """
    metadata_cols = [
        name
        for name in opened_df.columns
        if name not in ("header", "first_block", "blocks", "wanted")
    ]
    cell_sql = _unquote_sql("coalesce(get(written, place - 1), '')")
    return (
        opened_df.filter("first_block = 0 OR fault IS NULL")
        .selectExpr(
            "*",
            "transform(wanted, name -> int(array_position(header, name))) AS places",
        )
        .selectExpr(
            "*",
            "posexplode_outer(if(fault IS NULL, blocks, NULL)) AS (block_no, block)",
        )
        .selectExpr(
            *metadata_cols, "places", "first_block + block_no AS block_no", "block"
        )
        .repartition("object_key", "block_no")
        .withColumn(
            "block",
            formats.each(partial(_translate_code_page, F.col("block")), "encoding"),
        )
        .select(
            "*",
            F.posexplode_outer(formats.each(_split_records, "delimiter")).alias(
                "offset", "record"
            ),
        )
        .withColumn(
            "row_no",
            F.expr(
                f"coalesce(block_no * {RECORDS_PER_BLOCK}L + offset, {FILE_METADATA_ROW_NO})"
            ),
        )
        # Use explode so each record is split only once; the optimizer may inline a plain column into the lambda below.
        .withColumn(
            "written",
            F.explode(
                F.array(
                    formats.each(partial(_split_cells, F.col("record")), "delimiter")
                )
            ),
        )
        .withColumn(
            "cells",
            F.expr(f"transform(places, place -> if(place > 0, {cell_sql}, NULL))"),
        )
        .selectExpr(
            *metadata_cols,
            "row_no",
            f"if(row_no = {FILE_METADATA_ROW_NO}, NULL, cells) AS cells",
        )
    )


def _open_from_content(files_df: DataFrame, formats: FileFormats) -> DataFrame:
    fault_sql = """
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN blocks IS NULL THEN 'undecodable'
             WHEN size(blocks) = 0 THEN 'empty'
             WHEN element_at(blocks, -1) = '' THEN 'malformed' END"""
    decoded_df = files_df.withColumn(
        "text", F.when(F.isnull("fault"), formats.each(_decode_content, "encoding"))
    )
    return (
        _with_header(
            decoded_df,
            formats.each(_extract_first_record, "delimiter", "skip_rows"),
            formats,
        )
        .withColumn("blocks", formats.each(_extract_blocks, "delimiter", "skip_rows"))
        .withColumns({"first_block": F.lit(0), "fault": F.expr(fault_sql)})
        .drop("content", "text")
    )


def _open_from_object_store(files_df: DataFrame, formats: FileFormats) -> DataFrame:
    parts_df = split_objects_into_blocks(
        files_df.withColumn(
            "dialect",
            formats.each(_dialect_struct, "encoding", "delimiter", "skip_rows"),
        )
    )
    first_record = formats.each(
        lambda delimiter: F.regexp_extract("header", _record_pattern(delimiter), 0),
        "delimiter",
    )
    return _with_header(parts_df, first_record, formats)


def _with_header(
    files_df: DataFrame, first_record: Column, formats: FileFormats
) -> DataFrame:
    translated_df = files_df.withColumn(
        "header", formats.each(partial(_translate_code_page, first_record), "encoding")
    )
    return translated_df.withColumn(
        "header", formats.each(partial(_split_cells, F.col("header")), "delimiter")
    )


def _dialect_struct(encoding: str, delimiter: str, skip_rows: int) -> Column:
    encodings = (
        ("utf-8", "utf-8") if get_code_page(encoding) is None else (encoding, "latin-1")
    )
    # Python's end-of-input anchor is \Z, whereas Java's is \z.
    record_pattern = (
        _record_pattern(delimiter, "{0,%s}") + _RECORD_END_PATTERN
    ).replace(r"\z", r"\Z")
    dialect = Dialect(
        *encodings,
        delimiter,
        skip_rows,
        _cell_pattern(delimiter),
        record_pattern,
        RECORDS_PER_BLOCK,
    )
    return F.struct(
        *(F.lit(value).alias(name) for name, value in dialect._asdict().items())
    )


def _decode_content(encoding: str) -> Column:
    """Decode `content` to text, returning null if its bytes are invalid in the encoding.

    Spark supports few code pages, so single-byte encodings are decoded as Latin-1. This preserves every byte and
    is enough to find record boundaries. `_translate_code_page` restores the correct characters after the blocks
    are repartitioned.
    """
    code_page = get_code_page(encoding)
    if code_page is None:
        return F.try_validate_utf8(F.col("content").cast("string"))
    invalid_byte_checks = (
        F.contains("content", F.lit(bytes([byte])))
        for byte in range(128, 256)
        if byte not in code_page
    )
    return F.when(~any_of(invalid_byte_checks), F.decode("content", "ISO-8859-1"))


def _translate_code_page(text: Column, encoding: str) -> Column:
    code_page = get_code_page(encoding)
    return (
        F.translate(text, "".join(map(chr, code_page)), "".join(code_page.values()))
        if code_page
        else text
    )


def _hex_escape(character: str) -> str:
    return rf"\x{ord(character):02x}"


def _preamble_pattern(skip_rows: int) -> str:
    return rf"\A\x{{feff}}?+(?:[^\n]*+\n?){{{skip_rows}}}+(?:\r?\n)*+"


def _cell_pattern(delimiter: str) -> str:
    """Return a regex for one cell: quoted text, unquoted text or both.

    Possessive quantifiers keep matching linear and avoid stack overflows.
    """
    return (
        rf'(?>"(?:[^"]++|"")*+"|(?!"))(?:[^{_hex_escape(delimiter)}\r\n]++|\r(?!\n))*+'
    )


def _record_pattern(delimiter: str, quantifier: str = "*") -> str:
    cell_pattern = _cell_pattern(delimiter)
    return (
        rf"(?!\z){cell_pattern}(?:{_hex_escape(delimiter)}{cell_pattern}){quantifier}+"
    )


def _extract_first_record(delimiter: str, skip_rows: int) -> Column:
    return F.regexp_extract(
        "text", f"{_preamble_pattern(skip_rows)}({_record_pattern(delimiter)})", 1
    )


def _extract_blocks(delimiter: str, skip_rows: int) -> Column:
    """Split the text into blocks of complete records, starting at the header.

    A malformed record consumes the rest of the text and produces '' as the final block.
    """
    records_pattern = rf"(?:{_record_pattern(delimiter, '{0,%d}')}{_RECORD_END_PATTERN}){{1,{RECORDS_PER_BLOCK}}}+"
    block_pattern = (
        rf"\G(?:{_preamble_pattern(skip_rows)})?+(?:({records_pattern})|(?s:.++))"
    )
    max_delimiters = F.greatest(F.array_size("header") - 1, F.lit(0))
    return F.regexp_extract_all(
        "text", F.format_string(block_pattern, max_delimiters), 1
    )


def _split_records(delimiter: str) -> Column:
    return F.regexp_extract_all(
        "block", F.lit(rf"\G({_record_pattern(delimiter)}){_RECORD_END_PATTERN}"), 1
    )


def _split_cells(record: Column, delimiter: str) -> Column:
    """Split a record into cells without removing their quotes."""
    cell_pattern = F.lit(rf"\G({_cell_pattern(delimiter)}){_hex_escape(delimiter)}")
    quote_aware_cells = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)), cell_pattern, 1
    )
    escaped_delimiter = delimiter if delimiter.isalnum() else f"\\{delimiter}"
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, escaped_delimiter)
    )


def _unquote_sql(cell: str) -> str:
    """Return SQL that strips a cell's enclosing quotes and unescapes doubled quotes."""
    quoted, suffix = (
        f"""regexp_extract({cell}, '(?s)"((?:[^"]++|"")*+)"(.*)', {group})"""
        for group in (1, 2)
    )
    return f"""if(startswith({cell}, '"'), concat(replace({quoted}, '""', '"'), {suffix}), {cell})"""
