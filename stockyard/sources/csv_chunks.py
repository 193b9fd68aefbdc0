"""Stream CSV objects from a bucket and split them into blocks of records, so files of any size can be read.

A file is accepted or rejected as a whole, so one larger than a chunk is read twice: first to validate it,
then to emit its blocks.
"""

import io
import re
import sys
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import cache, partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 8_000_000

# A block is serialized as a single value. In practice, only an unclosed quote reaches this limit.
MAX_BLOCK_BYTES = 1_000_000_000

_PART_SCHEMA = "header string, first_block bigint, blocks array<string>, fault string"


class Dialect(NamedTuple):
    """CSV parsing options. Bytes are validated against `encoding` and decoded with `text_encoding`.

    `cell` and `record` are regex patterns. `record` includes the line terminator and has a `%s` placeholder for
    the maximum number of delimiters.
    """

    encoding: str
    text_encoding: str
    delimiter: str
    skip_rows: int
    cell: str
    record: str
    block_records: int


class _CsvReadError(Exception):
    pass


def split_objects_into_blocks(files_df: DataFrame) -> DataFrame:
    """Read each object, replacing `bucket` and `dialect` with `header` and `blocks`, numbered from `first_block`.

    Each object produces one row per chunk. An object with an existing or newly detected `fault` produces a
    single row with no blocks.
    """
    metadata = StructType(
        [
            field
            for field in files_df.schema
            if field.name not in ("bucket", "dialect", "fault")
        ]
    )
    part_schema = DataType.fromDDL(_PART_SCHEMA)
    part_type = to_arrow_type(part_schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(fs.FileSystem.from_uri)

        def open_object(file: dict) -> BinaryIO:
            filesystem, root = get_filesystem(file["bucket"])
            return io.BufferedReader(
                filesystem.open_input_file(f"{root.rstrip('/')}/{file['object_key']}")
            )

        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            (file,) = row.select(
                ["bucket", "object_key", "dialect", "fault"]
            ).to_pylist()
            fault_parts = file["fault"] and [(None, 0, None, file["fault"])]
            for part in fault_parts or _read_validated_parts(
                partial(open_object, file), Dialect(**file["dialect"])
            ):
                columns = (
                    row.select(metadata.names).columns
                    + pa.array([part], part_type).flatten()
                )
                yield pa.RecordBatch.from_arrays(
                    columns, metadata.names + part_schema.names
                )

    return files_df.mapInArrow(
        split_batches, StructType(metadata.fields + part_schema.fields)
    )


def _read_validated_parts(
    open_file: Callable[[], BinaryIO], dialect: Dialect
) -> Iterator[tuple]:
    with ExitStack() as stack:
        try:
            file = stack.enter_context(open_file())
            last_parts = deque(_split_into_parts(file, dialect), maxlen=2)
        except UnicodeDecodeError:
            fault = "undecodable"
        except OSError as error:
            fault = f"unreadable: {error}"
        except _CsvReadError as error:
            fault = str(error)
        else:
            fault = None if last_parts else "empty"

        if fault:
            yield None, 0, None, fault
        elif len(last_parts) == 1:
            yield from last_parts
        else:
            file.seek(0)
            yield from _split_into_parts(file, dialect)


def _read_chunks(file: BinaryIO, dialect: Dialect) -> Iterator[str]:
    """Yield decoded chunks that end on line boundaries, skipping the byte order mark and the first `skip_rows` lines."""

    def decode(data: bytes) -> str:
        if len(data) > MAX_BLOCK_BYTES:
            raise _oversized_block_error()
        text = data.decode(dialect.encoding)
        return (
            text
            if dialect.text_encoding == dialect.encoding
            else data.decode(dialect.text_encoding)
        )

    for line_no in range(dialect.skip_rows + 1):
        line = decode(file.readline(MAX_BLOCK_BYTES + 1))
        first_line = line if line_no else line.removeprefix("\N{BOM}")
    while chunk := first_line + decode(
        file.read(CHUNK_BYTES) + file.readline(MAX_BLOCK_BYTES + 1)
    ):
        yield chunk
        first_line = ""


def _split_into_parts(file: BinaryIO, dialect: Dialect) -> Iterator[tuple]:
    """Yield the blocks completed by each chunk. Every block but the file's last has exactly `block_records` records."""
    any_record_re = re.compile(dialect.record % "")
    blank_lines_re = re.compile(r"(?:\r?\n)*+")
    chunks = _read_chunks(file, dialect)
    buffer = ""
    header = None
    n_blocks = 0
    lookahead = next(chunks, "")
    for next_chunk in chain(chunks, [""]):
        buffer, lookahead = buffer + lookahead, next_chunk
        start = blank_lines_re.match(buffer).end()
        blocks = []
        if header is None and (match := any_record_re.match(buffer, start)):
            header = match[0]
            record = dialect.record % _count_delimiters(header, dialect)
            full_block_re, records_re = (
                re.compile(f"(?:{record}){n}+")
                for n in (f"{{{dialect.block_records}}}", "*")
            )
        while header and (match := full_block_re.match(buffer, start)):
            blocks.append(match[0])
            start = match.end()
        end = records_re.match(buffer, start).end() if header else start

        # Any unmatched text has either too many cells or an open quote that a later chunk may still close.
        if end < len(buffer) and (not lookahead or any_record_re.match(buffer, end)):
            # Consume the remaining chunks: a decoding error anywhere in the file takes precedence over this fault.
            deque(chunks, maxlen=0)
            raise _CsvReadError("malformed")
        buffer = buffer[start:]
        if len(buffer) > MAX_BLOCK_BYTES:
            raise _oversized_block_error()
        if buffer and not lookahead:
            blocks.append(buffer)
        if blocks:
            yield header, n_blocks, blocks, None
            n_blocks += len(blocks)


def _count_delimiters(record: str, dialect: Dialect) -> int:
    cell_re = re.compile(dialect.cell + re.escape(dialect.delimiter))
    count = 0
    start = 0
    while match := cell_re.match(record, start):
        count, start = count + 1, match.end()
    return count


def _oversized_block_error() -> _CsvReadError:
    return _CsvReadError(f"a block of records is larger than {MAX_BLOCK_BYTES} bytes")
