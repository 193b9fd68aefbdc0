"""Layout definitions for incoming files: CSV dialects, raw table extracts and supplier feeds."""

import codecs
from collections.abc import Mapping
from dataclasses import dataclass, field


def get_code_page(encoding: str) -> dict[int, str] | None:
    """Return the byte-to-character map for the non-ASCII bytes of a single-byte encoding, or None for UTF-8."""
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return None
    chars = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    if chars[:128] != list(map(chr, range(128))) or not all(chars):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return {
        byte: chars[byte]
        for byte in range(128, 256)
        if chars[byte] != "\N{REPLACEMENT CHARACTER}"
    }


@dataclass(frozen=True)
class CsvFormat:
    """Options for decoding and parsing a CSV file.

    `encoding` is UTF-8 or a single-byte code page such as cp1251. `skip_rows` is the number of lines to skip
    before the header.
    """

    encoding: str = "utf-8"
    delimiter: str = ","
    skip_rows: int = 0

    def __post_init__(self):
        get_code_page(self.encoding)
        if (
            len(self.delimiter) != 1
            or not self.delimiter.isascii()
            or self.delimiter in '"\r\n'
        ):
            raise ValueError(
                f"A delimiter is one ASCII character, not a quote or line end: {self.delimiter!r}"
            )
        if self.skip_rows < 0:
            raise ValueError("skip_rows cannot be negative")


@dataclass(frozen=True)
class RawColumn:
    """A column definition for an extract. `type` is `string`, `date` or `decimal(p,s)`."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class RawTable:
    """A raw-layer table definition and the source system that exports it."""

    name: str
    source_system: str
    columns: tuple[RawColumn, ...]

    @property
    def schema(self) -> str:
        columns_ddl = ", ".join(
            f"{column.name} {column.type}" for column in self.columns
        )
        return f"raw_id bigint, {columns_ddl}, source_system string, load_dttm timestamp_ntz"


@dataclass(frozen=True)
class Feed:
    """A supplier feed definition: its key prefix, field-to-header mapping, constant fields and CSV format."""

    name: str
    prefix: str
    headers: Mapping[str, str]
    constants: Mapping[str, str] = field(default_factory=dict)
    format: CsvFormat = CsvFormat()
