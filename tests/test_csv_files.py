"""Splitting files into records. All broken files here are made up for the tests."""

import csv
import io
import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.sources import csv_chunks
from stockyard.sources.csv_files import (
    RECORDS_PER_BLOCK,
    FileFormats,
    open_files,
    read_records,
)
from stockyard.sources.exports import export_csv
from stockyard.sources.layouts import CsvFormat
from tests import by_hand
from tests.support import make_df


@pytest.fixture(params=["packed", "bucket", "bucket in small chunks"])
def split(spark, request, tmp_path, monkeypatch) -> Callable:
    """Return a function that runs `parse_cells_or_faults` on files with the given contents."""

    def parse(contents: list[bytes], csv_format: CsvFormat = CsvFormat()) -> list:
        files_df = make_df(
            spark,
            "object_key string, content binary",
            [(str(n), c) for n, c in enumerate(contents)],
        )
        if request.param != "packed":
            for index, content in enumerate(contents):
                (tmp_path / str(index)).write_bytes(content)
            files_df = files_df.select(
                "object_key", F.lit(str(tmp_path)).alias("bucket")
            )
        if request.param == "bucket in small chunks":
            monkeypatch.setattr(
                csv_chunks, "CHUNK_BYTES", 1 + max(map(len, contents)) // 100
            )
        return parse_cells_or_faults(files_df, csv_format)

    return parse


def parse_cells_or_faults(files_df: DataFrame, csv_format: CsvFormat) -> list:
    """Return each file's parse error or, if it has none, its values for columns `a` and `b`."""
    formats = FileFormats("object_key", {"any": csv_format})
    results_by_key = {}
    records_df = read_records(
        open_files(files_df, formats).withColumn("wanted", F.lit(["a", "b"])), formats
    )
    for record in sorted(
        records_df.collect(), key=lambda record: (int(record.object_key), record.row_no)
    ):
        if record.row_no == 0:
            results_by_key[record.object_key] = record.fault or []
        else:
            results_by_key[record.object_key].append(record.cells)
            assert record.row_no == len(results_by_key[record.object_key])
    return list(results_by_key.values())


def test_handles_edge_case_files(split):
    cases = {
        b"b,a\n1,2": [["2", "1"]],
        b"\xef\xbb\xbf\r\n\na,b\r\n\r\n007,NA\r\n\n": [["007", "NA"]],
        b'"a",b\n"x,""y""\n\nz", \\\n': [['x,"y"\n\nz', " \\"]],
        b'a,b\n5" fan,""\nshort\n,\n""\n \n': [
            ['5" fan', ""],
            ["short", ""],
            ["", ""],
            ["", ""],
            [" ", ""],
        ],
        b"a,c,a\n1,2,3\n": [["1", None]],
        b'a,b\n"Zuvra" fan,"x,""y""" 5" z\n': [["Zuvra fan", 'x,"y" 5" z']],
        b'a,b\n"closed" text,"': "malformed",
        b"a,b\n": [],
        b"": "empty",
        b"\xef\xbb\xbf\n\r\n": "empty",
        b"a,b\n\xff,1\n": "undecodable",
        b"a,b\n1,2,3\n4,5\n6,7\n\xff": "undecodable",
        b'a,b\n1,"open\n2,3\n': "malformed",
        b'"a,b\n1,2\n': "malformed",
        b"a,b\n1,2\n1,2,\n": "malformed",
    }
    assert dict(zip(cases, split(list(cases)), strict=True)) == cases


def test_custom_encoding_delimiter_and_skip_rows(split):
    contents = [
        'Отчёт "за март\n\nb|a\n"ё|№"|Я,1\n'.encode("cp1251"),
        b"\n\na|b\n\x98|1\n",
        b"only a title\n",
    ]
    assert split(contents, CsvFormat("cp1251", "|", skip_rows=2)) == [
        [["Я,1", "ё|№"]],
        "undecodable",
        "empty",
    ]


def test_preserves_record_order_across_blocks(split):
    records = [
        [str(n), "two\nlines" if n % 7 == 0 else ""]
        for n in range(2 * RECORDS_PER_BLOCK + 5)
    ]
    records[RECORDS_PER_BLOCK][1] = 'a "long" text,' * 20_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b"], *records])
    content = buffer.getvalue().encode()
    assert split([content, content + b"1,2,3\n"]) == [records, "malformed"]


def test_matches_stdlib_csv_parser_on_random_files(split):
    rng = random.Random(1)
    tokens = ["x", "я", ",", ",", '"', '""', '"q"', "\n", "\n", "\r\n", " ", "\\"]
    contents = [
        ("a,b,c\n" + "".join(rng.choices(tokens, k=rng.randrange(12)))).encode()
        for _ in range(2000)
    ]
    expected = [
        error or [record[:2] for record in records]
        for error, _, records in map(by_hand.split_csv, contents)
    ]
    assert split(contents) == expected


@pytest.mark.parametrize(
    "settings",
    [
        {"delimiter": '"'},
        {"delimiter": ";;"},
        {"skip_rows": -1},
        {"encoding": "utf-16"},
        {"encoding": "gbk"},
    ],
)
def test_rejects_invalid_formats(settings):
    with pytest.raises(ValueError):
        CsvFormat(**settings)


def test_csv_export_round_trip_preserves_text(spark, tmp_path):
    values = [
        ['say "hi", \\"ok\\"', " two\nlines "],
        ["风扇 ё", ""],
        ["#1", "back\\"],
        ["cr\r\nlf", "\t"],
    ]
    export_csv(
        make_df(spark, "a string, b string", map(tuple, values)), str(tmp_path / "out")
    )
    parsed_files = [
        by_hand.split_csv(path.read_bytes())
        for path in Path(tmp_path / "out").glob("*.csv")
    ]
    assert all(header == ["a", "b"] for _, header, _ in parsed_files)
    assert sorted(
        record for *_, records in parsed_files for record in records
    ) == sorted(values)
