"""Tests for supplier text cleaning."""

import json
from datetime import date

import pytest
from pyspark.sql import Column

from stockyard.functions import text
from stockyard.operators.catalogue.normalize import specifications_json
from stockyard.presets.catalogue import FEEDS
from tests.support import make_df, table

SKU_CASES = {
    " erp-ab_cd__12 ": "AB-CD-12",
    "1\N{CYRILLIC SMALL LETTER ES}_x1": "X1",
    "1C_x1": "1C-X1",
    "OLD-ERP-7": "ERP-7",
    "ERP_7": "ERP-7",
    "ERP- 7": " 7",
    "x-ERP-7": "X-ERP-7",
    "007": "007",
    "NA": "NA",
    "maß-_-ıi": "MASS-II",
    "\x1c\N{NO-BREAK SPACE}a\nb\N{IDEOGRAPHIC SPACE}\t": "A\nB",
    "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    "_": "-",
    "ART-": None,
    " ": None,
    "": None,
    None: None,
}

NAME_CASES = {
    "  AXIAL   fan ": "Axial fan",
    "ЗАМОК IP65": "Замок Ip65",
    "220V AC/DC": "220v Ac/dc",
    "(ABC)": "(abc)",
    "O'NEIL-X": "O'neil-x",
    "eCo A": "eCo A",
    "GRÖßE GROẞ": "GRÖßE Groß",
    "KİLİT": "Ki\N{COMBINING DOT ABOVE}li\N{COMBINING DOT ABOVE}t",
    "İZ": "İz",
    "ΟΔΟΣ ΩΣ": "Οδος Ως",
    "\N{LATIN CAPITAL LETTER DZ WITH CARON}A": "\N{LATIN CAPITAL LETTER D WITH SMALL LETTER Z WITH CARON}a",
    "风扇FAN 120": "风扇fan 120",
    "AB\x1fCD\N{EM SPACE}EF\r\nGH\x85IJ": "Ab Cd Ef Gh Ij",
    "LONG " * 5000: " ".join(["Long"] * 5000),
    " \t": "",
    "": None,
    None: None,
}

CATEGORY_CASES = {
    "Fan grille": "вентиляторы",
    "решетки для вентиляторов": "вентиляторы",
    "Terminal block": "промышленная фурнитура",
    "Contactor": "уплотнители",
    "KONNEKTÖR": "промышленные разъемы",
    "x\nКабельный ВВОД": "кабельные вводы",
    "IZGARASI": "izgarasi",
    "Разъём": "разъём",
    " Relay\n": "relay",
    " ": "",
    "": "other",
    None: "other",
}


def apply_cleaner(spark, inputs, cleaned_col: Column) -> dict:
    return dict(
        make_df(spark, "raw string", [(value,) for value in inputs])
        .select("raw", cleaned_col)
        .collect()
    )


@pytest.mark.parametrize(
    "clean, cases",
    [
        (text.clean_sku, SKU_CASES),
        (text.clean_name, NAME_CASES),
        (text.clean_category, CATEGORY_CASES),
    ],
    ids=["skus", "names", "categories"],
)
def test_cleaners_return_expected_values(spark, clean, cases):
    assert apply_cleaner(spark, cases, clean("raw")) == cases


def test_category_keywords_are_configurable_and_matched_literally(spark):
    keywords = {"unused": (), "grilles": ("grille", "a.b"), "fans": ("fan",)}
    cases = {"Fan grille": "grilles", "fan": "fans", "A.B": "grilles", "axb": "axb"}
    assert apply_cleaner(spark, cases, text.clean_category("raw", keywords)) == cases


def test_specifications_serialize_non_empty_extra_fields_as_compact_json(spark):
    records = [
        {},
        {"warehouse": "A", "quantity": "5", "operation_type": ""},
        {"warehouse": ' "Склад"\\1\t\n/', "quantity": " ", "operation_type": "приход"},
    ]
    actual = (
        table(spark, "feed_rows", records)
        .select(specifications_json(FEEDS, date(2024, 3, 20)))
        .collect()
    )
    expected = [
        {key: value for key, value in row.items() if value}
        | {"load_date": "2024-03-20"}
        for row in records
    ]
    assert [row[0] for row in actual] == [
        json.dumps(row, ensure_ascii=False, separators=",:") for row in expected
    ]
