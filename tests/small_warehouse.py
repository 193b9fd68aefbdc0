"""Warehouse test data small enough to verify by hand. Codes ending in 9 are orphan keys; H is the house brand."""

from datetime import date
from decimal import Decimal

from stockyard.operators.warehouse.calendar import Calendar
from tests.support import InMemoryTables, table

CALENDAR_2024 = Calendar(date(2024, 1, 1), date(2024, 12, 31))
FIFTH = date(2024, 1, 5)
TENTH = date(2024, 1, 10)
TWENTIETH = date(2024, 1, 20)


def _make_measures(*values) -> dict:
    return {
        name: v if v is None else Decimal(v)
        for name, v in zip(("quantity", "price", "amount"), values)
    }


def make_sale(day, client, product, warehouse, *measures, **more) -> dict:
    codes = {
        "client_code": client,
        "product_code": product,
        "warehouse_code": warehouse,
    }
    return {"doc_date": day} | codes | _make_measures(*measures) | more


def make_purchase(supplier, product, *measures, day=FIFTH) -> dict:
    codes = {"supplier_code": supplier, "product_code": product, "warehouse_code": "W1"}
    return {"doc_date": day} | codes | _make_measures(*measures)


RECORDS = {
    "raw_clients_crm": [{"client_code": code} for code in ("C1", "C1", "C2", "C3")],
    "raw_products": [
        {"product_code": code, "brand": brand}
        for code, brand in (("P1", "H"), ("P2", "X"), ("P3", None), ("P4", "X"))
    ],
    "raw_warehouses_excel": [{"warehouse_code": "W1"}],
    "raw_suppliers": [{"supplier_code": "V1"}],
    "raw_sales": [
        make_sale(TENTH, "C1", "P1", "W1", 2, 100, 200),
        make_sale(TENTH, "C1", "P1", "W1", 1, 130, 130),
        make_sale(TWENTIETH, "C1", "P2", "W1", 5, 10, 50),
        make_sale(TWENTIETH, "C1", "P3", "W9", 1, 7, 7),
        make_sale(TWENTIETH, "C9", "P1", "W1", 1, 70, 70),
        make_sale(TWENTIETH, "C2", "P9", "W1", 1, 5, 5),
        make_sale(None, "C2", "P2", "W1", 1, 20, 20),
    ],
    "raw_purchases": [
        make_purchase("V1", "P1", 10, 60, 600),
        make_purchase("V1", "P1", 5, 80, 400),
        make_purchase("V1", "P4", 1, 9, 9),
        make_purchase("V9", "P2", 1, 4, 4),
    ],
}


def make_raw_tables(spark, **overrides: list[dict]) -> InMemoryTables:
    return InMemoryTables(
        {
            name: table(spark, name, records)
            for name, records in (RECORDS | overrides).items()
        }
    )


def make_extract_files() -> dict[str, str]:
    """Return `RECORDS` as CSV extracts, indexed by object key."""

    def to_csv(records: list[dict]) -> str:
        lines = [records[0].keys(), *(record.values() for record in records)]
        return "".join(
            ",".join("" if cell is None else str(cell) for cell in line) + "\n"
            for line in lines
        )

    return {
        f"extracts/january/{name}.csv": to_csv(records)
        for name, records in RECORDS.items()
    }
