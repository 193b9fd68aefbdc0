"""Data warehouse presets: dimensions, reporting date range and house brand."""

from datetime import date

from stockyard.operators.warehouse.calendar import Calendar
from stockyard.operators.warehouse.dimensions import Dimension
from stockyard.presets.raw_tables import (
    RAW_CLIENTS,
    RAW_PRODUCTS,
    RAW_SUPPLIERS,
    RAW_WAREHOUSES,
)

HOUSE_BRAND = "ZUVRA"

CALENDAR = Calendar(date(2023, 1, 1), date(2024, 12, 31))

CLIENTS = Dimension("client", RAW_CLIENTS)
PRODUCTS = Dimension("product", RAW_PRODUCTS, distinct=False)
WAREHOUSES = Dimension("warehouse", RAW_WAREHOUSES)
SUPPLIERS = Dimension("supplier", RAW_SUPPLIERS)

DIMENSIONS = (CLIENTS, PRODUCTS, WAREHOUSES, SUPPLIERS)
