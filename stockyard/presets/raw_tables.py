"""Schemas of the six raw tables: source system tags and the columns, types and constraints of each extract."""

from stockyard.sources.layouts import RawColumn, RawTable

RAW_SALES = RawTable(
    "raw_sales",
    "1C",
    (
        RawColumn("doc_id", max_length=100),
        RawColumn("doc_date", "date"),
        RawColumn("client_code", max_length=100),
        RawColumn("client_name"),
        RawColumn("product_code", max_length=100),
        RawColumn("product_name"),
        RawColumn("warehouse_code", max_length=100),
        RawColumn("quantity", "decimal(15,4)"),
        RawColumn("price", "decimal(15,4)"),
        RawColumn("amount", "decimal(18,4)"),
    ),
)

RAW_CLIENTS = RawTable(
    "raw_clients_crm",
    "CRM",
    (
        RawColumn("client_code", max_length=100),
        RawColumn("client_name"),
        RawColumn("region"),
        RawColumn("segment"),
        RawColumn("email"),
    ),
)

RAW_WAREHOUSES = RawTable(
    "raw_warehouses_excel",
    "EXCEL",
    (
        RawColumn("warehouse_code", max_length=100),
        RawColumn("warehouse_name"),
        RawColumn("city"),
        RawColumn("country"),
        RawColumn("warehouse_type"),
    ),
)

RAW_PRODUCTS = RawTable(
    "raw_products",
    "NOMENCLATURE",
    (
        RawColumn("product_code", max_length=100, required=True),
        RawColumn("product_name"),
        RawColumn("category"),
        RawColumn("brand"),
        RawColumn("analog_eu_brand"),
        RawColumn("technical_params"),
        RawColumn("country_of_prod"),
    ),
)

RAW_SUPPLIERS = RawTable(
    "raw_suppliers",
    "SUPPLIERS",
    (
        RawColumn("supplier_code", required=True),
        RawColumn("supplier_name"),
        RawColumn("country"),
        RawColumn("city"),
    ),
)

RAW_PURCHASES = RawTable(
    "raw_purchases",
    "PURCHASES",
    (
        RawColumn("purchase_doc"),
        RawColumn("doc_date", "date"),
        RawColumn("supplier_code"),
        RawColumn("product_code"),
        RawColumn("warehouse_code"),
        RawColumn("quantity", "decimal(15,4)"),
        RawColumn("price", "decimal(15,4)"),
        RawColumn("amount", "decimal(22,4)"),
    ),
)

RAW_TABLES = (
    RAW_SALES,
    RAW_CLIENTS,
    RAW_WAREHOUSES,
    RAW_PRODUCTS,
    RAW_SUPPLIERS,
    RAW_PURCHASES,
)
