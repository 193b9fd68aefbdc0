"""Supplier feed definitions and the reference data used to normalize them."""

from stockyard.sources.layouts import CsvFormat, Feed

# Prefixes that accounting systems add to SKUs. The С in the first prefix is Cyrillic.
SKU_PREFIXES = ("1С_", "ERP-", "ART-", "OLD-")

# The six standard categories and their keywords, in priority order.
CATEGORY_KEYWORDS = {
    "вентиляторы": ("fan", "вентилятор", "ventilator"),
    "решетки для вентиляторов": ("grille", "решетка", "ızgarası"),
    "промышленная фурнитура": ("lock", "замок", "hinge", "петля"),
    "промышленные разъемы": ("connector", "разъем", "konnektör"),
    "уплотнители": ("seal", "уплотнитель", "conta"),
    "кабельные вводы": ("gland", "ввод"),
}

# Source folder, header mapping, constant columns and encoding for each of the six feeds.
FEEDS = (
    Feed(
        "turkish_factory",
        "raw/turkish_factory",
        headers={
            "sku": "URUN_KODU",
            "name": "URUN_ADI",
            "category": "KATEGORI",
            "subcategory": "ALT_KATEGORI",
            "material": "MALZEME",
            "country": "MENŞEİ",
        },
        constants={"manufacturer": "Zuvra Turkey"},
    ),
    Feed(
        "chinese_factory",
        "raw/chinese_factory",
        headers={
            "sku": "Product ID",
            "name": "产品名称 (Product Name)",
            "category": "Category/类别",
            "subcategory": "Subcategory/子类别",
            "material": "Material/材料",
            "manufacturer": "Manufacturer/制造商",
        },
        constants={"country": "China"},
        format=CsvFormat(encoding="utf-8-sig"),
    ),
    Feed(
        "russian_factory",
        "raw/russian_factory",
        headers={
            "sku": "Артикул",
            "name": "Наименование",
            "category": "Категория",
            "subcategory": "Подкатегория",
            "material": "Материал",
            "manufacturer": "Производитель",
        },
        constants={"country": "Russia"},
    ),
    Feed(
        "german_catalog",
        "raw/german_catalog",
        headers={
            "sku": "Artikelnummer",
            "name": "Bezeichnung",
            "category": "Kategorie",
            "subcategory": "Unterkategorie",
            "material": "Material",
            "manufacturer": "Hersteller",
            "country": "Land",
        },
    ),
    Feed(
        "commercial_price_list",
        "price_lists/commercial",
        headers={
            "sku": "Код товара",
            "name": "Наименование",
            "category": "Категория",
            "subcategory": "Подкатегория",
            "material": "Материал",
            "manufacturer": "Производитель",
            "country": "Страна",
        },
    ),
    Feed(
        "warehouse_movements",
        "erp/warehouse",
        headers={
            "sku": "Артикул",
            "name": "Наименование",
            "category": "Категория",
            "warehouse": "Склад",
            "quantity": "Количество",
            "operation_type": "ТипОперации",
        },
        format=CsvFormat(encoding="cp1251"),
    ),
)

MOVEMENTS_FEED = "warehouse_movements"
