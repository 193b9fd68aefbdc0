"""DuckDB SQL reference implementations of the supplier record queries.

DuckDB's case conversion maps characters one-to-one, so German and Turkish letters that expand to multiple
characters are replaced explicitly.
"""

from stockyard.presets.catalogue import CATEGORY_KEYWORDS

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _lower(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def _clean_sku_sql(expr: str) -> str:
    without_prefix = f"regexp_replace({_trim(expr)}, '^(1С_|ERP-|ART-|OLD-)', '', 'i')"
    return f"nullif(regexp_replace(replace(upper(replace({without_prefix}, 'ß', 'SS')), '_', '-'), '-+', '-', 'g'), '')"


_CLEAN_NAME_EXPR = rf"""CASE WHEN name <> '' THEN array_to_string(list_transform(
    regexp_split_to_array({_trim("name")}, '{_WHITESPACE_PATTERN}+'),
    lambda w: CASE WHEN length(w) > 1 AND regexp_matches(w, '\p{{Lu}}') AND NOT regexp_matches(w, '[\p{{Ll}}\p{{Lt}}]')
                   THEN w[1] || {_lower("w[2:]")} ELSE w END), ' ') END"""

_CATEGORY_WHEN_CLAUSES = " ".join(
    f"WHEN contains({_lower('category')}, '{keyword}') THEN '{standard_category}'"
    for standard_category, keywords in CATEGORY_KEYWORDS.items()
    for keyword in keywords
)

_SPECIFICATION_JSON_FIELDS = " || ".join(
    f"""CASE WHEN {field} <> '' THEN '"{field}":' || to_json({field}) || ',' ELSE '' END"""
    for field in ("warehouse", "quantity", "operation_type")
)

_CLEANED_CTE = f"""
WITH cleaned AS (
    SELECT *, {_clean_sku_sql("sku")} AS clean_sku, {_CLEAN_NAME_EXPR} AS clean_name, CASE {_CATEGORY_WHEN_CLAUSES} END AS rule_category,
           coalesce(rule_category, {_lower(_trim("nullif(category, '')"))}, 'other') AS clean_category,
           '{{' || {_SPECIFICATION_JSON_FIELDS} || '"load_date":"2024-03-20"}}' AS specifications
    FROM feed_rows),
counted AS (
    SELECT *, count(clean_sku) OVER same AS occurrences, row_no = min(row_no) OVER same AS kept
    FROM cleaned WINDOW same AS (PARTITION BY source_file, clean_sku)),
catalogue AS (
    SELECT clean_sku AS sku, clean_name AS name, clean_category AS category,
           coalesce(subcategory, '') AS subcategory, coalesce(material, '') AS material,
           CASE source_system WHEN 'turkish_factory' THEN 'Zuvra Turkey' ELSE coalesce(manufacturer, '') END
               AS manufacturer,
           CASE source_system WHEN 'chinese_factory' THEN 'China' WHEN 'russian_factory' THEN 'Russia'
                ELSE coalesce(country, '') END AS country,
           specifications, source_file, source_system, DATE '2024-03-20' AS load_date, feed_date
    FROM counted WHERE kept AND clean_sku IS NOT NULL)
"""

CLEAN_SKUS = f"{_CLEANED_CTE} SELECT source_file, row_no, clean_sku FROM cleaned"
CLEAN_NAMES = f"{_CLEANED_CTE} SELECT source_file, row_no, clean_name FROM cleaned"
SPECIFICATIONS = (
    f"{_CLEANED_CTE} SELECT source_file, row_no, specifications FROM cleaned"
)
NORMALIZED_RECORDS = f"{_CLEANED_CTE} SELECT * EXCLUDE (feed_date) FROM catalogue"

CLEAN_CATEGORIES = f"""{_CLEANED_CTE}
SELECT source_file, row_no, clean_category, rule_category IS NOT NULL AS matched FROM cleaned
"""

DUPLICATE_SKU_RECORDS = f"""{_CLEANED_CTE}
SELECT source_file, row_no, clean_sku, sku, name, kept FROM counted WHERE occurrences > 1
"""

DUPLICATE_SKUS = f"{_CLEANED_CTE} SELECT source_file, clean_sku, occurrences FROM counted WHERE occurrences > 1 AND kept"

FILE_QUALITY = f"""{_CLEANED_CTE}
SELECT 'load_20240320_120000' AS load_id, source_file, count(*) AS total_rows,
       count(DISTINCT clean_sku) AS unique_skus, count(*) FILTER (occurrences > 1) AS duplicates_found,
       count(*) FILTER (clean_sku IS NULL) AS null_skus, 0::BIGINT AS invalid_rows, DATE '2024-03-20' AS load_date
FROM counted GROUP BY source_file
"""

CURRENT_CATALOGUE = f"""{_CLEANED_CTE}
SELECT source_system, sku, name, category, manufacturer, country, source_file,
       min(feed_date) OVER article AS first_seen, max(feed_date) OVER article AS last_seen,
       count(*) OVER article AS file_count
FROM catalogue
WINDOW article AS (PARTITION BY source_system, sku)
QUALIFY row_number() OVER (PARTITION BY source_system, sku ORDER BY feed_date DESC, source_file DESC) = 1
"""

ARTICLE_CHANGES = f"""{_CLEANED_CTE},
fields AS (
    SELECT source_system, sku, feed_date, source_file, unnest(['name', 'category', 'manufacturer', 'country']) AS field,
           unnest([name, category, manufacturer, country]) AS value
    FROM (FROM catalogue QUALIFY source_file = max(source_file) OVER (PARTITION BY source_system, sku, feed_date)))
SELECT * EXCLUDE (value), lag(value) OVER days AS old_value, value AS new_value
FROM fields WINDOW days AS (PARTITION BY source_system, sku, field ORDER BY feed_date)
QUALIFY row_number() OVER days > 1 AND old_value IS DISTINCT FROM new_value
"""

CROSS_FEED_CONFLICTS = f"""{_CLEANED_CTE}
SELECT sku, count(DISTINCT source_system) AS feed_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT category) FILTER (category NOT IN ('', 'other')) AS category_count,
       count(DISTINCT nullif(manufacturer, '')) AS manufacturer_count,
       count(DISTINCT nullif(country, '')) AS country_count,
       greatest(category_count, manufacturer_count, country_count) > 1 AS conflicting
FROM catalogue GROUP BY sku HAVING feed_count > 1
"""

PRODUCT_MATCHES = f"""{_CLEANED_CTE},
offered AS (
    SELECT clean_sku AS sku, count(DISTINCT source_system) AS feeds FROM cleaned GROUP BY clean_sku),
listed AS (
    SELECT {_clean_sku_sql("product_code")} AS sku, count(DISTINCT product_code) AS codes, count(raw_id) AS lines,
           sum(amount) AS amount
    FROM (SELECT DISTINCT product_code FROM raw_products) LEFT JOIN raw_sales USING (product_code)
    GROUP BY 1)
SELECT sku, CASE WHEN codes IS NULL THEN 'catalogue_only' WHEN feeds IS NULL THEN 'master_only' ELSE 'both' END
           AS status,
       coalesce(feeds, 0) AS feed_count, coalesce(codes, 0) AS code_count, coalesce(lines, 0) AS sales_lines,
       coalesce(amount, 0) AS sales_amount
FROM offered FULL JOIN listed USING (sku) WHERE sku IS NOT NULL
"""

MOVEMENT_TOTALS = rf"""{_CLEANED_CTE},
movements AS (
    SELECT *, CASE WHEN regexp_full_match(quantity, '-?[0-9]{{1,11}}(\.[0-9]{{1,4}})?')
                   THEN quantity::DECIMAL(15, 4) END AS moved
    FROM cleaned WHERE source_system = 'warehouse_movements' AND clean_sku IS NOT NULL)
SELECT clean_sku, coalesce(warehouse, '') AS warehouse, coalesce(operation_type, '') AS operation_type,
       count(*) AS movement_count, coalesce(sum(moved), 0) AS total_quantity,
       count(*) - count(moved) AS bad_quantities
FROM movements GROUP BY 1, 2, 3
"""

EXACT_UNIQUE_SKUS = f"""{_CLEANED_CTE}
SELECT CASE WHEN feed_date IS NOT NULL THEN 'day' WHEN source_system IS NOT NULL THEN 'feed' ELSE 'all' END AS level,
       source_system, feed_date, count(*) AS row_count, count(DISTINCT clean_sku) AS unique_skus
FROM cleaned WHERE clean_sku IS NOT NULL
GROUP BY ROLLUP (source_system, feed_date) HAVING count(*) > 0
"""

SKUS_AND_NAMES = f"{_CLEANED_CTE} SELECT DISTINCT clean_sku, {_lower('clean_name')} FROM cleaned WHERE clean_sku NOT NULL"

LABELLED_RECORDS = f"""{_CLEANED_CTE}
SELECT source_file, row_no,
       CASE WHEN rule_category IS NULL THEN 'unlabelled' WHEN row_no % 5 = 0 THEN 'test' ELSE 'train' END AS split,
       rule_category
FROM cleaned WHERE clean_name <> ''
"""
