"""Reference implementations of the warehouse queries in DuckDB SQL. Surrogate keys are omitted from the results."""

_LOAD_DTTM_COLUMN = "TIMESTAMP '2024-03-20 12:00:00' AS load_dttm"
_VALIDITY_COLUMNS = f"DATE '2024-03-20' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current, {_LOAD_DTTM_COLUMN}"
_IN_CALENDAR = "BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"


def _sum_or_zero_sql(expression: str) -> str:
    return f"coalesce(sum({expression}), 0)::DECIMAL(38, 4)"


def _decimal_divide_sql(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Return SQL for decimal division, rounded half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    numerator = f"(({dividend}) * 10000)::HUGEINT"
    denominator = f"nullif((({divisor}) * 10000)::HUGEINT, 0)"
    unscaled = f"sign({numerator}) * ((2 * abs({numerator}) * {10**scale} + {denominator}) // (2 * {denominator}))"
    return f"(({unscaled})::DECIMAL(38, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


_STAR_SCHEMA_CTE = f"""
WITH clients AS MATERIALIZED (
    SELECT row_number() OVER () AS client_id, *
    FROM (SELECT DISTINCT client_code, client_name, region, segment, email FROM raw_clients_crm)),
products AS (SELECT raw_id AS product_id, * EXCLUDE (source_system, load_dttm) FROM raw_products),
warehouses AS (SELECT DISTINCT warehouse_code, warehouse_name, city, country, warehouse_type
               FROM raw_warehouses_excel),
suppliers AS (SELECT DISTINCT supplier_code, supplier_name, country, city FROM raw_suppliers),
sales AS (
    SELECT s.raw_id, s.doc_id, s.doc_date, s.quantity, s.price, s.amount, s.load_dttm AS loaded_at,
           CASE WHEN s.doc_date {_IN_CALENDAR} THEN s.doc_date ELSE DATE '9999-12-31' END AS date_id,
           c.*, p.* EXCLUDE (raw_id), w.*
    FROM raw_sales s
    LEFT JOIN clients c ON c.client_code = s.client_code
    LEFT JOIN products p ON p.product_code = s.product_code
    LEFT JOIN warehouses w ON w.warehouse_code = s.warehouse_code),
purchases AS (
    SELECT b.*, p.product_id
    FROM raw_purchases b
    JOIN suppliers v ON v.supplier_code = b.supplier_code
    JOIN products p ON p.product_code = b.product_code
    JOIN warehouses w ON w.warehouse_code = b.warehouse_code)
"""

CLIENT_MEMBERS = (
    f"{_STAR_SCHEMA_CTE} SELECT * EXCLUDE (client_id), {_VALIDITY_COLUMNS} FROM clients"
)
PRODUCT_MEMBERS = f"{_STAR_SCHEMA_CTE} SELECT * EXCLUDE (product_id), {_VALIDITY_COLUMNS} FROM products"
WAREHOUSE_MEMBERS = f"{_STAR_SCHEMA_CTE} SELECT *, {_VALIDITY_COLUMNS} FROM warehouses"
SUPPLIER_MEMBERS = f"{_STAR_SCHEMA_CTE} SELECT *, {_VALIDITY_COLUMNS} FROM suppliers"

LINES_PER_CALENDAR_DAY = """
SELECT d::DATE AS date_id, year(d)::INT AS year, month(d)::INT AS month, count(raw_id) AS line_count
FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(d)
LEFT JOIN raw_sales ON doc_date = d::DATE
GROUP BY d
"""

SALES_FACTS = f"""{_STAR_SCHEMA_CTE}
SELECT raw_id, date_id, client_code, product_code, warehouse_code, quantity, price, amount,
       'sale' AS doc_type, doc_id, {_LOAD_DTTM_COLUMN}
FROM sales
"""

PURCHASE_FACTS = f"""{_STAR_SCHEMA_CTE}
SELECT raw_id, doc_date AS purchase_date, supplier_code, product_code, warehouse_code,
       quantity, price, amount, {_LOAD_DTTM_COLUMN}
FROM purchases
"""

DAILY_SALES_AFTER_REPLACEMENTS = f"""{_STAR_SCHEMA_CTE}
SELECT date_id, count(*) AS row_count, sum(quantity) AS total_quantity, sum(amount) AS total_amount
FROM sales
WHERE date_id <> DATE '2024-02-26'
  AND (loaded_at < TIMESTAMP '2024-03-01' OR date_id IN (DATE '2024-02-27', DATE '2024-03-20'))
GROUP BY date_id
"""

STAR_SCHEMA_SIZES = f"""{_STAR_SCHEMA_CTE}
SELECT 'fact_sales' AS table_name, count(*) AS row_count,
       sum(quantity) AS total_quantity, sum(amount) AS total_amount,
       count(*) FILTER (client_id IS NULL OR product_id IS NULL OR warehouse_code IS NULL) AS unmatched_rows,
       count(*) FILTER (date_id = DATE '9999-12-31') AS undated_rows
FROM sales
UNION ALL SELECT 'fact_purchases', count(*), sum(quantity), sum(amount), 0, 0 FROM purchases
UNION ALL SELECT 'dim_clients', count(*), NULL, NULL, 0, 0 FROM clients
UNION ALL SELECT 'dim_products', count(*), NULL, NULL, 0, 0 FROM products
UNION ALL SELECT 'dim_warehouses', count(*), NULL, NULL, 0, 0 FROM warehouses
UNION ALL SELECT 'dim_suppliers', count(*), NULL, NULL, 0, 0 FROM suppliers
"""

SALES_BY_BRAND = f"""{_STAR_SCHEMA_CTE}
SELECT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month,
       brand, category, country_of_prod, analog_eu_brand, region, segment,
       sum(quantity) AS total_quantity, sum(amount) AS total_amount,
       {_decimal_divide_sql("sum(price)", "count(price)", 18, 2)} AS avg_price, {_LOAD_DTTM_COLUMN}
FROM sales
WHERE client_id IS NOT NULL AND product_id IS NOT NULL AND date_id {_IN_CALENDAR}
GROUP BY date_id, brand, category, country_of_prod, analog_eu_brand, region, segment
"""

REFRESHED_SALES_BY_BRAND = f"""
SELECT * REPLACE (
    CASE WHEN date_id IN (SELECT doc_date FROM raw_sales s WHERE s.load_dttm >= TIMESTAMP '2024-03-01')
         THEN load_dttm ELSE TIMESTAMP '2024-03-01' END AS load_dttm)
FROM ({SALES_BY_BRAND})
"""

SALES_BY_WAREHOUSE = f"""{_STAR_SCHEMA_CTE}
SELECT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month,
       warehouse_code, warehouse_name, city, country,
       sum(quantity) AS total_quantity, sum(amount) AS total_amount, count(*) AS total_orders, {_LOAD_DTTM_COLUMN}
FROM sales
WHERE warehouse_code IS NOT NULL AND date_id {_IN_CALENDAR}
GROUP BY date_id, warehouse_code, warehouse_name, city, country
"""

SALES_BY_WAREHOUSE_WITHOUT_LOAD_DTTM = (
    f"SELECT * EXCLUDE (load_dttm) FROM ({SALES_BY_WAREHOUSE})"
)

CLIENT_PERFORMANCE = f"""{_STAR_SCHEMA_CTE}
SELECT c.client_code, c.client_name, c.region, c.segment, count(s.raw_id) AS total_orders,
       min(date_id) AS first_order_date, max(date_id) AS last_order_date,
       {_sum_or_zero_sql("amount")} AS lifetime_value,
       {_sum_or_zero_sql("CASE WHEN brand = 'ZUVRA' THEN amount END")} AS house_brand_amount,
       {_sum_or_zero_sql("CASE WHEN brand <> 'ZUVRA' THEN amount END")} AS other_brand_amount,
       (max(date_id) - min(date_id))::INT AS days_between_first_last, {_LOAD_DTTM_COLUMN}
FROM clients c LEFT JOIN (FROM sales WHERE product_id IS NOT NULL) s ON s.client_id = c.client_id
GROUP BY c.client_id, c.client_code, c.client_name, c.region, c.segment
"""

_PRODUCT_TOTALS = f"""
    SELECT product_id, {_decimal_divide_sql("sum(price)", "count(price)", 19, 8)} AS mean_price,
           sum(amount) AS amount, sum(quantity) AS quantity"""

MARGIN_BY_PRODUCT = f"""{_STAR_SCHEMA_CTE}
SELECT product_code, product_name, brand, category, country_of_prod,
       coalesce(s.mean_price, 0) AS avg_sales_price, coalesce(b.mean_price, 0) AS avg_purchase_price,
       avg_sales_price - avg_purchase_price AS avg_margin_per_unit,
       coalesce(s.amount, 0) AS total_sales_amount, coalesce(b.amount, 0) AS total_purchase_amount,
       coalesce(s.quantity, 0) AS total_sales_quantity, coalesce(b.quantity, 0) AS total_purchase_quantity,
       {_LOAD_DTTM_COLUMN}
FROM products
LEFT JOIN ({_PRODUCT_TOTALS} FROM sales GROUP BY product_id) s USING (product_id)
LEFT JOIN ({_PRODUCT_TOTALS} FROM purchases GROUP BY product_id) b USING (product_id)
"""

MARGIN_BY_CLIENT_AND_BRAND = f"""{_STAR_SCHEMA_CTE}
SELECT client_code, client_name, region, segment, brand,
       {_sum_or_zero_sql("s.amount")} AS total_sales_amount, {_sum_or_zero_sql("b.amount")} AS total_purchase_amount,
       {_sum_or_zero_sql("s.amount - b.amount")} AS total_margin,
       CASE WHEN sum(s.amount) > 0 THEN {_decimal_divide_sql("sum(s.amount) - sum(b.amount)", "sum(s.amount)", 38, 6)}
            ELSE 0 END AS avg_margin_per_sale,
       {_LOAD_DTTM_COLUMN}
FROM sales s JOIN purchases b USING (product_id)
WHERE client_id IS NOT NULL
GROUP BY client_id, client_code, client_name, region, segment, brand
"""

MART_TOTALS = f"""
SELECT 'sales_brand_mart' AS mart, count(*) AS row_count, sum(total_amount) AS sales_amount,
       NULL::DECIMAL(38, 4) AS purchase_amount
FROM ({SALES_BY_BRAND})
UNION ALL SELECT 'sales_warehouse_mart', count(*), sum(total_amount), NULL FROM ({SALES_BY_WAREHOUSE})
UNION ALL SELECT 'client_performance_mart', count(*), sum(lifetime_value), NULL FROM ({CLIENT_PERFORMANCE})
UNION ALL SELECT 'margin_by_product_mart', count(*), sum(total_sales_amount), sum(total_purchase_amount)
FROM ({MARGIN_BY_PRODUCT})
UNION ALL SELECT 'margin_by_client_brand_mart', count(*), sum(total_sales_amount), sum(total_purchase_amount)
FROM ({MARGIN_BY_CLIENT_AND_BRAND})
"""

CLIENT_VERSIONS = """
WITH daily AS (
    SELECT *, load_dttm::DATE AS valid_from, [client_name, region, segment, email] AS details
    FROM raw_clients_crm WHERE client_code IS NOT NULL
    QUALIFY raw_id = max(raw_id) OVER (PARTITION BY client_code, load_dttm::DATE)),
versions AS (
    FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY client_code ORDER BY valid_from))
SELECT client_code, valid_from, coalesce(lead(valid_from) OVER later - 1, DATE '9999-12-31') AS valid_to,
       lead(valid_from) OVER later IS NULL AS is_current, client_name, region, segment, email
FROM versions WINDOW later AS (PARTITION BY client_code ORDER BY valid_from)
"""

_PRODUCT_ATTRIBUTE_COLUMNS = (
    "product_name, category, brand, analog_eu_brand, technical_params, country_of_prod"
)
_QUALIFY_LATEST_PRODUCT = "QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY load_dttm DESC, raw_id DESC) = 1"

PRODUCT_CHANGES = f"""
WITH earlier AS (
    SELECT product_code, [{_PRODUCT_ATTRIBUTE_COLUMNS}] AS details
    FROM raw_products WHERE load_dttm < TIMESTAMP '2023-07-01' {_QUALIFY_LATEST_PRODUCT})
SELECT product_code, {_PRODUCT_ATTRIBUTE_COLUMNS},
       CASE WHEN details IS NULL THEN 'inserted'
            WHEN details IS DISTINCT FROM [{_PRODUCT_ATTRIBUTE_COLUMNS}] THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (FROM raw_products {_QUALIFY_LATEST_PRODUCT}) LEFT JOIN earlier USING (product_code)
"""

_CODE_USAGE_CTE = f"""{_STAR_SCHEMA_CTE},
used(source_table, dimension, code, amount, doc_date) AS (
    SELECT 'raw_sales', 'client', client_code, amount, doc_date FROM raw_sales
    UNION ALL SELECT 'raw_sales', 'product', product_code, amount, doc_date FROM raw_sales
    UNION ALL SELECT 'raw_sales', 'warehouse', warehouse_code, amount, doc_date FROM raw_sales
    UNION ALL SELECT 'raw_purchases', 'supplier', supplier_code, amount, doc_date FROM raw_purchases
    UNION ALL SELECT 'raw_purchases', 'product', product_code, amount, doc_date FROM raw_purchases
    UNION ALL SELECT 'raw_purchases', 'warehouse', warehouse_code, amount, doc_date FROM raw_purchases),
known(dimension, code) AS (
    SELECT 'client', client_code FROM clients
    UNION ALL SELECT 'product', product_code FROM products
    UNION ALL SELECT 'warehouse', warehouse_code FROM warehouses
    UNION ALL SELECT 'supplier', supplier_code FROM suppliers)
"""

UNMATCHED_CODES = f"""{_CODE_USAGE_CTE}
SELECT source_table, dimension, code, count(*) AS line_count, {_sum_or_zero_sql("amount")} AS total_amount,
       min(doc_date) AS first_date, max(doc_date) AS last_date
FROM used ANTI JOIN known USING (dimension, code)
GROUP BY source_table, dimension, code
"""

DUPLICATE_CODES = f"""{_CODE_USAGE_CTE}
SELECT dimension, code, member_count,
       count(*) FILTER (source_table = 'raw_sales') AS sales_lines,
       count(*) FILTER (source_table = 'raw_purchases') AS purchase_lines,
       (member_count - 1) * count(source_table) AS extra_rows
FROM (SELECT *, count(*) AS member_count FROM known WHERE code IS NOT NULL GROUP BY dimension, code)
LEFT JOIN used USING (dimension, code)
WHERE member_count > 1
GROUP BY dimension, code, member_count
"""

SALES_RECONCILIATION = f"""{_STAR_SCHEMA_CTE},
lines AS (
    SELECT date_trunc('month', doc_date)::DATE AS month_start, count(*) AS raw_lines,
           {_sum_or_zero_sql("amount")} AS raw_amount
    FROM raw_sales GROUP BY 1),
fates AS (
    SELECT *, CASE WHEN date_id = DATE '9999-12-31' THEN 'undated' WHEN product_id IS NULL THEN 'product'
                   WHEN client_id IS NULL THEN 'client' ELSE 'mart' END AS fate
    FROM sales),
facts AS (
    SELECT date_trunc('month', doc_date)::DATE AS fact_month, {_sum_or_zero_sql("amount")} AS fact_amount,
           {_sum_or_zero_sql("CASE fate WHEN 'undated' THEN amount END")} AS undated_amount,
           {_sum_or_zero_sql("CASE fate WHEN 'product' THEN amount END")} AS unknown_product_amount,
           {_sum_or_zero_sql("CASE fate WHEN 'client' THEN amount END")} AS unknown_client_amount,
           {_sum_or_zero_sql("CASE fate WHEN 'mart' THEN amount END")} AS mart_amount
    FROM fates GROUP BY 1)
SELECT lines.*, fact_amount - raw_amount AS fanout_amount, facts.* EXCLUDE (fact_month)
FROM lines JOIN facts ON month_start IS NOT DISTINCT FROM fact_month
"""

HOUSE_BRAND_SHARE = f"""
WITH monthly AS (
    SELECT year, month, region, segment, {_sum_or_zero_sql("m.total_amount")} AS total_amount,
           {_sum_or_zero_sql("CASE WHEN brand = 'ZUVRA' THEN m.total_amount END")} AS house_amount,
           {_sum_or_zero_sql("CASE WHEN brand <> 'ZUVRA' THEN m.total_amount END")} AS other_amount,
           {_sum_or_zero_sql("CASE WHEN brand = 'ZUVRA' AND analog_eu_brand IS NOT NULL THEN m.total_amount END")}
               AS analogue_amount
    FROM ({SALES_BY_BRAND}) m GROUP BY year, month, region, segment),
shares AS (
    SELECT *, CASE WHEN total_amount > 0 THEN house_amount::DOUBLE / total_amount::DOUBLE END AS house_share
    FROM monthly)
SELECT a.*, b.house_share AS previous_share
FROM shares a LEFT JOIN shares b
  ON a.region IS NOT DISTINCT FROM b.region AND a.segment IS NOT DISTINCT FROM b.segment
 AND a.year * 12 + a.month = b.year * 12 + b.month + 1
"""

EXACT_BRAND_REACH = f"""
SELECT brand, date_trunc('month', doc_date)::DATE AS month_start, count(*) AS line_count,
       count(DISTINCT client_code) AS client_count, count(DISTINCT doc_id) AS document_count
FROM raw_sales JOIN (SELECT DISTINCT product_code, brand FROM raw_products) USING (product_code)
WHERE doc_date {_IN_CALENDAR}
GROUP BY 1, 2
"""

_REQUIRED_COLUMNS_NOT_NULL = (
    "product_code IS NOT NULL AND doc_date IS NOT NULL AND quantity IS NOT NULL"
)

MARGIN_AT_AVERAGE_COST = f"""
WITH costed AS (
    SELECT s.product_code, s.doc_date, s.quantity, s.amount,
           CASE WHEN sum(b.quantity) > 0 THEN {_decimal_divide_sql("sum(b.amount)", "sum(b.quantity)", 23, 4)} END
               AS unit_cost
    FROM (FROM raw_sales WHERE {_REQUIRED_COLUMNS_NOT_NULL} AND amount IS NOT NULL) s
    LEFT JOIN (FROM raw_purchases WHERE {_REQUIRED_COLUMNS_NOT_NULL} AND amount IS NOT NULL) b
      ON b.product_code = s.product_code AND b.doc_date <= s.doc_date
    GROUP BY s.raw_id, s.product_code, s.doc_date, s.quantity, s.amount)
SELECT product_code, date_trunc('month', doc_date)::DATE AS month_start, count(*) AS line_count,
       count(*) - count(unit_cost) AS uncosted_lines,
       {_sum_or_zero_sql("CASE WHEN unit_cost IS NOT NULL THEN amount END")} AS revenue,
       {_sum_or_zero_sql("round(quantity * unit_cost, 4)")} AS cost, revenue - cost AS margin
FROM costed GROUP BY 1, 2
"""

STOCK_BALANCE = f"""
WITH daily AS (
    SELECT warehouse_code, product_code, doc_date,
           {_sum_or_zero_sql("CASE WHEN incoming THEN quantity END")} AS received,
           {_sum_or_zero_sql("CASE WHEN NOT incoming THEN quantity END")} AS sold
    FROM (SELECT true AS incoming, warehouse_code, product_code, doc_date, quantity FROM raw_purchases
          UNION ALL SELECT false, warehouse_code, product_code, doc_date, quantity FROM raw_sales)
    WHERE {_REQUIRED_COLUMNS_NOT_NULL} AND warehouse_code IS NOT NULL
    GROUP BY warehouse_code, product_code, doc_date)
SELECT *, sum(received - sold) OVER (PARTITION BY warehouse_code, product_code ORDER BY doc_date) AS balance
FROM daily
"""

CLIENT_ACTIVITY = f"""
SELECT client_code, (DATE '2024-03-20' - max(doc_date))::INT AS recency_days, count(*) AS line_count,
       {_sum_or_zero_sql("amount")} AS total_amount
FROM raw_sales SEMI JOIN raw_clients_crm USING (client_code)
WHERE doc_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-20'
GROUP BY client_code
"""

ACTUAL_AND_BASELINE_DEMAND = """
WITH days AS (
    SELECT warehouse_code, DATE '2024-02-19' + unnest(range(28))::INT AS doc_date
    FROM (SELECT DISTINCT warehouse_code FROM raw_warehouses_excel WHERE warehouse_code IS NOT NULL))
SELECT *,
       (SELECT count(*) FROM raw_sales s WHERE s.warehouse_code = d.warehouse_code
        AND s.doc_date = d.doc_date) AS actual_lines,
       (SELECT count(*) / 28 FROM raw_sales s WHERE s.warehouse_code = d.warehouse_code
        AND s.doc_date BETWEEN DATE '2024-01-22' AND DATE '2024-02-18') AS baseline_lines
FROM days d
"""

SUSPECT_SALES_LINES = """
SELECT raw_id, doc_date, product_code, quantity, price, amount,
       exp(avg(ln(CASE WHEN price > 0 AND product_code NOT NULL THEN price END)) OVER (PARTITION BY product_code))
           AS usual_price,
       count(*) OVER same AS copies,
       coalesce(abs(amount - quantity::DECIMAL(30, 4) * price) > 0.01, false) AS wrong_amount,
       coalesce(price > 50 * usual_price, false) AS inflated_price
FROM raw_sales
WINDOW same AS (PARTITION BY doc_id, doc_date, client_code, client_name, product_code, product_name, warehouse_code,
                             quantity, price, amount)
QUALIFY raw_id = min(raw_id) OVER same AND (copies > 1 OR wrong_amount OR inflated_price)
"""

SUPPLIER_PRICE_INDEX = f"""
WITH compared AS (
    SELECT *, date_trunc('month', doc_date)::DATE AS month_start,
           sum(amount) OVER market / sum(quantity) OVER market AS unit_cost
    FROM raw_purchases WHERE {_REQUIRED_COLUMNS_NOT_NULL} AND supplier_code NOT NULL AND quantity > 0 AND amount > 0
    WINDOW market AS (PARTITION BY product_code, date_trunc('month', doc_date))
    QUALIFY min(supplier_code) OVER market < max(supplier_code) OVER market)
SELECT supplier_code, month_start, count(DISTINCT product_code) AS product_count, sum(amount) AS paid,
       sum(quantity * unit_cost) AS at_mean_cost, paid / at_mean_cost AS price_index
FROM compared GROUP BY 1, 2
"""

_IS_LATE = "load_dttm >= TIMESTAMP '2024-03-01'"


def _rebuilt_facts_sql(load_filter: str) -> str:
    """Return SQL that rebuilds both fact tables from the raw rows matching `load_filter`.

    Each row is flagged for whether its source line or any of its dimension members arrived late.
    """
    dim_select = f"SELECT * EXCLUDE (raw_id, source_system, load_dttm), bool_and({_IS_LATE}) AS late"
    return f"""
WITH clients AS ({dim_select} FROM raw_clients_crm WHERE {load_filter} GROUP BY ALL),
warehouses AS ({dim_select} FROM raw_warehouses_excel WHERE {load_filter} GROUP BY ALL),
suppliers AS ({dim_select} FROM raw_suppliers WHERE {load_filter} GROUP BY ALL),
products AS (SELECT product_code, {_IS_LATE} AS late FROM raw_products WHERE {load_filter})
SELECT 'fact_sales' AS table_name, if(doc_date {_IN_CALENDAR}, doc_date, DATE '9999-12-31') AS fact_date,
       raw_id, amount, {_IS_LATE} AS late_line, c.late OR p.late OR w.late AS late_member
FROM raw_sales LEFT JOIN clients c USING (client_code) LEFT JOIN products p USING (product_code)
LEFT JOIN warehouses w USING (warehouse_code) WHERE {load_filter}
UNION ALL
SELECT 'fact_purchases', doc_date, raw_id, amount, {_IS_LATE}, s.late OR p.late OR w.late
FROM raw_purchases JOIN suppliers s USING (supplier_code) JOIN products p USING (product_code)
JOIN warehouses w USING (warehouse_code) WHERE {load_filter}"""


FACT_CHANGES_AFTER_LATE_LOADS = f"""
SELECT table_name, fact_date, count(*) FILTER (NOT is_final) AS rows_before, count(*) FILTER (is_final) AS rows_after,
       count(DISTINCT raw_id) FILTER (late_line) AS new_lines,
       count(DISTINCT raw_id) FILTER (NOT late_line AND late_member) AS repaired_lines,
       sum(amount) FILTER (is_final) AS total_amount
FROM (SELECT *, false AS is_final FROM ({_rebuilt_facts_sql(f"NOT {_IS_LATE}")})
      UNION ALL SELECT *, true FROM ({_rebuilt_facts_sql("true")}))
GROUP BY 1, 2
"""

PRODUCT_PAIRS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS documents
    FROM (SELECT DISTINCT doc_id, product_code FROM raw_sales
          WHERE quantity > 0 AND doc_id IS NOT NULL AND product_code IS NOT NULL))
SELECT a.product_code, b.product_code AS other_code, count(*) AS pair_documents, a.documents AS product_documents,
       b.documents AS other_documents, count(*) / a.documents AS confidence,
       count(*) / a.documents * (SELECT count(DISTINCT doc_id) FROM items) / b.documents AS lift
FROM items a JOIN items b ON a.doc_id = b.doc_id AND a.product_code <> b.product_code
GROUP BY 1, 2, 4, 5 HAVING count(*) > 1
"""
