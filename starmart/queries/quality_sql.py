"""DuckDB reference SQL for the queries in :mod:`starmart.queries.quality`."""

from starmart.queries.feeds_sql import (
    FULL_LOAD_CTES,
    parse_date,
    number,
    null_if_missing,
)
from starmart.queries.reports_sql import REVENUE

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{feed}' AS source, count(*) AS row_count FROM {feed}"
    for feed in ("sales_feed", "product_feed", "customer_feed", "region_feed")
)

SALES_PROFILE = f"""
SELECT count(*) AS row_count,
       coalesce(fsum(CAST({number("quantity")} AS DOUBLE) * {number("unit_price")}
           * (1 - {number(f"coalesce({null_if_missing('discount')}, '0')")})), 0) AS net_revenue,
       min({parse_date("order_date")}) AS first_date, max({parse_date("order_date")}) AS last_date,
       net_revenue / nullif(row_count, 0) AS average_order_value
FROM sales_feed
"""

PRODUCTS_PER_CATEGORY = f"""
SELECT {null_if_missing("f.category")} AS category, count(*) AS product_count FROM product_feed f GROUP BY 1
"""

CUSTOMERS_PER_SEGMENT = (
    "SELECT segment, count(*) AS customer_count FROM customer_feed GROUP BY 1"
)

FEED_SUMMARY = f"""
WITH sales AS ({SALES_PROFILE})
SELECT 'feed' AS section, source AS label, row_count, CAST(NULL AS DOUBLE) AS amount,
       CAST(NULL AS DATE) AS on_date
FROM ({SOURCE_ROW_COUNTS})
UNION ALL SELECT 'category', *, NULL, NULL FROM ({PRODUCTS_PER_CATEGORY})
UNION ALL SELECT 'segment', *, NULL, NULL FROM ({CUSTOMERS_PER_SEGMENT})
UNION ALL SELECT 'sales', 'net_revenue', NULL, net_revenue, NULL FROM sales
UNION ALL SELECT 'sales', 'average_order_value', NULL, average_order_value, NULL FROM sales
UNION ALL SELECT 'sales', 'first_date', NULL, NULL, first_date FROM sales
UNION ALL SELECT 'sales', 'last_date', NULL, NULL, last_date FROM sales
"""

SALES_COLUMN_PROFILE = f"""
SELECT batch_id, column_name, count(*) AS row_count, count(*) - count(text) AS missing,
       count(text) FILTER (
           (column_name = 'order_date' AND {parse_date("text")} IS NULL)
           OR (column_name IN ('quantity', 'unit_price', 'discount') AND {number("text")} IS NULL)
       ) AS malformed,
       count(DISTINCT text) AS distinct_values, CAST(max(length(text)) AS INT) AS max_length
FROM (
    SELECT *, {null_if_missing("raw")} AS text
    FROM sales_feed UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        sale_id, order_date, customer_id, product_id, region, quantity, unit_price, discount))
)
GROUP BY batch_id, column_name
"""

FREQUENT_IDS = f"""
SELECT column_name, id_value, count(*) AS approx_rows
FROM sales_feed UNPIVOT (id_value FOR column_name IN (customer_id, product_id))
WHERE {null_if_missing("id_value")} IS NOT NULL
GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM sales_feed)
"""

SALES_RECONCILIATION = f"""
WITH {FULL_LOAD_CTES}
SELECT batch_id, if(reasons = '', 'loaded', split_part(reasons, ',', 1)) AS outcome,
       count(*) AS row_count, count(total_amount) AS valued_rows,
       coalesce({REVENUE}, 0) AS gross_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS row_share
FROM judged GROUP BY batch_id, outcome
"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT sale_key, '{dimension}_key' AS key_column, {dimension}_key AS key_value, total_amount
    FROM fact_sales ANTI JOIN dim_{dimension} USING ({dimension}_key)"""
    for dimension in ("product", "date", "customer", "region")
)

_KEYS = {
    "dim_product": ["product_key", "product_id"],
    "dim_date": ["date_key", "full_date"],
    "dim_customer": ["customer_key", "customer_id"],
    "dim_region": ["region_key", "region_name"],
    "fact_sales": ["sale_key"],
    "product_feed": ["product_id"],
    "customer_feed": ["customer_id"],
    "region_feed": ["region_name"],
}

KEY_UNIQUENESS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
           count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
           coalesce(max(copies), 0) AS max_copies
    FROM (SELECT count(*) AS copies FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})"""
    for table, keys in _KEYS.items()
    for key in keys
)

RELOADED_FACTS = """
SELECT sale_key, total_amount, created_at, first_value(sale_key) OVER alike AS first_sale_key,
       first_value(created_at) OVER alike AS first_created_at
FROM fact_sales
WHERE created_at IS NOT NULL
WINDOW alike AS (
    PARTITION BY product_key, date_key, customer_key, region_key,
                 quantity, unit_price, discount, total_amount
    ORDER BY created_at, sale_key
)
QUALIFY created_at > first_created_at
"""

LINKED_CUSTOMERS = """
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([
        'email ' || nullif(lower(trim(contact.email, ' ')), ''),
        'phone ' || nullif(regexp_replace(contact.phone, '[^0-9]', '', 'g'), '')
    ]) AS detail
    FROM customer_feed WHERE customer_id IS NOT NULL
),
reach (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT near.customer_id, contacts.customer_id
    FROM (SELECT DISTINCT reach.customer_id, detail
          FROM reach JOIN contacts ON contacts.customer_id = reach.other_id) near
    JOIN contacts USING (detail)
)
SELECT customer_id, min(other_id) AS master_id, count(*) AS group_size FROM reach GROUP BY 1
"""
