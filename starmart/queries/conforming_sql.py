"""DuckDB reference SQL for the exact-result queries in :mod:`starmart.queries.conforming`."""

from starmart.queries.feeds_sql import (
    MEMBER_CTES,
    SPELLING_CTES,
    STORED_MEMBER_CTES,
    VALIDATION_CTES,
    null_if_missing,
    strip_whitespace,
)

ALIAS_MAP = f"WITH {SPELLING_CTES} FROM aliases"

REGION_SPELLINGS = f"WITH {SPELLING_CTES} FROM spellings"

CUSTOMER_REGIONS = f"""
SELECT line_no, customer_id, country, coalesce((
    SELECT arg_min({strip_whitespace("region_name")}, r.line_no) FROM region_feed r
    WHERE {null_if_missing("r.country")} = c.country AND {null_if_missing("region_name")} IS NOT NULL
), 'Other') AS region
FROM customer_feed c
"""

FIRST_CUSTOMER_ROWS = """
SELECT line_no, batch_id, customer_id, customer_name, segment, country, city
FROM customer_feed QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
"""

SALES_CALENDAR = f"WITH {MEMBER_CTES} SELECT * EXCLUDE (line_no) FROM valid_dates"

NEW_MEMBERS = f"""
WITH {MEMBER_CTES}
SELECT 'dim_product' AS table_name, product_id AS member_id FROM products WHERE is_new
UNION ALL SELECT 'dim_customer', customer_id FROM customers WHERE is_new
UNION ALL SELECT 'dim_region', region_name FROM regions WHERE is_new
UNION ALL SELECT 'dim_date', CAST(full_date AS VARCHAR) FROM dates WHERE is_new
"""

RESOLVED_SALES = f"""
WITH {STORED_MEMBER_CTES}, {SPELLING_CTES}, {VALIDATION_CTES}
SELECT line_no, p.product_key, date_key, customer_key, region_key,
       quantity, j.unit_price, discount, total_amount,
       EXISTS (FROM product_feed c WHERE c.product_id = {null_if_missing("j.product_id")}) AS in_catalog
FROM judged j LEFT JOIN dim_product p ON p.product_id = {null_if_missing("j.product_id")}
"""
