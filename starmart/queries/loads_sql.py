"""DuckDB reference SQL for the queries in :mod:`starmart.queries.loads` with exact results."""

from starmart.queries.feeds_sql import (
    MEMBER_CTES,
    FULL_LOAD_CTES,
    build_post_insert_cte,
    number,
    null_if_missing,
    parse_price,
    strip_whitespace,
)
from starmart.queries.quality_sql import RELOADED_FACTS
from starmart.queries.reports_sql import MONTHLY_SALES, PANELS, REVENUE, SALES_SUMMARY

_PRODUCT_COLUMNS = (
    "product_key, product_id, product_name, category, subcategory, unit_price"
)
_CUSTOMER_COLUMNS = "customer_key, customer_id, customer_name, segment, country, city"

WAREHOUSE_OBJECTS = f"""
SELECT 'dim_product' AS object_name, 'table' AS kind, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_date', 'table', count(*) FROM dim_date
UNION ALL SELECT 'dim_customer', 'table', count(*) FROM dim_customer
UNION ALL SELECT 'dim_region', 'table', count(*) FROM dim_region
UNION ALL SELECT 'fact_sales', 'table', count(*) FROM fact_sales
UNION ALL SELECT 'mv_monthly_sales', 'table', count(*) FROM ({MONTHLY_SALES})
UNION ALL SELECT 'vw_sales_summary', 'view', count(*) FROM ({SALES_SUMMARY})
"""

LOADED_PRODUCTS = f"WITH {MEMBER_CTES} SELECT {_PRODUCT_COLUMNS}, is_new FROM products"

LOADED_CUSTOMERS = (
    f"WITH {MEMBER_CTES} SELECT {_CUSTOMER_COLUMNS}, is_new FROM customers"
)

LOADED_REGIONS = f"""
WITH {MEMBER_CTES} SELECT region_key, region_name, country, continent, is_new FROM regions
"""

LOADED_DATES = f"""
WITH {MEMBER_CTES}
SELECT date_key, full_date, day, month, year, quarter, day_of_week, is_weekend, is_new FROM dates
"""

# Excludes sale_key because its generated values are unspecified.
NEW_FACTS = f"""
WITH {FULL_LOAD_CTES}
SELECT line_no, batch_id, order_id, product_key, date_key, customer_key, region_key,
       quantity, unit_price, discount, total_amount, net_amount
FROM new_facts
"""

REJECTED_SALES = f"""
WITH {FULL_LOAD_CTES} SELECT line_no, batch_id, reasons FROM judged WHERE reasons <> ''
"""


def _build_member_counts_sql(table: str, feed: str, member_cte: str) -> str:
    return f"""
    SELECT '{table}', (SELECT count(*) FROM {feed}), (SELECT count(*) FROM valid_{member_cte}),
           count(*) FILTER (is_new), count(*), NULL
    FROM {member_cte}"""


LOAD_AUDIT = f"""
WITH {FULL_LOAD_CTES},
counts (table_name, processed, sound, inserted, rows_after, revenue_after) AS (
    SELECT 'fact_sales', (SELECT count(*) FROM sales_feed), count(line_no), count(line_no),
           count(*), coalesce({REVENUE}, 0)
    FROM facts
    UNION ALL {_build_member_counts_sql("dim_product", "product_feed", "products")}
    UNION ALL {_build_member_counts_sql("dim_customer", "customer_feed", "customers")}
    UNION ALL {_build_member_counts_sql("dim_region", "region_feed", "regions")}
    UNION ALL {_build_member_counts_sql("dim_date", "valid_dates", "dates")}
)
SELECT table_name, processed, processed - sound AS rejected, inserted, sound - inserted AS ignored,
       rows_after, revenue_after
FROM counts
"""

DASHBOARD_AFTER_LOAD = f"WITH {FULL_LOAD_CTES} {PANELS}"


def _build_text_validation_sql(
    feed: str, column: str, value_expr: str, max_length: int, required: bool
) -> str:
    return f"""
    SELECT '{feed}', line_no, '{column}',
           CASE WHEN {required} AND {value_expr} IS NULL THEN 'missing'
                WHEN length({value_expr}) > {max_length} THEN 'too_long' END
    FROM {feed}"""


_REGION_NAME = f"nullif({strip_whitespace(null_if_missing('region_name'))}, '')"

MEMBER_VALIDATION_ERRORS = f"""
FROM (
    SELECT 'product_feed' AS feed, line_no, 'unit_price' AS column_name,
           CASE WHEN {null_if_missing("unit_price")} IS NULL THEN 'missing'
                WHEN {number("unit_price")} IS NULL THEN 'not_number'
                WHEN {parse_price("unit_price")} IS NULL THEN 'out_of_range' END AS reason
    FROM product_feed
    UNION ALL {_build_text_validation_sql("product_feed", "product_id", null_if_missing("product_id"), 50, True)}
    UNION ALL {_build_text_validation_sql("product_feed", "product_name", null_if_missing("product_name"), 200, True)}
    UNION ALL {_build_text_validation_sql("product_feed", "category", null_if_missing("category"), 100, True)}
    UNION ALL {_build_text_validation_sql("product_feed", "subcategory", null_if_missing("subcategory"), 100, False)}
    UNION ALL {_build_text_validation_sql("customer_feed", "customer_id", "customer_id", 50, True)}
    UNION ALL {_build_text_validation_sql("customer_feed", "customer_name", "customer_name", 200, True)}
    UNION ALL {_build_text_validation_sql("customer_feed", "segment", "segment", 50, False)}
    UNION ALL {_build_text_validation_sql("customer_feed", "country", "country", 100, False)}
    UNION ALL {_build_text_validation_sql("customer_feed", "city", "city", 100, False)}
    UNION ALL {_build_text_validation_sql("region_feed", "region_name", _REGION_NAME, 100, True)}
    UNION ALL {_build_text_validation_sql("region_feed", "country", null_if_missing("country"), 100, True)}
    UNION ALL {_build_text_validation_sql("region_feed", "continent", null_if_missing("continent"), 50, True)}
)
WHERE reason IS NOT NULL
"""

# Rejection reasons for each sale under incremental loading: its product must be in the same
# batch's catalog, and a new dimension member is only available from the batch that inserts it.
_INCREMENTAL_LOAD_CTES = f"""{FULL_LOAD_CTES},
product_arrivals AS (
    SELECT product_id, min(batch_id) AS arrival
    FROM valid_products ANTI JOIN dim_product USING (product_id) GROUP BY product_id
),
customer_arrivals AS (
    SELECT customer_id, min(batch_id) AS arrival
    FROM valid_customers ANTI JOIN dim_customer USING (customer_id) GROUP BY customer_id
),
first_attempts AS (
    SELECT j.*, concat_ws(',',
        CASE WHEN product_key IS NULL OR p.arrival > batch_id OR listed IS NULL THEN 'product' END,
        CASE WHEN customer_key IS NULL OR c.arrival > batch_id THEN 'customer' END,
        nullif(regexp_replace(reasons, '^(product,?)?(customer,?)?', ''), '')
    ) AS first_reasons
    FROM judged j
    LEFT JOIN product_arrivals p USING (product_id)
    LEFT JOIN customer_arrivals c USING (customer_id)
    LEFT JOIN (SELECT DISTINCT batch_id, product_id, true AS listed FROM product_feed)
        USING (batch_id, product_id)
)
"""

BATCH_AUDIT = f"""
WITH {_INCREMENTAL_LOAD_CTES},
batches AS (
    SELECT batch_id FROM sales_feed UNION SELECT batch_id FROM customer_feed
    UNION SELECT batch_id FROM product_feed
),
date_arrivals AS (
    SELECT min(batch_id) AS arrival FROM judged JOIN dates USING (date_key)
    WHERE is_new GROUP BY date_key
)
SELECT b.batch_id,
       (SELECT count(*) FROM product_arrivals WHERE arrival = b.batch_id) AS products_inserted,
       (SELECT count(*) FROM date_arrivals WHERE arrival = b.batch_id) AS dates_inserted,
       (SELECT count(*) FROM customer_arrivals WHERE arrival = b.batch_id) AS customers_inserted,
       CASE WHEN b.batch_id = (SELECT min(batch_id) FROM batches)
            THEN (SELECT count(*) FROM regions WHERE is_new) ELSE 0 END AS regions_inserted,
       count(*) FILTER (first_reasons = '') AS facts_loaded,
       count(*) FILTER (first_reasons <> '') AS facts_skipped,
       CAST(coalesce(sum(total_amount) FILTER (first_reasons = ''), 0) AS DECIMAL(22, 2))
           AS revenue_loaded
FROM batches b LEFT JOIN first_attempts a ON a.batch_id = b.batch_id
GROUP BY b.batch_id
"""

RECOVERED_SALES = f"""
WITH {_INCREMENTAL_LOAD_CTES}
SELECT line_no, batch_id, product_id, customer_id, first_reasons, total_amount
FROM first_attempts WHERE reasons = '' AND first_reasons <> ''
"""


def _build_upsert_sql(dimension: str, columns: str, source_cte: str) -> str:
    surrogate_key, natural_key, *attributes = columns.split(", ")
    attribute_exprs = (
        f"if(a.{natural_key} IS NULL, s.{name}, a.{name}) AS {name}"
        for name in attributes
    )
    change_condition = " OR ".join(
        f"a.{name} IS DISTINCT FROM s.{name}" for name in attributes
    )
    return f"""
    SELECT coalesce(s.{surrogate_key}, (SELECT coalesce(max({surrogate_key}), 0) FROM {dimension})
               + row_number() OVER (PARTITION BY s.{surrogate_key} IS NULL ORDER BY {natural_key})) AS {surrogate_key},
           {natural_key}, {", ".join(attribute_exprs)},
           CASE WHEN s.{surrogate_key} IS NULL THEN 'inserted'
                WHEN a.{natural_key} IS NOT NULL AND ({change_condition}) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM {dimension} s FULL JOIN {source_cte} a USING ({natural_key})"""


MERGED_CUSTOMERS = f"""
WITH {MEMBER_CTES},
latest AS (FROM valid_customers QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id))
{_build_upsert_sql("dim_customer", _CUSTOMER_COLUMNS, "latest")}
"""

MERGED_PRODUCTS = f"""
WITH {MEMBER_CTES},
latest AS (FROM product_feed QUALIFY batch_id = max(batch_id) OVER ()),
arriving AS (
    FROM valid_products SEMI JOIN latest USING (line_no)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
)
SELECT * REPLACE (
    if(product_id IN (SELECT {null_if_missing("product_id")} FROM latest), action, 'delisted') AS action)
FROM ({_build_upsert_sql("dim_product", _PRODUCT_COLUMNS, "arriving")})
"""

VALID_EDITS_CTE = f"""
usable AS (
    SELECT DISTINCT * FROM dimension_edits
    WHERE CASE target_table || '.' || column_name
        WHEN 'dim_product.product_name' THEN length(new_value) <= 200
        WHEN 'dim_product.category' THEN length(new_value) <= 100
        WHEN 'dim_product.subcategory' THEN coalesce(length(new_value), 0) <= 100
        WHEN 'dim_product.unit_price' THEN {parse_price("new_value")} IS NOT NULL
        WHEN 'dim_customer.customer_name' THEN length(new_value) <= 200
        WHEN 'dim_customer.segment' THEN coalesce(length(new_value), 0) <= 50
        WHEN 'dim_customer.country' THEN coalesce(length(new_value), 0) <= 100
        WHEN 'dim_customer.city' THEN coalesce(length(new_value), 0) <= 100
        WHEN 'dim_region.country' THEN length(new_value) <= 100
        WHEN 'dim_region.continent' THEN length(new_value) <= 50
    END
)"""


def _build_edited_dimension_sql(dimension: str, natural_key: str, *columns: str) -> str:
    member_edits_sql = (
        f"FROM usable WHERE target_table = '{dimension}' AND member_id = {natural_key}"
    )

    def build_column_expr(column: str) -> str:
        column_edits_sql = f"{member_edits_sql} AND column_name = '{column}'"
        new_value_expr = (
            parse_price("new_value") if column == "unit_price" else "new_value"
        )
        latest_value_sql = f"SELECT {new_value_expr} {column_edits_sql} ORDER BY edited_at DESC, edit_id DESC LIMIT 1"
        return f"if(EXISTS ({column_edits_sql}), ({latest_value_sql}), {column}) AS {column}"

    return f"""
    WITH {VALID_EDITS_CTE}
    SELECT * REPLACE ({", ".join(map(build_column_expr, columns))},
                      coalesce((SELECT max(edited_at) {member_edits_sql}), updated_at) AS updated_at)
    FROM {dimension}"""


EDITED_PRODUCTS = _build_edited_dimension_sql(
    "dim_product", "product_id", "product_name", "category", "subcategory", "unit_price"
)
EDITED_CUSTOMERS = _build_edited_dimension_sql(
    "dim_customer", "customer_id", "customer_name", "segment", "country", "city"
)
EDITED_REGIONS = _build_edited_dimension_sql(
    "dim_region", "region_name", "country", "continent"
)

PRICE_HISTORY = f"""
WITH {VALID_EDITS_CTE},
prices AS (
    SELECT product_key, product_id, unit_price, NULL AS valid_from FROM dim_product
    UNION ALL
    SELECT product_key, product_id, {parse_price("new_value")}, edited_at
    FROM usable JOIN dim_product ON product_id = member_id
    WHERE target_table = 'dim_product' AND column_name = 'unit_price'
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY member_id, edited_at)
),
changes AS (
    FROM prices
    QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY product_key ORDER BY valid_from NULLS FIRST)
)
SELECT product_key, CAST(row_number() OVER timeline AS INT) AS version, product_id, unit_price,
       valid_from, lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY product_key ORDER BY valid_from NULLS FIRST)
"""

FACTS_WITH_CITIES = """
WITH cities AS (
    SELECT row_number() OVER (ORDER BY country, city) AS city_key, country, city
    FROM dim_customer WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY country, city
)
SELECT sale_key, total_amount, cities.*
FROM fact_sales LEFT JOIN dim_customer c USING (customer_key)
LEFT JOIN cities ON cities.country = c.country AND cities.city = c.city
"""

NEW_FACTS_WITH_CITIES = f"""
WITH {FULL_LOAD_CTES},
cities AS (
    SELECT country, city, row_number() OVER (ORDER BY min(is_new), country, city) AS city_key
    FROM customers WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY country, city
)
SELECT f.line_no, customer_key, total_amount, city_key, t.country, t.city
FROM new_facts f JOIN customers c USING (customer_key)
LEFT JOIN cities t ON t.country = c.country AND t.city = c.city
"""

MERGED_FACTS = f"""
WITH valid_products AS (
    SELECT product_key AS line_no, product_id FROM import_dim_product
    WHERE length(product_id) <= 50 AND length(product_name) <= 200 AND length(category) <= 100
      AND coalesce(length(subcategory), 0) <= 100 AND unit_price >= 0
),
valid_customers AS (
    SELECT customer_key AS line_no, customer_id FROM import_dim_customer
    WHERE length(customer_id) <= 50 AND length(customer_name) <= 200
      AND coalesce(length(segment), 0) <= 50 AND coalesce(length(country), 0) <= 100
      AND coalesce(length(city), 0) <= 100
),
valid_regions AS (
    SELECT region_key AS line_no, region_name FROM import_dim_region
    WHERE length(region_name) <= 100 AND length(country) <= 100 AND length(continent) <= 50
),
valid_dates AS (
    SELECT date_key AS line_no, full_date FROM import_dim_date
    WHERE day BETWEEN 1 AND 31 AND month BETWEEN 1 AND 12 AND quarter BETWEEN 1 AND 4
      AND length(day_of_week) <= 20
      AND full_date IS NOT NULL AND year IS NOT NULL AND is_weekend IS NOT NULL
),
{build_post_insert_cte("products", "dim_product", "product_key", "product_id")},
{build_post_insert_cte("customers", "dim_customer", "customer_key", "customer_id")},
{build_post_insert_cte("regions", "dim_region", "region_key", "region_name")},
{build_post_insert_cte("dates", "dim_date", "date_key", "full_date")},
valid_facts AS (
    FROM import_fact_sales
    WHERE COLUMNS('_key$') IS NOT NULL
      AND quantity > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 1 AND total_amount >= 0
),
loaded AS (
    SELECT sale_key, p.product_key, d.date_key, c.customer_key, r.region_key, total_amount
    FROM valid_facts f
    JOIN valid_products ip ON ip.line_no = f.product_key JOIN products p USING (product_id)
    JOIN valid_dates id ON id.line_no = f.date_key JOIN dates d USING (full_date)
    JOIN valid_customers ic ON ic.line_no = f.customer_key JOIN customers c USING (customer_id)
    JOIN valid_regions ir ON ir.line_no = f.region_key JOIN regions r USING (region_name)
)
SELECT sale_key AS import_sale_key,
       CASE WHEN l.sale_key IS NOT NULL THEN 'loaded'
            WHEN sale_key IN (SELECT sale_key FROM valid_facts) THEN 'no_member'
            ELSE 'broken_rule' END AS outcome,
       l.* EXCLUDE (sale_key)
FROM import_fact_sales LEFT JOIN loaded l USING (sale_key)
"""

MONTHS_WITH_REMOVALS = f"""
SELECT year, month,
       coalesce(sum(total_amount) FILTER (NOT removed), 0) AS monthly_revenue,
       count(DISTINCT customer_key) FILTER (NOT removed) AS unique_customers,
       count(*) FILTER (NOT removed) AS total_orders,
       count(*) FILTER (removed) AS removed_facts,
       coalesce(sum(total_amount) FILTER (removed), 0) AS removed_revenue
FROM (SELECT *, sale_key IN (SELECT sale_key FROM ({RELOADED_FACTS})) AS removed FROM fact_sales)
LEFT JOIN dim_date USING (date_key)
GROUP BY year, month
"""
