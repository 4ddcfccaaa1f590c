"""DuckDB SQL fragments for parsing and loading the feeds, shared by the other SQL modules."""

from starmart.operators.regions import FIXED_ALIASES


def null_if_missing(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN {column} END"


def strip_whitespace(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def number(expr: str) -> str:
    pattern = r"-?[0-9]{1,12}(\.[0-9]{1,6})?"
    is_number = f"regexp_full_match({expr}, '{pattern}')"
    return f"TRY_CAST(CASE WHEN {is_number} THEN {expr} END AS DECIMAL(20, 6))"


def parse_price(expr: str) -> str:
    rounded = f"round({number(expr)}, 2)"
    return f"CAST(CASE WHEN {rounded} BETWEEN 0 AND 99999999.99 THEN {rounded} END AS DECIMAL(10, 2))"


def parse_date(expr: str) -> str:
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"TRY_CAST(CASE WHEN {is_iso} THEN {expr} END AS DATE)"


def build_post_insert_cte(
    cte_name: str, dimension: str, surrogate_key: str, natural_key: str
) -> str:
    return f"""{cte_name} AS (
    SELECT *, false AS is_new FROM {dimension}
    UNION ALL BY NAME
    SELECT *, true AS is_new,
           (SELECT coalesce(max({surrogate_key}), 0) FROM {dimension})
               + row_number() OVER (ORDER BY {natural_key}) AS {surrogate_key}
    FROM (
        SELECT * FROM valid_{cte_name} ANTI JOIN {dimension} USING ({natural_key})
        QUALIFY row_number() OVER (PARTITION BY {natural_key} ORDER BY line_no) = 1
    )
)"""


# Valid feed rows and the post-load dimensions: products, customers, regions and dates.
MEMBER_CTES = f"""
valid_products AS (
    SELECT * FROM (
        SELECT line_no, batch_id,
               {null_if_missing("f.product_id")} AS product_id,
               {null_if_missing("f.product_name")} AS product_name,
               {null_if_missing("f.category")} AS category,
               {null_if_missing("f.subcategory")} AS subcategory,
               {parse_price("f.unit_price")} AS unit_price
        FROM product_feed f
    )
    WHERE length(product_id) <= 50 AND length(product_name) <= 200 AND length(category) <= 100
      AND coalesce(length(subcategory), 0) <= 100 AND unit_price IS NOT NULL
),
valid_customers AS (
    SELECT line_no, batch_id, customer_id, customer_name, segment, country, city
    FROM customer_feed
    WHERE length(customer_id) <= 50 AND length(customer_name) <= 200
      AND coalesce(length(segment), 0) <= 50 AND coalesce(length(country), 0) <= 100
      AND coalesce(length(city), 0) <= 100
),
valid_regions AS (
    SELECT * FROM (
        SELECT line_no,
               {strip_whitespace(null_if_missing("f.region_name"))} AS region_name,
               {null_if_missing("f.country")} AS country,
               {null_if_missing("f.continent")} AS continent
        FROM region_feed f
    )
    WHERE length(region_name) BETWEEN 1 AND 100 AND length(country) <= 100
      AND length(continent) <= 50
),
valid_dates AS (
    SELECT *, day(full_date) AS day, month(full_date) AS month, year(full_date) AS year,
           quarter(full_date) AS quarter, dayname(full_date) AS day_of_week,
           isodow(full_date) >= 6 AS is_weekend
    FROM (SELECT {parse_date("order_date")} AS full_date, min(line_no) AS line_no
          FROM sales_feed GROUP BY 1)
    WHERE full_date IS NOT NULL
),
{build_post_insert_cte("products", "dim_product", "product_key", "product_id")},
{build_post_insert_cte("customers", "dim_customer", "customer_key", "customer_id")},
{build_post_insert_cte("regions", "dim_region", "region_key", "region_name")},
{build_post_insert_cte("dates", "dim_date", "date_key", "full_date")}
"""

# The currently stored dimensions, under the same four CTE names.
STORED_MEMBER_CTES = """
products AS (FROM dim_product), customers AS (FROM dim_customer),
regions AS (FROM dim_region), dates AS (FROM dim_date)
"""

# The region alias map and the match result for each region spelling in the sales feed.
SPELLING_CTES = rf"""
fixed_aliases (position, alias, canonical) AS (VALUES
    {", ".join(f"({i}, '{alias}', '{name}')" for i, (alias, name) in enumerate(FIXED_ALIASES.items()))}
),
feed_aliases AS (
    SELECT lower(name) AS alias, arg_max(name, line_no) AS canonical, min(line_no) AS line_no
    FROM (SELECT {strip_whitespace(null_if_missing("region_name"))} AS name, min(line_no) AS line_no
          FROM region_feed GROUP BY 1)
    WHERE name <> ''
    GROUP BY 1
),
aliases AS (
    SELECT alias, coalesce(f.canonical, x.canonical) AS canonical,
           CAST(row_number() OVER (ORDER BY position NULLS LAST, line_no) AS INT) AS priority
    FROM fixed_aliases x FULL JOIN feed_aliases f USING (alias)
),
spellings AS (
    SELECT region,
           coalesce(equal, overlapping, array_to_string(list_transform(
               regexp_extract_all(text, '[\p{{Ll}}\p{{Lu}}\p{{Lt}}]+|[^\p{{Ll}}\p{{Lu}}\p{{Lt}}]+'),
               lambda run: upper(run[1]) || run[2:]), '')) AS region_name,
           CASE WHEN text IS NULL THEN 'missing' WHEN equal IS NOT NULL THEN 'exact'
                WHEN overlapping IS NOT NULL THEN 'partial' ELSE 'none' END AS match_kind,
           row_count
    FROM (
        SELECT *,
               (SELECT canonical FROM aliases WHERE alias = text) AS equal,
               (SELECT arg_min(canonical, priority) FROM aliases
                WHERE contains(alias, text) OR contains(text, alias)) AS overlapping
        FROM (SELECT region, lower({strip_whitespace(null_if_missing("region"))}) AS text, count(*) AS row_count
              FROM sales_feed GROUP BY region)
    )
)
"""

# Each sale with its keys, measures and rejection reasons. Requires the member and spelling CTEs.
VALIDATION_CTES = f"""
parsed AS (
    SELECT f.line_no, f.batch_id, {null_if_missing("f.sale_id")} AS order_id,
           f.product_id, f.customer_id, p.product_key, c.customer_key, r.region_key,
           {parse_date("f.order_date")} AS full_date,
           {number("f.quantity")} AS exact_quantity,
           {number("f.unit_price")} AS exact_price,
           {parse_price("f.unit_price")} AS unit_price,
           {number(f"coalesce({null_if_missing('f.discount')}, '0')")} AS exact_discount
    FROM sales_feed f
    LEFT JOIN (FROM products WHERE product_id IN (SELECT product_id FROM product_feed)) p
           ON p.product_id = {null_if_missing("f.product_id")}
    LEFT JOIN customers c ON c.customer_id = {null_if_missing("f.customer_id")}
    LEFT JOIN spellings s ON s.region = f.region
    LEFT JOIN regions r ON r.region_name = s.region_name
),
measured AS (
    SELECT *,
           CAST(CASE WHEN exact_quantity = floor(exact_quantity)
                      AND exact_quantity BETWEEN 1 AND 2147483647
                     THEN exact_quantity END AS INT) AS quantity,
           CAST(CASE WHEN round(exact_discount, 2) BETWEEN 0 AND 1
                     THEN round(exact_discount, 2) END AS DECIMAL(4, 2)) AS discount,
           quantity * CASE WHEN unit_price IS NOT NULL THEN exact_price END AS exact_amount,
           CAST(CASE WHEN round(exact_amount, 2) BETWEEN 0 AND 9999999999.99
                     THEN round(exact_amount, 2) END AS DECIMAL(12, 2)) AS total_amount
    FROM parsed
),
judged AS (
    SELECT m.*, d.date_key, concat_ws(',',
               CASE WHEN product_key IS NULL THEN 'product' END,
               CASE WHEN customer_key IS NULL THEN 'customer' END,
               CASE WHEN region_key IS NULL THEN 'region' END,
               CASE WHEN m.full_date IS NULL THEN 'date' END,
               CASE WHEN quantity IS NULL THEN 'quantity' END,
               CASE WHEN unit_price IS NULL THEN 'price' END,
               CASE WHEN discount IS NULL THEN 'discount' END,
               CASE WHEN exact_amount IS NOT NULL AND total_amount IS NULL THEN 'amount' END
           ) AS reasons
    FROM measured m LEFT JOIN dates d ON d.full_date = m.full_date
)
"""

# The load CTEs above, plus the facts inserted by a full load and the resulting fact table.
FULL_LOAD_CTES = f"""{MEMBER_CTES}, {SPELLING_CTES}, {VALIDATION_CTES},
new_facts AS (
    SELECT *,
           TRY_CAST(round(exact_amount * (1 - exact_discount), 2) AS DECIMAL(12, 2)) AS net_amount
    FROM judged WHERE reasons = ''
),
facts AS (FROM fact_sales UNION ALL BY NAME FROM new_facts)
"""
