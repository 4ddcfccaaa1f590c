"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`starmart.queries.reports`."""

from starmart.queries.feeds_sql import STORED_MEMBER_CTES, null_if_missing

REVENUE = "CAST(sum(total_amount) AS DECIMAL(22, 2))"
_NET_AMOUNT = (
    "round(quantity * CAST(f.unit_price AS DECIMAL(20, 2)) * (1 - discount), 2)"
)

STAR_JOIN = """
fact_sales f JOIN dim_product p USING (product_key) JOIN dim_date d USING (date_key)
JOIN dim_customer c USING (customer_key) JOIN dim_region r USING (region_key)
"""


def _divide_half_up(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build SQL for half-up division using integers, because DuckDB divides decimals as doubles."""
    a, b = (f"CAST(({amount}) * 100 AS HUGEINT)" for amount in (dividend, divisor))
    unscaled = f"(({a} * {2 * 10**scale} + {b}) // nullif(2 * {b}, 0))"
    return f"CAST(CAST({unscaled} AS DECIMAL(30, 0)) * {10**-scale} AS DECIMAL({precision}, {scale}))"


def _rank(tiebreaker: str, partition_clause: str = "") -> str:
    order_clause = f"ORDER BY sum(total_amount) DESC, {tiebreaker} NULLS LAST"
    return f"CAST(row_number() OVER ({partition_clause} {order_clause}) AS INT)"


def _format_dollars(amount: str) -> str:
    cents = f"CAST({amount} * 100 AS BIGINT)"
    return f"format('${{:,}}.{{:02d}}', {cents} // 100, {cents} % 100)"


_REVENUE_PCT = _divide_half_up(
    "100 * sum(total_amount)", "sum(sum(total_amount)) OVER ()", 4, 1
)

REVENUE_BY_CATEGORY = f"""
SELECT category, {REVENUE} AS revenue, count(*) AS order_count, {_rank("category")} AS rank_no
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY category
"""

NET_REVENUE_BY_CATEGORY = f"""
SELECT category, {REVENUE} AS revenue, count(*) AS order_count, {_rank("category")} AS rank_no
FROM (SELECT product_key, {_NET_AMOUNT} AS total_amount FROM fact_sales f)
JOIN dim_product USING (product_key)
GROUP BY category
"""

MONTHLY_SALES = f"""
SELECT year, month, {REVENUE} AS monthly_revenue,
       count(DISTINCT customer_key) AS unique_customers, count(*) AS total_orders
FROM fact_sales JOIN dim_date USING (date_key)
GROUP BY year, month
"""

MONTHLY_SALES_TREND = f"""
SELECT year, month, monthly_revenue AS revenue, unique_customers,
       printf('%d-%02d', year, month) AS year_month
FROM ({MONTHLY_SALES})
"""

QUARTERLY_PERFORMANCE = f"""
SELECT year, quarter, {REVENUE} AS revenue, printf('%d-Q%d', year, quarter) AS year_quarter
FROM fact_sales JOIN dim_date USING (date_key)
GROUP BY year, quarter
"""

SALES_BY_REGION = f"""
SELECT region_name, {REVENUE} AS revenue, count(*) AS orders, {_REVENUE_PCT} AS revenue_pct,
       {_rank("region_name")} AS rank_no
FROM fact_sales JOIN dim_region USING (region_key)
GROUP BY region_name
"""

CUSTOMER_SEGMENTS = f"""
SELECT segment, count(DISTINCT customer_key) AS customer_count, {REVENUE} AS total_revenue,
       {_REVENUE_PCT} AS revenue_pct, {_rank("segment")} AS rank_no
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY segment
"""

TOP_PRODUCTS = f"""
SELECT product_name, {REVENUE} AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {_rank("product_name")} AS rank_no
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY product_name QUALIFY rank_no <= 10
"""

TOP_CUSTOMERS = f"""
SELECT customer_name, {REVENUE} AS lifetime_value, {_rank("customer_name")} AS rank_no
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY customer_name QUALIFY rank_no <= 10
"""

REVENUE_KPIS = f"""
SELECT *, {_divide_half_up("total_revenue", "months", 22, 2)} AS avg_monthly_revenue,
       {_format_dollars("total_revenue")} AS total_label, {_format_dollars("avg_monthly_revenue")} AS avg_label
FROM (
    SELECT CAST(coalesce(sum(monthly_revenue), 0) AS DECIMAL(22, 2)) AS total_revenue,
           count(*) AS months
    FROM ({MONTHLY_SALES})
)
"""

SALES_SUMMARY = f"""
SELECT year, month, region_name, category, segment, count(*) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, {REVENUE} AS total_revenue,
       sum(total_amount) / count(DISTINCT customer_key) AS avg_revenue_per_customer
FROM {STAR_JOIN}
GROUP BY ALL
"""

CATEGORY_YEARS_OF_EUROPE_WEST = f"""
SELECT year, category, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {REVENUE} AS total_revenue
FROM {STAR_JOIN}
WHERE region_name = 'Europe West'
GROUP BY ALL
"""

SALES_DETAIL = f"""
SELECT sale_key, full_date, year, month, day_of_week,
       product_id, product_name, category, subcategory, p.unit_price AS list_price,
       customer_id, customer_name, segment, c.country AS customer_country, city,
       region_name, r.country AS region_country, continent,
       quantity, f.unit_price, discount, total_amount
FROM {STAR_JOIN}
"""

# Dashboard query. Expects relations named facts, products, dates, customers and regions.
PANELS = f"""
SELECT 'category' AS panel, category AS label, {_rank("category")} AS rank_no, {REVENUE} AS revenue,
       count(*) AS tally, CAST(NULL AS DECIMAL(4, 1)) AS share_pct
FROM facts JOIN products USING (product_key) GROUP BY category
UNION ALL
SELECT 'month', printf('%d-%02d', year, month), CAST(rank() OVER (ORDER BY year, month) AS INT),
       {REVENUE}, count(DISTINCT customer_key), NULL
FROM facts JOIN dates USING (date_key) GROUP BY year, month
UNION ALL
SELECT 'region', region_name, {_rank("region_name")}, {REVENUE}, count(*), {_REVENUE_PCT}
FROM facts JOIN regions USING (region_key) GROUP BY region_name
UNION ALL
SELECT 'product', product_name, {_rank("product_name")} AS rank_no, {REVENUE},
       CAST(sum(quantity) AS BIGINT), NULL
FROM facts JOIN products USING (product_key) GROUP BY product_name QUALIFY rank_no <= 10
UNION ALL
SELECT 'segment', segment, {_rank("segment")}, {REVENUE}, count(DISTINCT customer_key), {_REVENUE_PCT}
FROM facts JOIN customers USING (customer_key) GROUP BY segment
UNION ALL
SELECT 'quarter', printf('%d-Q%d', year, quarter),
       CAST(rank() OVER (ORDER BY year, quarter) AS INT), {REVENUE}, NULL, NULL
FROM facts JOIN dates USING (date_key) GROUP BY year, quarter
UNION ALL
SELECT 'summary', unnest(['total', 'monthly_mean']), unnest([1, 2]),
       unnest([{REVENUE}, {_divide_half_up("sum(total_amount)", "count(DISTINCT (year, month))", 22, 2)}]),
       NULL, NULL
FROM facts JOIN dates USING (date_key) HAVING count(*) > 0
"""

DASHBOARD_DATASETS = f"WITH facts AS (FROM fact_sales), {STORED_MEMBER_CTES} {PANELS}"

KPI_DATASETS = f"""
SELECT * EXCLUDE (tally) FROM ({DASHBOARD_DATASETS})
WHERE panel IN ('category', 'month', 'region') OR (panel = 'product' AND rank_no <= 5)
"""

PRODUCT_HIERARCHY_TOTALS = f"""
SELECT year,
       CASE grouping(category, subcategory)
           WHEN 3 THEN 'total' WHEN 1 THEN 'category' ELSE 'subcategory' END AS level,
       category, subcategory, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       {REVENUE} AS revenue, count(DISTINCT customer_key) AS unique_customers
FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_date USING (date_key)
GROUP BY year, ROLLUP (category, subcategory)
"""

GEOGRAPHY_TOTALS = f"""
WITH totals AS (
    SELECT CASE grouping(continent, region_name, c.country)
               WHEN 7 THEN 'total' WHEN 3 THEN 'continent' WHEN 1 THEN 'region' ELSE 'country'
           END AS level,
           continent, region_name, c.country, count(*) AS orders, {REVENUE} AS revenue
    FROM fact_sales JOIN dim_region USING (region_key) JOIN dim_customer c USING (customer_key)
    GROUP BY ROLLUP (continent, region_name, c.country) HAVING count(*) > 0
)
SELECT t.*, t.revenue / nullif(up.revenue, 0) AS parent_share
FROM totals t LEFT JOIN totals up
  ON (t.level = 'continent' AND up.level = 'total')
  OR (t.level = 'region' AND up.level = 'continent' AND up.continent = t.continent)
  OR (t.level = 'country' AND up.level = 'region' AND up.region_name = t.region_name)
"""

WEEKDAY_SALES_PATTERN = f"""
SELECT region_name, day_of_week, is_weekend, count(DISTINCT full_date) AS selling_days,
       count(*) AS orders, {REVENUE} AS revenue, revenue / selling_days AS avg_daily_revenue
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_region USING (region_key)
GROUP BY region_name, day_of_week, is_weekend
"""

_CATEGORY_MONTHS_CTE = f"""
months AS (
    SELECT category, year, month, year * 12 + month - 1 AS number, {REVENUE} AS revenue
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY category, year, month
)"""

MONTHLY_GROWTH = f"""
WITH {_CATEGORY_MONTHS_CTE}
SELECT m.category, m.year, m.month, m.revenue,
       CAST(sum(m.revenue) OVER (PARTITION BY m.category, m.year ORDER BY m.month)
            AS DECIMAL(22, 2)) AS ytd_revenue,
       (m.revenue - last_month.revenue) / nullif(last_month.revenue, 0) AS mom_growth,
       (m.revenue - last_year.revenue) / nullif(last_year.revenue, 0) AS yoy_growth
FROM months m
LEFT JOIN months last_month ON last_month.category = m.category AND last_month.number = m.number - 1
LEFT JOIN months last_year ON last_year.category = m.category AND last_year.number = m.number - 12
"""

CATEGORY_REVENUE_FORECAST = f"""
WITH {_CATEGORY_MONTHS_CTE},
history AS (
    SELECT category,
           unnest((SELECT generate_series(min(number), max(number)) FROM months)) AS number
    FROM (SELECT DISTINCT category FROM months)
),
lines AS (
    SELECT category, avg(number) AS middle, avg(coalesce(revenue, 0)) AS mean,
           CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(coalesce(revenue, 0), number) END AS slope,
           unnest(generate_series(max(number) + 1, max(number) + 3)) AS future
    FROM history LEFT JOIN months USING (category, number)
    GROUP BY category
)
SELECT category, CAST(future // 12 AS INT) AS year, CAST(future % 12 + 1 AS INT) AS month, slope,
       mean + slope * (future - middle) AS forecast_revenue
FROM lines
"""

ROLLING_UNIQUE_CUSTOMERS = f"""
SELECT d.full_date, count(sale_key) AS orders_30d, coalesce({REVENUE}, 0) AS revenue_30d,
       count(DISTINCT customer_key) AS customers_30d
FROM dim_date d
LEFT JOIN (fact_sales JOIN dim_date sold USING (date_key))
       ON sold.full_date BETWEEN d.full_date - 29 AND d.full_date
GROUP BY d.full_date
"""

DISCOUNT_IMPACT = f"""
SELECT year, month, category, count(*) AS orders,
       count(*) FILTER (discount > 0) AS discounted_orders, {REVENUE} AS gross_revenue,
       CAST(sum({_NET_AMOUNT}) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(gross_revenue - net_revenue AS DECIMAL(22, 2)) AS discount_given
FROM fact_sales f JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
GROUP BY year, month, category
"""

TOP_PRODUCTS_PER_REGION = f"""
SELECT region_name, year, quarter,
       {_rank("product_name", "PARTITION BY region_name, year, quarter")} AS rank_no,
       product_name, {REVENUE} AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_date USING (date_key)
JOIN dim_region USING (region_key)
GROUP BY region_name, year, quarter, product_name QUALIFY rank_no <= 5
"""

PRODUCT_ABC_CLASSES = f"""
SELECT * EXCLUDE (orders, whole),
       CASE WHEN orders = 0 THEN 'unsold'
            WHEN cumulative_revenue - revenue < whole * 0.80 THEN 'A'
            WHEN cumulative_revenue - revenue < whole * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS rank_no,
           CAST(sum(revenue) OVER best_first AS DECIMAL(22, 2)) AS cumulative_revenue,
           CAST(sum(revenue) OVER () AS DECIMAL(22, 2)) AS whole
    FROM (
        SELECT product_key, product_id, count(sale_key) AS orders, coalesce({REVENUE}, 0) AS revenue
        FROM dim_product LEFT JOIN fact_sales USING (product_key)
        GROUP BY product_key, product_id
    )
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
"""

PRICE_VARIANCE = """
SELECT product_key, product_id, p.unit_price AS list_price, count(*) AS orders,
       count(*) FILTER (f.unit_price <> p.unit_price) AS off_list_orders,
       min(f.unit_price) AS min_price, max(f.unit_price) AS max_price,
       CAST(sum(quantity * CAST(f.unit_price - p.unit_price AS DECIMAL(20, 2)))
            AS DECIMAL(22, 2)) AS price_gap
FROM fact_sales f JOIN dim_product p USING (product_key)
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT sale_id, product_id FROM sales_feed)
    WHERE {null_if_missing("sale_id")} IS NOT NULL AND {null_if_missing("product_id")} IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT sale_id) FROM lines) / a.orders / b.orders AS lift
FROM lines a JOIN lines b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""

CUSTOMER_LIFETIME_VALUE = f"""
SELECT customer_key, customer_id, count(sale_key) AS orders,
       count(DISTINCT full_date) AS purchase_days, coalesce({REVENUE}, 0) AS lifetime_value,
       min(full_date) AS first_purchase, max(full_date) AS last_purchase,
       rank() OVER (ORDER BY coalesce(sum(total_amount), 0) DESC) AS value_rank
FROM dim_customer LEFT JOIN (fact_sales JOIN dim_date USING (date_key)) USING (customer_key)
GROUP BY customer_key, customer_id
"""

COHORT_RETENTION = f"""
WITH purchases AS (FROM fact_sales JOIN dim_date USING (date_key)),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_key, CAST(date_trunc('month', min(full_date)) AS DATE) AS cohort_month
          FROM purchases GROUP BY customer_key)
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, full_date) AS INT) AS months_since,
       cohort_size, count(DISTINCT customer_key) AS active_customers, {REVENUE} AS revenue,
       active_customers / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_key)
GROUP BY cohort_month, months_since, cohort_size
"""
