"""DuckDB reference SQL for the exports in :mod:`starmart.queries.exchange`."""

from starmart.queries.reports_sql import REVENUE, STAR_JOIN

FLAT_CUSTOMERS = """
SELECT line_no, batch_id, customer_id, customer_name, segment, country, city,
       contact.email AS contact_email, contact.phone AS contact_phone,
       contact.address.street AS contact_address_street,
       contact.address.postcode AS contact_address_postcode, tags
FROM customer_feed
"""

EXPORTED_SALES = f"""
SELECT printf('SALE%07d', sale_key) AS sale_id, CAST(full_date AS VARCHAR) AS order_date,
       customer_id, product_id, region_name AS region, CAST(quantity AS VARCHAR) AS quantity,
       CAST(f.unit_price AS VARCHAR) AS unit_price, CAST(discount AS VARCHAR) AS discount
FROM {STAR_JOIN}
"""

EXPORTED_CUSTOMERS = (
    "SELECT customer_id, customer_name, segment, country, city FROM dim_customer"
)

PUBLISHED_TABLES = f"""
SELECT 'fact_sales' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM fact_sales) - count(*) AS withheld, coalesce({REVENUE}, 0) AS revenue
FROM {STAR_JOIN}
UNION ALL SELECT 'dim_product', count(*), 0, NULL FROM dim_product
UNION ALL SELECT 'dim_date', count(*), 0, NULL FROM dim_date
UNION ALL SELECT 'dim_customer', count(*), 0, NULL FROM dim_customer
UNION ALL SELECT 'dim_region', count(*), 0, NULL FROM dim_region
"""
