"""Register the warehouse tables and the summary view in the catalog for SQL access.

A catalog statement can only change one object, so all tables resolve through one pointer view:

    fact_sales  ->  _release  ->  _fact_sales

``_fact_sales`` is an external table with one partition per stored folder, and the ``_release`` view
selects the published partitions of every table. New folders are registered first, without being
visible to readers. A single statement then updates ``_release``, switching all tables atomically.
Table locations and view definitions do not grow with the number of loads.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.functions import sql_string_literal
from starmart.model import STAR_TABLES, Table
from starmart.operators.columns import quoted
from starmart.session import run_in_parallel

SUMMARY_VIEW = "vw_sales_summary"
POINTER_VIEW = "_release"

# Join region and date first so that filters on them apply before the facts are shuffled. To handle
# skew, salt the 32 hottest product keys into 256 buckets and replicate their product rows to match.
# Pre-aggregating by customer gives an exact distinct count and reduces skew in the customer join.
SUMMARY_VIEW_QUERY = """
WITH {tables}best_sellers AS (
    SELECT collect_list(product_key) AS product_keys
    FROM (
        SELECT product_key FROM fact_sales
        GROUP BY product_key ORDER BY count(*) DESC, product_key LIMIT 32
    )
), sales AS (
    SELECT d.year, d.month, r.region_name, product_key, customer_key, quantity, total_amount,
           if(array_contains((TABLE best_sellers), product_key), hash(sale_key) & 255, 0) AS lane
    FROM fact_sales f
    JOIN dim_region r USING (region_key)
    JOIN dim_date d USING (date_key)
), products AS (
    SELECT product_key, category, explode(sequence(0, last_lane)) AS lane
    FROM (
        SELECT *, if(array_contains((TABLE best_sellers), product_key), 255, 0) AS last_lane
        FROM dim_product
    )
), buyers AS (
    SELECT year, month, region_name, category, customer_key,
           count(*) AS orders, sum(quantity) AS units, sum(total_amount) AS revenue
    FROM sales JOIN products USING (product_key, lane)
    GROUP BY ALL
)
SELECT b.year, b.month, b.region_name, b.category, c.segment,
       sum(b.orders) AS total_orders,
       sum(b.units) AS total_quantity,
       CAST(sum(b.revenue) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(sum(b.revenue) AS DOUBLE) / count(*) AS avg_revenue_per_customer
FROM buyers b
JOIN dim_customer c USING (customer_key)
GROUP BY ALL
"""
_SUMMARY_COMMENT = "Orders, units and revenue by month, region, category and segment"


class _Partition(NamedTuple):
    """The partition spec of a folder. Removing a folder from a table starts a new generation."""

    generation: int
    release: int
    folder: int

    def __str__(self) -> str:
        return "PARTITION (_generation = {}, _release = {}, _folder = {})".format(*self)


def quote_qualified_name(*parts: str) -> str:
    return ".".join(map(quoted, parts))


def get_storage_table_name(database: str, table: Table) -> str:
    """Return the name of the underlying external table, which also holds the table statistics."""
    return quote_qualified_name(database, f"_{table.name}")


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database unless it exists. One at another location belongs to someone else."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(database)} LOCATION ?",
        [location],
    )
    actual_location = unquote(
        spark.catalog.getDatabase(quote_qualified_name(database)).locationUri
    )
    if actual_location != location:
        raise ValueError(
            f"The database {database} exists for another location, {actual_location}"
        )


def publish_snapshot_to_catalog(
    spark: SparkSession,
    database: str,
    location: str,
    version: int,
    tables: Mapping[Table, Sequence[str]],
) -> None:
    """Atomically point all catalog tables at the given folders. Retry the call after a failure."""
    pointer_view = quote_qualified_name(database, POINTER_VIEW)
    stale_partitions = {}

    def register_sources(table: Table) -> list[str]:
        managed_folders = [
            folder for folder in tables[table] if folder.startswith(f"{location}/")
        ]
        name = get_storage_table_name(database, table)
        registered = _ensure_external_table(
            spark, name, table, f"{location}/{table.name}", partitioned=True
        )
        generation, stale_partitions[name] = _register_partitions(
            spark, name, registered, managed_folders, version
        )
        published_source = (
            f"{name} WHERE _generation = {generation} AND _release <= {version}"
        )
        sources = [published_source] if managed_folders else []
        for attached in set(tables[table]).difference(managed_folders):
            sources.append(
                quote_qualified_name(
                    database, f"_{table.name}_{_hash_folder_path(attached)}"
                )
            )
            _ensure_external_table(
                spark, sources[-1], table, attached, partitioned=False
            )
        return sources

    def create_table_view(table: Table) -> None:
        query = _build_table_query(table, pointer_view)
        _create_view(
            spark, quote_qualified_name(database, table.name), table.comment, query
        )

    def create_summary_view() -> None:
        # Read the pointer view once, so a query planned during an update sees a single snapshot.
        ctes = "".join(
            f"{table.name} AS ({_build_table_query(table, 'pinned')}), "
            for table in STAR_TABLES
        )
        query = SUMMARY_VIEW_QUERY.format(
            tables=f"pinned AS (TABLE {pointer_view}), {ctes}"
        )
        _create_view(
            spark, quote_qualified_name(database, SUMMARY_VIEW), _SUMMARY_COMMENT, query
        )

    sources = run_in_parallel(
        spark, *(partial(register_sources, table) for table in tables)
    )
    command = "ALTER" if spark.catalog.tableExists(pointer_view) else "CREATE"
    spark.sql(
        f"{command} VIEW {pointer_view} AS {_build_union_query(dict(zip(tables, sources)))}"
    )

    run_in_parallel(
        spark,
        create_summary_view,
        *(partial(create_table_view, table) for table in tables),
    )
    for name, partitions in stale_partitions.items():
        if partitions:
            spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(str, partitions))}"
            )


def drop_objects(spark: SparkSession, database: str, tables: Sequence[Table]) -> None:
    """Drop the views and the tables from the catalog. External tables keep their files."""
    for name in (SUMMARY_VIEW, *(table.name for table in tables), POINTER_VIEW):
        spark.sql(f"DROP VIEW IF EXISTS {quote_qualified_name(database, name)}")
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {get_storage_table_name(database, table)}")


def _ensure_external_table(
    spark: SparkSession, name: str, table: Table, location: str, *, partitioned: bool
) -> list[_Partition]:
    """Create an external table or add its missing columns, and return its partitions."""
    if not spark.catalog.tableExists(name):
        partition_clause = (
            "PARTITIONED BY (_generation BIGINT, _release BIGINT, _folder BIGINT)"
        )
        spark.sql(
            f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet {partition_clause * partitioned} "
            f"COMMENT {sql_string_literal(table.comment)} LOCATION {sql_string_literal(location)}"
        )
        return []
    existing_cols = spark.table(name).columns
    if missing_fields := [
        field for field in table.schema if field.name not in existing_cols
    ]:
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
        )
    partition_rows = (
        spark.sql(f"SHOW PARTITIONS {name}").collect() if partitioned else []
    )
    return [_Partition(*map(int, re.findall(r"\d+", row[0]))) for row in partition_rows]


def _register_partitions(
    spark: SparkSession,
    name: str,
    registered: list[_Partition],
    folders: list[str],
    version: int,
) -> tuple[int, list[_Partition]]:
    """Add missing partitions. Return the current generation and the partitions of earlier ones."""
    folders_by_hash = {_hash_folder_path(folder): folder for folder in folders}
    generation = max(
        (partition.generation for partition in registered), default=version
    )
    existing = {
        partition.folder
        for partition in registered
        if partition.generation == generation
    }
    if existing - folders_by_hash.keys():
        generation, existing = version, set()
    partition_specs = [
        f"{_Partition(generation, version, digest)} LOCATION {sql_string_literal(folders_by_hash[digest])}"
        for digest in folders_by_hash.keys() - existing
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    return generation, [
        partition for partition in registered if partition.generation < generation
    ]


def _build_union_query(sources: Mapping[Table, Sequence[str]]) -> str:
    """Build a union with a struct column per table. A ``_table`` filter prunes it to a plain scan."""
    typed_nulls = (
        f"CAST(NULL AS {t.schema.simpleString()}) AS {quoted(t.name)}" for t in sources
    )
    branches = [f"SELECT '' AS _table, {', '.join(typed_nulls)} WHERE false"]
    for table, table_sources in sources.items():
        row_struct = f"struct({', '.join(map(quoted, table.columns))})"
        columns = ", ".join(
            row_struct if other is table else "NULL" for other in sources
        )
        branches += [
            f"SELECT {sql_string_literal(table.name)}, {columns} FROM {source}"
            for source in table_sources
        ]
    return "\nUNION ALL ".join(branches)


def _build_table_query(table: Table, pointer_view: str) -> str:
    return f"SELECT {quoted(table.name)}.* FROM {pointer_view} WHERE _table = {sql_string_literal(table.name)}"


def _create_view(spark: SparkSession, name: str, comment: str, query: str) -> None:
    if not spark.catalog.tableExists(name):
        options = f"WITH SCHEMA EVOLUTION COMMENT {sql_string_literal(comment)}"
        spark.sql(f"CREATE VIEW {name} {options} AS {query}")


def _hash_folder_path(folder: str) -> int:
    return int.from_bytes(hashlib.sha256(folder.encode()).digest()[:8]) >> 1
