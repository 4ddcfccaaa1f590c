"""Validate raw sales for the fact table and record rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    isnotnull,
    lit,
    struct,
    substring,
    substring_index,
    when,
)

from starmart.functions.dates import parse_date
from starmart.functions.money import (
    gross_amount,
    net_amount,
    parse_number,
    parse_integer,
    safe_divide,
    total,
)
from starmart.functions.text import is_present, null_if_missing
from starmart.model import (
    DIM_DATE,
    DIMENSION_KEYS,
    FACT_SALES,
    FEED_ORDER,
    MEASURES,
    ORIGIN_COLUMNS,
    SALE_COLUMNS,
)
from starmart.operators.columns import with_pushdown_barrier
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.regions import RegionMatcher
from starmart.operators.sizing import (
    fits_broadcast,
    hint_shuffle_hash_join,
    repartition_if_small,
)
from starmart.operators.validation import cast_number_to_field
from starmart.quality.members import MemberFeed, build_sales_calendar
from starmart.session import run_in_parallel
from starmart.sources.feeds import Feeds
from starmart.star import Star
from starmart.storage.scratch import materialize

# Maps each check to its SQL failure predicate, in the order used in the reasons column.
REJECTION_CONDITIONS = {
    "product": "product_key IS NULL",
    "customer": "customer_key IS NULL",
    "region": "region_key IS NULL",
    "date": "date_key IS NULL",
    "quantity": "fact_quantity IS NULL",
    "price": "fact_unit_price IS NULL",
    "discount": "fact_discount IS NULL",
    "amount": (
        "fact_total_amount IS NULL AND fact_quantity IS NOT NULL AND fact_unit_price IS NOT NULL"
    ),
}


@dataclass(frozen=True)
class PreparedSales:
    """Raw sales with the precomputed distinct values that a load needs before ingesting them."""

    rows: DataFrame
    values: DataFrame

    @classmethod
    def scan(cls, df: DataFrame) -> PreparedSales:
        """Compute the distinct batch ids, order dates and region spellings in a single pass."""
        columns = ["batch_id", "order_date", "region"]
        value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
            count("*").alias("row_count"), (grouping("batch_id") == 0).alias("is_batch")
        )
        return cls(df, materialize(value_counts, "sales_values"))

    def batch_sizes(self) -> dict[int, int]:
        sizes = dict(
            self.values.filter("is_batch").select("batch_id", "row_count").collect()
        )
        if None in sizes:
            raise ValueError("Every sale needs a batch_id")
        return sizes

    def order_dates(self) -> DataFrame:
        return self.values.select("order_date").dropna()

    def spellings(self) -> DataFrame:
        return self.values.select("region").dropna()


class SaleRules:
    """Sales validation rules derived from the product and region feeds.

    A product must be in the current catalog to be sold, even if it was loaded from an earlier one.
    The region feed extends the set of recognized region aliases.
    """

    def __init__(
        self, catalog: DataFrame, regions: DataFrame, *, partial_regions: bool = True
    ):
        products_with_id = catalog.filter(is_present("product_id"))
        self.listed_products = products_with_id.select("product_id").distinct()
        self.region_matcher = RegionMatcher(regions, partial=partial_regions)


def validate_sales(
    sales: PreparedSales,
    star: Star,
    rules: SaleRules,
    key_mappings: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one row per sale with its lineage columns, fact columns, ``reasons`` and ``raw``.

    ``reasons`` is a comma-separated list of failed checks, and ``raw`` holds the source values;
    both are null for a valid sale. A key or measure is null if its check failed.

    ``star`` should already contain the order dates. Each of ``key_mappings`` has two columns: a
    fact foreign key and an additional key derived from it. The mappings are joined to the
    dimension lookups, which adds the keys to the sales without another shuffle.
    """
    df, lookups = sales.rows, _build_key_lookups(sales, star, rules)
    for mapping in key_mappings:
        source_key = mapping.columns[0]
        [join_key] = (
            join_key
            for join_key, lookup in lookups.items()
            if source_key in lookup.columns
        )
        lookups[join_key] = materialize(
            lookups[join_key].join(mapping, source_key, "left"), "member_keys"
        )
    if all(map(fits_broadcast, lookups.values())):
        # Broadcast joins won't shuffle, so repartition a small batch by month to write fewer files.
        df = repartition_if_small(df, ["batch_id", substring("order_date", 1, 7)])
    lookups = {
        join_key: hint_shuffle_hash_join(lookup) for join_key, lookup in lookups.items()
    }
    df = _with_measures(join_lookup_tables(df, lookups, row_id=FEED_ORDER))
    reason_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in REJECTION_CONDITIONS.items()
    )
    reasons_sql = f"if({' OR '.join(REJECTION_CONDITIONS.values())}, concat_ws(',', {reason_exprs}), NULL)"
    return with_pushdown_barrier(df, "reasons", expr(reasons_sql)).select(
        *ORIGIN_COLUMNS,
        null_if_missing("order_id").alias("order_id"),
        *DIMENSION_KEYS,
        *(mapping.columns[1] for mapping in key_mappings),
        *(col(f"fact_{name}").alias(name) for name in (*MEASURES, "net_amount")),
        "reasons",
        when(isnotnull("reasons"), struct(*SALE_COLUMNS)).alias("raw"),
    )


def resolve_stored_keys(star: Star, feeds: Feeds) -> DataFrame:
    """Return each sale with its surrogate keys from the stored dimensions and its parsed measures.

    ``in_catalog`` flags whether the product is in the product feed, independently of the lookup.
    """
    catalog = SaleRules(feeds.products, feeds.regions).listed_products
    sales = PreparedSales.scan(feeds.sales)
    rules = SaleRules(star.products, feeds.regions)
    df = join_lookup_tables(
        sales.rows, _build_key_lookups(sales, star, rules), row_id=FEED_ORDER
    )
    catalog_lookup = {"product_id": catalog.withColumn("in_catalog", lit(True))}
    df = _with_measures(
        join_lookup_tables(df, catalog_lookup, row_id=FEED_ORDER)
    ).fillna({"in_catalog": False})
    measures = (col(f"fact_{name}").alias(name) for name in MEASURES)
    return df.select(*ORIGIN_COLUMNS, *DIMENSION_KEYS, *measures, "in_catalog")


def dry_run(star: Star, feeds: Feeds) -> DataFrame:
    """Validate sales as a load would, without changing the warehouse. All matched keys are 0."""
    sales, rules = run_in_parallel(
        feeds.sales.sparkSession,
        lambda: PreparedSales.scan(feeds.sales),
        lambda: SaleRules(feeds.products, feeds.regions),
    )
    members = {DIM_DATE: build_sales_calendar(sales.order_dates())}
    for dimension, feed in feeds.by_dimension().items():
        existing_keys = star.read(dimension).select(*dimension.natural_key)
        incoming_keys = (
            MemberFeed(dimension, feed).valid().select(*dimension.natural_key)
        )
        members[dimension] = existing_keys.union(incoming_keys).distinct()
    preview_star = Star(
        lambda dimension: members[dimension].withColumn(dimension.key, lit(0))
    )
    return validate_sales(sales, preview_star, rules)


def reconcile(validated_sales: DataFrame) -> DataFrame:
    """Total the rows and gross amounts by batch and outcome (loaded or first rejection reason)."""
    outcome = coalesce(substring_index("reasons", ",", 1), lit("loaded"))
    totals = validated_sales.groupBy("batch_id", outcome.alias("outcome")).agg(
        count("*").alias("row_count"),
        count("total_amount").alias("valued_rows"),
        total("total_amount").alias("gross_amount"),
    )
    batch_row_count = F.sum("row_count").over(Window.partitionBy("batch_id"))
    return totals.withColumn("row_share", safe_divide("row_count", batch_row_count))


def _build_key_lookups(
    sales: PreparedSales, star: Star, rules: SaleRules
) -> dict[str, DataFrame]:
    """Build a lookup from raw value to surrogate key for each dimension, keyed by sales column."""
    products = star.products.select("product_id", "product_key")
    customers = star.customers.select("customer_id", "customer_key")
    dates = star.dates.select(
        col("full_date").cast("string").alias("order_date"), "date_key"
    )
    conformed = rules.region_matcher.conform(sales.spellings())
    regions = conformed.join(star.regions, "region_name").select("region", "region_key")
    return {
        "product_id": products.join(rules.listed_products, "product_id", "left_semi"),
        "customer_id": customers.filter(is_present("customer_id")),
        "order_date": dates.filter(parse_date("order_date").isNotNull()),
        "region": materialize(regions, "region_keys"),
    }


def _with_measures(df: DataFrame) -> DataFrame:
    """Add the measures as ``fact_*`` columns. Amounts use the unrounded price and discount."""
    parsed = df.withColumns(
        {
            "exact_quantity": parse_integer("quantity"),
            "exact_unit_price": parse_number("unit_price"),
            "exact_discount": when(
                is_present("discount"), parse_number("discount")
            ).otherwise(0),
        }
    )
    typed = parsed.withColumns(
        {
            f"fact_{name}": cast_number_to_field(
                FACT_SALES.field(name), col(f"exact_{name}")
            )
            for name in ("quantity", "unit_price", "discount")
        }
    )
    price = when(isnotnull("fact_unit_price"), col("exact_unit_price"))
    gross = cast_number_to_field(
        FACT_SALES.field("total_amount"), gross_amount("fact_quantity", price)
    )
    net = net_amount("fact_quantity", price, "exact_discount")
    return typed.withColumns({"fact_total_amount": gross, "fact_net_amount": net})
