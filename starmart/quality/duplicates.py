"""Detect duplicates that key checks miss: reloaded facts and customers with multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
)

from starmart.model import DIMENSION_KEYS, MEASURES
from starmart.operators.components import connected_components
from starmart.operators.lookup import join_lookup_tables
from starmart.storage.scratch import materialize


def reloaded_facts(facts: DataFrame) -> DataFrame:
    """Return facts that duplicate a fact from an earlier load, along with the first occurrence.

    Facts are compared on all dimension keys and measures. Identical facts within a single load are
    legitimate repeated line items and do not count as duplicates of each other.
    """
    match_columns = (*DIMENSION_KEYS, *MEASURES)
    timestamped = facts.filter(isnotnull("created_at")).select(
        "sale_key", "created_at", *match_columns
    )
    # Few groups span multiple loads. Finding them first avoids a second wide shuffle of the facts.
    reloaded_groups = (
        timestamped.groupBy(*match_columns)
        .agg(
            F.min(struct("created_at", "sale_key")).alias("first"),
            F.max("created_at").alias("last_created_at"),
        )
        .filter(col("last_created_at") > col("first.created_at"))
    )
    reloaded_groups = materialize(reloaded_groups.drop("last_created_at"), "reloads")
    candidates = join_lookup_tables(
        timestamped, {match_columns: reloaded_groups}, row_id=["sale_key"], how="inner"
    )
    return candidates.filter(col("created_at") > col("first.created_at")).select(
        "sale_key",
        "total_amount",
        "created_at",
        col("first.sale_key").alias("first_sale_key"),
        col("first.created_at").alias("first_created_at"),
    )


def link_customers(customers: DataFrame) -> DataFrame:
    """Cluster raw customer ids that share an email or phone, directly or transitively.

    Returns customer_id, master_id (the smallest id in the cluster) and group_size.
    """
    customers_with_id = customers.filter(isnotnull("customer_id"))
    contacts = customers_with_id.select(
        "customer_id",
        lower(trim("contact.email")).alias("email"),
        regexp_replace("contact.phone", "[^0-9]+", "").alias("phone"),
    ).unpivot("customer_id", ["email", "phone"], "kind", "value")
    contacts = contacts.filter(col("value") != "")

    # Link each customer only to the smallest id with the same contact value. This yields the same
    # components as all-pairs edges and scales even to a placeholder phone shared by millions.
    shared_contacts = (
        contacts.groupBy("kind", "value")
        .agg(
            F.min("customer_id").alias("holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(col("holder") != col("last_holder"))
    )
    shared_contacts = materialize(
        shared_contacts.drop("last_holder"), "shared_contacts"
    )
    edges = join_lookup_tables(
        contacts,
        {("kind", "value"): shared_contacts},
        row_id=["customer_id"],
        how="inner",
    )
    components = connected_components(edges, "customer_id", "holder")
    duplicate_ids = components.toDF("customer_id", "master_id")

    group_sizes = duplicate_ids.groupBy("master_id").agg(
        (count("*") + 1).alias("group_size")
    )
    clusters = join_lookup_tables(
        duplicate_ids, {"master_id": group_sizes}, row_id=["customer_id"]
    ).unionByName(group_sizes.withColumn("customer_id", col("master_id")))
    customer_ids = customers_with_id.select("customer_id").distinct()
    return customer_ids.join(clusters, "customer_id", "left").select(
        "customer_id",
        coalesce("master_id", "customer_id").alias("master_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
