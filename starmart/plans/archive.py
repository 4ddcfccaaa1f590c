"""Archiving duplicate facts inserted by repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from starmart.functions.money import total
from starmart.model import ARCHIVED_FACTS, FACT_SALES, MONTHLY_SALES
from starmart.operators.columns import union_all
from starmart.operators.lookup import join_lookup_tables
from starmart.plans.monthly import get_fact_months, update_monthly_sales
from starmart.quality.duplicates import reloaded_facts
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Snapshot, Warehouse


def remove_reloaded_facts(warehouse: Warehouse) -> DataFrame:
    """Move reloaded facts to the archive and return :func:`summarize_monthly_removals`.

    Only the affected months are rewritten and reaggregated. The archive, facts and totals are
    committed atomically, so a fact is always in exactly one of the two tables.
    """
    with warehouse.change() as txn:
        facts = txn.read(FACT_SALES)
        keys = materialize(reloaded_facts(facts).select("sale_key"), "reloaded")
        txn.add_columns(ARCHIVED_FACTS, *txn.stored(FACT_SALES).table.fields)
        num_archived = txn.append(
            ARCHIVED_FACTS, facts.join(keys, "sale_key", "left_semi")
        )
        archived = txn.changed_rows(ARCHIVED_FACTS)
        if num_archived:
            # Record the highest key first so later loads do not reuse an archived key.
            txn.highest_key(FACT_SALES)
            folders = txn.folders_with(
                FACT_SALES, "month", get_fact_months(txn, archived)
            )
            remaining = txn.read_folders(FACT_SALES, folders).join(
                keys, "sale_key", "left_anti"
            )
            txn.replace_folders(FACT_SALES, folders, remaining)
        update_monthly_sales(txn, archived)
    return summarize_monthly_removals(txn)


def summarize_monthly_removals(snapshot: Snapshot) -> DataFrame:
    """Return monthly totals with archived counts and revenue. Unknown dates get a null month."""
    star = snapshot.star()
    date_lookup = {"date_key": star.dates.select("date_key", "year", "month")}
    undated = join_lookup_tables(
        star.facts, date_lookup, row_id=["sale_key"], how="left_anti"
    )
    undated_by_customer = undated.groupBy("customer_key").agg(
        total("total_amount").alias("monthly_revenue"),
        lit(1).alias("unique_customers"),
        count("*").alias("total_orders"),
    )
    archived = join_lookup_tables(
        snapshot.read(ARCHIVED_FACTS), date_lookup, row_id=["sale_key"]
    )
    dfs = [snapshot.read(MONTHLY_SALES), undated_by_customer, archived]
    return (
        union_all(dfs)
        .groupBy("year", "month")
        .agg(
            total("monthly_revenue").alias("monthly_revenue"),
            *(
                zeroifnull(F.sum(c)).alias(c)
                for c in ("unique_customers", "total_orders")
            ),
            count("sale_key").alias("removed_facts"),
            total("total_amount").alias("removed_revenue"),
        )
    )
