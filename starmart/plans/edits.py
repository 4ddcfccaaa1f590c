"""Apply manual edits to dimension members and record product price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starmart.model import (
    BIGINT,
    DIM_PRODUCT,
    DIMENSION_EDITS,
    INT,
    PRICE,
    TIMESTAMP,
    Dimension,
    Field,
    Table,
)
from starmart.operators.columns import union_all
from starmart.operators.dedup import filter_new_rows
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.numbering import add_row_numbers
from starmart.operators.validation import get_validation_error, cast_text_to_field
from starmart.session import run_in_parallel
from starmart.storage.warehouse import Warehouse

REJECTED_EDITS = Table(
    name="rejected_edits",
    comment="Edits that could not be applied, with the reason",
    fields=(*DIMENSION_EDITS.fields, Field("reason")),
)

PRICE_HISTORY = Table(
    name="product_price_history",
    comment="Each product's list prices with their periods of validity; null is an open end",
    fields=(
        Field("product_key", BIGINT),
        Field("version", INT),
        Field("product_id"),
        Field("unit_price", PRICE),
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
    ),
)


def apply_edits(
    warehouse: Warehouse, dimension: Dimension, edits: DataFrame
) -> DataFrame:
    """Apply edits to a dimension, store the rejected edits, and return the updated dimension.

    The latest valid edit per member and column is used, so input order and duplicates don't matter.
    """
    with warehouse.change() as draft:
        members = draft.read(dimension)
        edited = with_latest_edits(
            dimension, members, filter_valid_edits(dimension, edits)
        )
        rejected = _find_rejected_edits(dimension, edits, members)
        new_rejects = filter_new_rows(rejected, draft.read(REJECTED_EDITS), ["edit_id"])
        run_in_parallel(
            warehouse.spark,
            lambda: draft.replace(dimension, edited),
            lambda: draft.append(REJECTED_EDITS, new_rejects),
        )
    return draft.read(dimension)


def filter_valid_edits(dimension: Dimension, edits: DataFrame) -> DataFrame:
    """Return the dimension's edits with a valid value for their column. Supports streaming."""
    return _validate_edits(dimension, edits).filter(isnull("reason")).drop("reason")


def with_latest_edits(
    dimension: Dimension, members: DataFrame, valid_edits: DataFrame
) -> DataFrame:
    """Apply the latest edit per member and column, setting ``updated_at`` to the last edit time.

    A single aggregation covers all columns, so partial aggregation reduces hot keys early.
    """
    (natural_key,) = dimension.natural_key
    edit = struct("edited_at", "edit_id", "new_value")
    agg_exprs = [F.max("edited_at").alias("last_edit")]
    updates = {"updated_at": coalesce("last_edit", "updated_at")}
    for field in dimension.attributes:
        edit_col = f"{field.name}_edit"
        agg_exprs.append(
            F.max(when(col("column_name") == field.name, edit)).alias(edit_col)
        )
        value = cast_text_to_field(field, col(edit_col)["new_value"])
        updates[field.name] = when(isnull(edit_col), col(field.name)).otherwise(value)
    latest = valid_edits.groupBy(col("member_id").alias(natural_key)).agg(*agg_exprs)
    return (
        members.join(latest, natural_key, "left")
        .withColumns(updates)
        .select(members.columns)
    )


def store_price_history(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Store the price history. It starts from current prices, so run this before applying edits."""
    with warehouse.change() as draft:
        draft.replace(
            PRICE_HISTORY, build_price_history(draft.read(DIM_PRODUCT), edits)
        )
    return draft.read(PRICE_HISTORY)


def build_price_history(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: version 1 is the stored price, and each change adds a version.

    Edits can be heavily skewed toward one product, which rules out a window partitioned by product.
    Instead, prices get a global row number and adjacent rows are matched by a self-join on that
    evenly distributed key.
    """
    price = cast_text_to_field(DIM_PRODUCT.field("unit_price"), col("new_value"))
    price_edits = (
        filter_valid_edits(DIM_PRODUCT, edits)
        .filter(col("column_name") == "unit_price")
        .groupBy(
            col("member_id").alias("product_id"), col("edited_at").alias("valid_from")
        )
        .agg(max_by(price, "edit_id").alias("unit_price"))
    )
    current_prices = products.select("product_id", "product_key", "unit_price")
    sort_order = ["product_id", asc_nulls_first("valid_from")]
    prices = add_row_numbers(
        union_all([current_prices, price_edits]), sort_order, "_step"
    )

    previous_prices = prices.select(
        (col("_step") + 1).alias("_step"), "product_id", "unit_price"
    )
    changes = prices.join(previous_prices, previous_prices.columns, "left_anti")
    versions = add_row_numbers(changes, ["_step"], "_number")

    end_times = versions.selectExpr(
        "_number - 1 AS _number", "product_id", "valid_from AS valid_to"
    )
    periods = versions.drop("product_key").join(
        end_times, ["_number", "product_id"], "left"
    )
    initial = versions.dropna(subset=["product_key"])
    initial = initial.selectExpr("product_id", "product_key", "_number AS _first")
    matched = join_lookup_tables(
        periods, {"product_id": initial}, row_id=["_number"], how="inner"
    )
    version = (col("_number") - col("_first") + 1).cast(INT)
    return matched.withColumn("version", version).select(PRICE_HISTORY.columns)


def _validate_edits(dimension: Dimension, edits: DataFrame) -> DataFrame:
    reason = lit("not_editable")
    for field in dimension.attributes:
        is_field = col("column_name") == field.name
        reason = when(
            is_field, get_validation_error(field, col("new_value"))
        ).otherwise(reason)
    return edits.filter(col("target_table") == dimension.name).withColumn(
        "reason", reason
    )


def _find_rejected_edits(
    dimension: Dimension, edits: DataFrame, members: DataFrame
) -> DataFrame:
    (natural_key,) = dimension.natural_key
    lookup = members.select(col(natural_key).alias("member_id"), dimension.key)
    joined = join_lookup_tables(
        _validate_edits(dimension, edits), {"member_id": lookup}, row_id=["edit_id"]
    )
    reason = when(isnull(dimension.key), "unknown_member").otherwise(col("reason"))
    rejected = joined.withColumn("reason", reason).dropna(subset=["reason"])
    return rejected.select(REJECTED_EDITS.columns).distinct()
