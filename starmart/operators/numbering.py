"""Global row numbers, ranks and running totals without a single-partition window.

Rows are sorted across the cluster and materialized with their partition IDs. Only one summary per
partition is collected to the driver, to compute that partition's starting row number and totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.functions import ColumnOrName, complex_literal
from starmart.operators.lookup import join_lookup_tables
from starmart.storage.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    *,
    after: int = 0,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties.

    ``running_totals`` maps additional output column names to the columns to sum cumulatively.
    """
    running_totals = running_totals or {}
    position_cols = {
        "_block": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols), "sorted")
    summaries = sorted_df.groupBy("_block").agg(
        count("*").alias("_rows"),
        F.min("_place").alias("_first"),
        *(F.sum(source).alias(name) for name, source in running_totals.items()),
    )
    by_partition = {
        summary["_block"]: summary.asDict() for summary in summaries.collect()
    }

    offsets = []
    prefix_sums = {name: [0] for name in running_totals}
    for partition_id in range(max(by_partition, default=0) + 1):
        summary = by_partition.get(partition_id, {})
        offsets.append(after + 1 - summary.get("_first", 0))
        after += summary.get("_rows", 0)
        for name, totals in prefix_sums.items():
            totals.append(totals[-1] + (summary.get(name) or 0))

    new_cols = {
        output_col: col("_place")
        + complex_literal(offsets, "array<bigint>")[col("_block")]
    }
    for name, source in running_totals.items():
        window = Window.partitionBy("_block").orderBy("_place")
        sum_type = summaries.schema[name].dataType.simpleString()
        prefix_sum = complex_literal(prefix_sums[name], f"array<{sum_type}>")[
            col("_block")
        ]
        new_cols[name] = prefix_sum + coalesce(F.sum(source).over(window), lit(0))
    return sorted_df.withColumns(new_cols).drop(*position_cols)


def rank_descending(
    df: DataFrame, value_col: str, output_col: str, *, row_id: str
) -> DataFrame:
    """Rank rows by a non-null column in descending order. Ties share the minimum rank."""
    numbered = add_row_numbers(df, [desc(value_col), row_id], "_number")
    ranks = numbered.groupBy(value_col).agg(F.min("_number").alias(output_col))
    return join_lookup_tables(
        numbered.drop("_number"), {value_col: ranks}, row_id=[row_id]
    )
