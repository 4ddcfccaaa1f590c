"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains shrink geometrically, the number of edges never grows, and no component is ever collected
into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from starmart.operators.lookup import join_lookup_tables
from starmart.storage.scratch import iterate_until, materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    return iterate_until(edges.distinct(), _run_star_iteration, _has_converged)


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges), "edges"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup_tables(edges, {"root": min_neighbours}, row_id=["node"])
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = join_lookup_tables(
        edges, {"node": _get_min_neighbours(edges)}, row_id=["root"]
    )
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), bool_or(col("role") == "node").alias("points_down")
    )
    return degrees.filter(col("points_down") & (col("edges") > 1)).isEmpty()
