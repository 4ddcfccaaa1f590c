"""Group near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity.

Identical vectors are deduplicated into one node, which is assigned to its nearest cell. Nodes are
ordered by cell and partitioned into tiles, and each task multiplies two tiles block by block. A
cell is pruned for a node only if its boundary is too far away to allow a match, so the result
equals an all-pairs comparison. Tasks return link counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from starmart.llm.arrays import (
    to_list_array,
    from_lists,
    min_by_group,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    label_components,
)
from starmart.llm.tasks import (
    checkpoint,
    ship_package,
    unnest_columns,
    working_tables,
    nest_columns,
)
from starmart.operators.components import connected_components
from starmart.operators.lookup import join_lookup_tables

# Maximum number of centroids, all of which are sent to every task.
MAX_CELLS = 16_384
# Size of the k-means training sample: vectors per cell, and a cap on total scalar values.
SAMPLE_PER_CELL = 32
MAX_SAMPLE_VALUES = 1 << 24
KMEANS_ITERATIONS = 10
# A vector is shuffled once per candidate tile, so the tile count is normally capped at this value.
SMALL_TILE_COUNT = 8
# More tiles are used if each would otherwise hold more than this many scalar values.
MAX_TILE_VALUES = 1 << 22

_DOT_PRODUCTS_PER_BATCH = 1 << 22
# Widens the search radius enough to absorb rounding error, even when centroids coincide.
_ROUNDING_TOLERANCE = 1e-5
_ASSIGNED_SCHEMA = "node long, copies long, vector array<double>, cell int"


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    cells: int | None = None,
    block_vectors: int = 2048,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. ``cells`` defaults to the square root of the number
    of distinct vectors and only affects performance: there are no false positives or negatives.
    If the vectors do not form clusters, nearly all pairs are compared.

    Adds ``n_links`` (the number of other directly linked rows, including duplicates of the row),
    ``component_id`` (the smallest id in the connected component, nulls last) and ``kept`` (whether
    that is the row's own id). Vectors that are null, empty or zero, or contain a null or non-finite
    element, are never linked, and vectors of different dimensions are not linked to each other.
    Other columns are passed through unless they share a name with an added column. Empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = embeddings.sparkSession
    ship_package(spark)
    vector = _null_if_invalid(col("embedding").cast("array<double>"))
    nested_df = nest_columns(
        embeddings, col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    with working_tables(spark, "similar_vectors") as materialize:
        by_vector = nested_df.filter(col("vector").isNotNull()).groupBy("vector")
        nodes_df = by_vector.agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
        nodes_df = checkpoint(
            nodes_df.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        centroids = _fit_centroids(nodes_df, cells)
        assign_cells = partial(_assign_cells, centroids=centroids)
        assigned_df = nodes_df.select("node", "copies", "vector").mapInArrow(
            assign_cells, _ASSIGNED_SCHEMA
        )
        tile_pairs = _group_by_tile_pair(
            checkpoint(assigned_df, "placed"), centroids, threshold, block_vectors
        )
        links_df = tile_pairs.applyInArrow(
            lambda tiles: _compare_tiles(tiles, centroids, threshold, block_vectors),
            "node long, root long, links long",
        )
        groups_df = materialize(
            _build_duplicate_groups(nodes_df, checkpoint(links_df, "links"))
        )

    component_id = coalesce("component_id", "id")
    output_cols = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("id")),
    }
    return unnest_columns(
        join_lookup_tables(nested_df, {"vector": groups_df}, row_id=["id"]).withColumns(
            output_cols
        ),
        *output_cols,
    )


def spherical_kmeans(unit_vectors: np.ndarray, cells: int) -> np.ndarray:
    """Fit unit centroids to pre-shuffled unit vectors. Empty cells keep their previous centroid."""
    centroids = unit_vectors[:cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cells(unit_vectors, centroids), unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def count_tiles(n_vectors: int, dim: int, block_vectors: int) -> int:
    """Return the number of tiles to partition the vectors into."""
    max_tile_size = max(MAX_TILE_VALUES // dim, block_vectors)
    return max(
        min(n_vectors // block_vectors + 1, SMALL_TILE_COUNT),
        n_vectors // max_tile_size + 1,
    )


def find_candidate_cells(
    unit_vectors: np.ndarray,
    nearest_centroids: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the cells that may contain a match for each vector.

    All members of another cell lie beyond the hyperplane bisecting the two centroids. Matches are
    at most ``acos(threshold)`` apart, so a cell can be pruned if that hyperplane is further away.
    """
    margins = (unit_vectors * nearest_centroids).sum(
        axis=1, keepdims=True
    ) - unit_vectors @ centroids.T
    centroid_distances = np.sqrt(np.maximum(2 - 2 * nearest_centroids @ centroids.T, 0))
    return (
        margins
        <= math.sqrt(1 - threshold**2) * centroid_distances + _ROUNDING_TOLERANCE
    )


def _null_if_invalid(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _fit_centroids(nodes_df: DataFrame, cells: int | None) -> np.ndarray:
    n_nodes, dim = nodes_df.agg(count("*"), F.max(size("vector"))).first()
    if not n_nodes:
        return np.ones((1, 1))
    cells = min(cells or math.isqrt(n_nodes), MAX_CELLS)
    sample_size = max(min(cells * SAMPLE_PER_CELL, MAX_SAMPLE_VALUES // dim), 1)
    # Pre-filter by hash so the final task does not receive a full sample from every partition.
    bucket = pmod(xxhash64("vector"), lit(n_nodes))
    sample_df = (
        nodes_df.filter(bucket < 2 * sample_size + 100)
        .orderBy(xxhash64("vector", lit(1)))
        .limit(sample_size)
    )
    return spherical_kmeans(
        _normalize_vectors(sample_df.select("vector").toArrow()["vector"], dim), cells
    )


def _normalize_vectors(vectors: pa.Array, dim: int | None = None) -> np.ndarray:
    """Zero-pad the vectors to a common dimension and L2-normalize them."""
    values, sizes = from_lists(vectors)
    matrix = np.zeros((len(sizes), dim or sizes.max()))
    matrix[segment_ids(sizes), concat_ranges(0, sizes)] = values
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_cells(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(unit_vectors), np.int32)
    step = _DOT_PRODUCTS_PER_BATCH // len(centroids)
    for start in range(0, len(unit_vectors), step):
        nearest[start : start + step] = (
            unit_vectors[start : start + step] @ centroids.T
        ).argmax(axis=1)
    return nearest


def _assign_cells(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_ids = _nearest_cells(
            _normalize_vectors(batch["vector"], centroids.shape[1]), centroids
        )
        yield batch.append_column("cell", pa.array(cell_ids))


def _group_by_tile_pair(
    assigned_df: DataFrame, centroids: np.ndarray, threshold: float, block_vectors: int
) -> GroupedData:
    """Group nodes by tile pair, pairing each node's own ``tile`` with each candidate tile."""
    cell_counts = dict(assigned_df.groupBy("cell").count().collect())
    sizes = np.array([cell_counts.get(cell, 0) for cell in range(len(centroids))])
    n_tiles = count_tiles(int(sizes.sum()), centroids.shape[1], block_vectors)
    assign_tiles = partial(
        _assign_tiles,
        centroids=centroids,
        sizes=sizes,
        n_tiles=n_tiles,
        threshold=threshold,
    )
    tiled_df = assigned_df.mapInArrow(
        assign_tiles, f"{_ASSIGNED_SCHEMA}, tile long, others array<long>"
    )
    paired_df = tiled_df.withColumn("other", explode("others")).drop("others")
    pair_keys = {"low": least("tile", "other"), "high": greatest("tile", "other")}
    return paired_df.withColumns(pair_keys).groupBy("low", "high")


def _assign_tiles(
    batches: Iterator[pa.RecordBatch],
    centroids: np.ndarray,
    sizes: np.ndarray,
    n_tiles: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Add each node's tile and candidate tiles. Small cells share a tile; large ones span many."""
    offsets = sizes_to_offsets(sizes)
    step = _DOT_PRODUCTS_PER_BATCH // len(centroids)
    tile_size = offsets[-1] // n_tiles + 1
    tile_starts = np.arange(n_tiles) * tile_size
    first_cells = np.searchsorted(offsets[1:], tile_starts, "right")
    end_cells = np.searchsorted(offsets[:-1], tile_starts + tile_size)
    for chunk in (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    ):
        cell_ids = chunk["cell"].to_numpy()
        unit_vectors = _normalize_vectors(chunk["vector"], centroids.shape[1])
        positions = (
            offsets[cell_ids]
            + mix64(chunk["node"].to_numpy()).view(np.int64) % sizes[cell_ids]
        )
        cell_mask = find_candidate_cells(
            unit_vectors, centroids[cell_ids], centroids, threshold
        ) & (sizes > 0)
        tile_mask = np.stack(
            [cell_mask[:, i:j].any(axis=1) for i, j in zip(first_cells, end_cells)], 1
        )
        tiled_chunk = chunk.append_column("tile", pa.array(positions // tile_size))
        yield tiled_chunk.append_column(
            "others", to_list_array(np.nonzero(tile_mask)[1], tile_mask.sum(axis=1))
        )


def _compare_tiles(
    tiles: pa.Table, centroids: np.ndarray, threshold: float, block_size: int
) -> pa.Table:
    """Compare two tiles and return each linked node's link count and local component root."""
    tiles = tiles.sort_by([("cell", "ascending"), ("node", "ascending")])
    low, high = (tiles[name][0].as_py() for name in ("low", "high"))
    nodes, copies, tile_ids = (
        tiles[name].to_numpy() for name in ("node", "copies", "tile")
    )
    unit_vectors, (_, dims) = _normalize_vectors(
        tiles["vector"], centroids.shape[1]
    ), from_lists(tiles["vector"])
    cell_ids = tiles["cell"].to_numpy()
    left = np.flatnonzero(tile_ids == low)
    right = np.flatnonzero(tile_ids == high)

    def compare_blocks(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row and column indices that have a match, and their adjacency matrix."""
        same_block = rows[0] == columns[0]
        row_centroids = centroids[np.unique(cell_ids[rows])]
        cell_mask = find_candidate_cells(
            unit_vectors[columns],
            centroids[cell_ids[columns]],
            row_centroids,
            threshold,
        )
        columns = columns[cell_mask.any(axis=1)]
        adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
        if same_block:
            adjacency &= rows[:, None] < columns
        row_mask = adjacency.any(axis=1)
        column_mask = adjacency.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        adjacency = adjacency[row_mask][:, column_mask]
        return rows, columns, adjacency & (dims[rows, None] == dims[columns])

    link_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for i, j in product(
        range(0, len(left), block_size), range(0, len(right), block_size)
    ):
        if low < high or i <= j:
            rows, columns, adjacency = compare_blocks(
                left[i : i + block_size], right[j : j + block_size]
            )
            link_counts[rows] += np.einsum("ij,j->i", adjacency, copies[columns])
            link_counts[columns] += np.einsum("ij,i->j", adjacency, copies[rows])
            row_labels = labels[rows]
            column_labels = labels[columns]
            src, dst = np.nonzero(adjacency & (row_labels[:, None] != column_labels))
            labels = label_components(row_labels[src], column_labels[dst], len(nodes))[
                labels
            ]
    roots = min_by_group(labels, nodes, len(nodes))[labels]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _build_duplicate_groups(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return link counts and component ids of linked or duplicated vectors, omitting singletons."""
    counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = connected_components(links_df, "node", "root")
    linked_df = nodes_df.join(counts_df, "node", "left").filter(
        isnotnull("links") | (col("copies") > 1)
    )
    members_df = linked_df.join(roots_df, "node", "left")
    members_df = checkpoint(
        members_df.withColumn("root", coalesce("root", "node")), "rooted"
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    labeled_df = join_lookup_tables(
        members_df, {"root": component_ids_df}, row_id=["node"]
    )
    return labeled_df.select("vector", n_links.alias("n_links"), "component_id")
