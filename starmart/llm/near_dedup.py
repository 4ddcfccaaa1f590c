"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets form one *node*. Nodes that share an LSH band fall into one
*bucket*, and two passes cover every pair in a bucket without materializing all pairs:

1. Compare each node with the bucket's first node, its *pivot*. This connects a duplicate group of
   any size in a linear number of comparisons.
2. If a bucket's other nodes still span multiple components, compare those outside the largest
   component with all the rest, in bounded-size tiles that each return a spanning forest.

Both passes use odd sketches to prune dissimilar pairs before any shingle sets are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm import minhash
from starmart.llm.arrays import (
    to_list_array,
    from_lists,
    factorize,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    label_components,
)
from starmart.llm.tasks import (
    KEY_SCHEMA,
    KEY_COLUMNS,
    checkpoint,
    doc_key_to_id,
    key_columns,
    select_keyed_texts,
    map_blocks,
    unnest_columns,
    join_results,
    working_tables,
    nest_columns,
)
from starmart.operators.components import connected_components
from starmart.operators.lookup import join_lookup_tables

# Target number of nodes per tile. Tiles hold fewer nodes when their shingle sets are large.
NODES_PER_TILE = 1024
_SHINGLES_PER_NODE = 1024

_SKETCH_SCHEMA = f"{KEY_SCHEMA}, n_shingles long, set_key binary, bands array<long>, sketch array<long>"
_TILE_KEYS = ["bucket", "probe_tile", "tile"]
_TILE_SCHEMA = "bucket long, probe_tile long, tile long"
_TEXTS_PER_BATCH = 2048


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    tile_nodes: int = NODES_PER_TILE,
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased, and a text with fewer than ``shingle_words`` words is one shingle.
    Null texts and texts without words never match. Every match is verified on the full sets. The
    false negative rate is about 1 in 100,000 at the threshold, and far lower above it.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the connected component, nulls last)
    and ``kept`` (whether that is the row's own id, so also true for all copies of a kept row).
    Input columns are preserved unless they share a name with an added column. Empty input returns
    an empty DataFrame.
    """
    groups = _build_duplicate_groups(documents, shingle_words, threshold, tile_nodes)
    canonical_key = col("first.doc_key")
    results = groups.select(
        *KEY_COLUMNS,
        "n_shingles",
        doc_key_to_id(canonical_key).alias("component_id"),
        (canonical_key == col("doc_key")).alias("kept"),
    )
    return join_results(documents, results)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each ``find_near_duplicates`` group.

    Rows with the same id and text are deduplicated even if the text has no words. The schema is
    unchanged.
    """
    groups = _build_duplicate_groups(
        documents, shingle_words, threshold, NODES_PER_TILE
    )
    canonical = groups.filter(col("first") == struct(*KEY_COLUMNS))
    return unnest_columns(
        nest_columns(documents, *key_columns())
        .dropDuplicates(KEY_COLUMNS)
        .join(canonical, KEY_COLUMNS, "semi")
    )


def _build_duplicate_groups(
    documents: DataFrame, words: int, threshold: float, tile_nodes: int
) -> DataFrame:
    """Return distinct ``KEY_COLUMNS`` with ``n_shingles`` and ``first``, the group's lowest key."""
    if words < 1 or not 0.1 <= threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold between 0.1 and 1"
        )
    texts = select_keyed_texts(documents)
    key_struct = struct(*KEY_COLUMNS)
    with working_tables(documents.sparkSession, "near_duplicates") as persist_result:
        sketch_fn = partial(_compute_sketches, words=words, threshold=threshold)
        sketches = checkpoint(map_blocks(texts, sketch_fn, _SKETCH_SCHEMA), "sketches")
        nodes = _nodes(sketches)
        members = _find_candidate_buckets(nodes)
        candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
            "node", "first.*"
        )
        candidate_texts = texts.join(candidate_keys, KEY_COLUMNS)
        shingle_sets = map_blocks(
            candidate_texts,
            partial(_compute_shingle_sets, words=words),
            "node long, shingles array<long>",
        )
        shingle_sets = checkpoint(shingle_sets.dropDuplicates(["node"]), "sets")

        roots = connected_components(
            _find_pivot_edges(members, nodes, shingle_sets, threshold), "node", "pivot"
        )
        tiles = _build_tile_pairs(members, nodes, roots, tile_nodes)
        tile_edges = checkpoint(
            _find_tile_edges(tiles, shingle_sets, threshold), "links"
        )
        if not tile_edges.isEmpty():
            roots = connected_components(roots.unionByName(tile_edges), "node", "root")

        set_roots = nodes.select("node", "set_key").join(roots, "node", "left")
        set_roots = set_roots.select("set_key", coalesce("root", "node").alias("root"))
        canonical_by_root = nodes.select(col("node").alias("root"), "first")
        canonical_by_set = join_lookup_tables(
            set_roots, {"root": canonical_by_root}, row_id=["set_key"]
        ).select("set_key", "first")
        doc_sets = sketches.select(*KEY_COLUMNS, "n_shingles", "set_key")
        groups = join_lookup_tables(
            doc_sets, {"set_key": canonical_by_set}, row_id=KEY_COLUMNS
        )
        groups = groups.select(
            *KEY_COLUMNS, "n_shingles", coalesce("first", key_struct).alias("first")
        )
        return persist_result(groups.distinct())


def _compute_sketches(
    blocks: Iterator[pa.RecordBatch], words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        for start in range(0, len(block), _TEXTS_PER_BATCH):
            texts = block.slice(start, _TEXTS_PER_BATCH)
            shingle_sets = minhash.shingle_sets(texts["text"], words)
            signatures = minhash.minhash_signatures(shingle_sets)
            yield pa.record_batch(
                {
                    **{key: texts[key] for key in KEY_COLUMNS},
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": _matrix_to_lists(minhash.band_keys(signatures, threshold)),
                    "sketch": _matrix_to_lists(minhash.odd_sketches(signatures)),
                }
            )


def _compute_shingle_sets(
    blocks: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        shingle_sets = minhash.shingle_sets(block["text"], words)
        shingles = to_list_array(
            np.concatenate(shingle_sets),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        yield pa.record_batch({"node": block["node"], "shingles": shingles})


def _nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, with ids ordered by smallest document key."""
    set_attributes = (
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    by_set = sketches.filter(col("n_shingles") > 0).groupBy("set_key")
    nodes = by_set.agg(
        F.min(struct(*KEY_COLUMNS)).alias("first"), *set_attributes
    ).orderBy("first")
    return checkpoint(nodes.withColumn("node", monotonically_increasing_id()), "nodes")


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with the smallest node id as its ``pivot``."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    pivots = checkpoint(buckets.filter(col("n") > 1).drop("n"), "pivots")
    members = join_lookup_tables(
        entries, {"bucket": pivots}, row_id=["node"], how="inner"
    )
    return checkpoint(members, "members")


def _find_pivot_edges(
    members: DataFrame, nodes: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        pivot_values = table.select(
            col("node").alias("pivot"), col(column).alias("theirs")
        )
        node_values = table.select("node", col(column).alias("ours"))
        return join_lookup_tables(pairs, {"pivot": pivot_values}, row_id=["node"]).join(
            node_values, "node"
        )

    pairs = (
        members.filter(col("node") != col("pivot")).select("node", "pivot").distinct()
    )
    hamming_distance = sum(
        bit_count(col("ours")[i].bitwiseXOR(col("theirs")[i]))
        for i in range(minhash.SKETCH_BITS // 64)
    )
    is_candidate = hamming_distance <= minhash.max_hamming_distance(threshold)
    pairs = (
        join_pair_values(pairs, nodes, "sketch")
        .filter(is_candidate)
        .select("node", "pivot")
    )
    pair_shingles = join_pair_values(
        checkpoint(pairs, "pairs"), shingle_sets, "shingles"
    )
    intersection_size = size(array_intersect("ours", "theirs")).cast("long")
    total_size = size("ours").cast("long") + size("theirs")
    return pair_shingles.filter(
        _meets_jaccard_threshold(intersection_size, total_size, threshold)
    )


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    intersection_size: T, total_size: T, threshold: float
) -> T:
    """Check ``intersection_size / (total_size - intersection_size) >= threshold`` in integers."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    return (
        intersection_size * (ratio.denominator + ratio.numerator)
        >= total_size * ratio.numerator
    )


def _build_tile_pairs(
    members: DataFrame, nodes: DataFrame, roots: DataFrame, tile_nodes: int
) -> DataFrame:
    """Replicate rows to pair every probe tile with every member tile in the same bucket.

    *Probes* are the nodes outside the bucket's largest component.
    """
    weights = nodes.select(
        "node", ceil(col("n_shingles") / _SHINGLES_PER_NODE).alias("weight")
    )
    non_pivots = members.filter(col("node") != col("pivot")).join(weights, "node")
    non_pivots = non_pivots.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    non_pivots = checkpoint(non_pivots, "rest")
    component_weights = non_pivots.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        max_by("root", "weight").alias("largest"),
        ceil(F.sum("weight") / tile_nodes).alias("tiles"),
        ceil((F.sum("weight") - F.max("weight")) / tile_nodes).alias("probe_tiles"),
    )
    buckets = checkpoint(buckets.filter(col("probe_tiles") > 0), "buckets")
    with_tile_counts = join_lookup_tables(
        non_pivots, {"bucket": buckets}, row_id=["node"], how="inner"
    )

    def hash_to_tile(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def list_tile_ids(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def build_assignment(probe_tile: Column, tile: Column, is_probe: bool) -> Column:
        tile_columns = probe_tile.alias("probe_tile"), tile.alias("tile")
        return struct(*tile_columns, lit(is_probe).alias("probe"))

    as_member = transform(
        list_tile_ids("probe_tiles"),
        lambda tile_id: build_assignment(tile_id, hash_to_tile("tiles"), False),
    )
    as_probe = transform(
        list_tile_ids("tiles"),
        lambda tile_id: build_assignment(hash_to_tile("probe_tiles"), tile_id, True),
    )
    outside_largest = col("root") != col("largest")
    assignments = inline(
        when(outside_largest, concat(as_member, as_probe)).otherwise(as_member)
    )
    with_sketches = with_tile_counts.join(
        nodes.select("node", "bands", "sketch"), "node"
    )
    return with_sketches.select(
        "bucket", "node", "root", "bands", "sketch", assignments
    )


def _find_tile_edges(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    max_distance = minhash.max_hamming_distance(threshold)
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _find_candidate_pairs(tile, max_distance),
        f"{_TILE_SCHEMA}, node long, root long, seat long, partners array<long>",
    )
    with_sets = candidates.join(shingle_sets, "node").groupBy(*_TILE_KEYS)
    return with_sets.applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, threshold), "node long, root long"
    )


def _find_candidate_pairs(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return the tile's rows that belong to a pair within Hamming distance ``max_distance``.

    ``seat`` is the output row index, and ``partners`` lists the indices of each probe's candidates.
    """
    bands = _lists_to_matrix(tile["bands"])
    sketches = _lists_to_matrix(tile["sketch"])
    is_probe = tile["probe"].to_numpy()
    roots = tile["root"].to_numpy()
    probe_indices = np.flatnonzero(is_probe)
    member_indices = np.flatnonzero(~is_probe)
    left, right = np.nonzero(roots[probe_indices, None] != roots[member_indices])
    left = probe_indices[left]
    right = member_indices[right]
    # A pair that shares multiple bands is compared only in the first shared band.
    for band_keys in bands.T[: np.argmax(bands[0] == tile["bucket"][0].as_py())]:
        keys_differ = band_keys[left] != band_keys[right]
        left = left[keys_differ]
        right = right[keys_differ]
    distances = np.zeros(len(left), np.int16)
    for sketch_word in sketches.T:
        distances += np.bitwise_count(
            (sketch_word[left] ^ sketch_word[right]).view(np.uint64)
        )
    left = left[distances <= max_distance]
    right = right[distances <= max_distance]

    candidate_indices = np.union1d(left, right)
    pair_counts = np.bincount(left, minlength=len(tile))[candidate_indices]
    rows = tile.select([*_TILE_KEYS, "node", "root"]).take(candidate_indices)
    rows = rows.append_column("seat", [np.arange(len(candidate_indices))])
    return rows.append_column(
        "partners",
        to_list_array(np.searchsorted(candidate_indices, right), pair_counts),
    )


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's pairs by exact Jaccard similarity and return edges that merge components."""
    tile = tile.sort_by("seat")
    (shingles, sizes), (right, pair_counts) = map(
        from_lists, (tile["shingles"], tile["partners"])
    )
    shingles, unique_shingles = factorize(shingles)
    offsets = sizes_to_offsets(sizes)
    pair_offsets = sizes_to_offsets(pair_counts)
    left = segment_ids(pair_counts)
    intersection_sizes = np.zeros(len(left), np.int64)
    in_probe = np.zeros(len(unique_shingles), bool)
    for probe in np.flatnonzero(pair_counts):
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        pairs = slice(pair_offsets[probe], pair_offsets[probe + 1])
        in_probe[probe_shingles] = True
        matches = in_probe[
            shingles[concat_ranges(offsets[right[pairs]], sizes[right[pairs]])]
        ]
        intersection_sizes[pairs] = np.add.reduceat(
            matches, sizes_to_offsets(sizes[right[pairs]])[:-1], dtype=np.int64
        )
        in_probe[probe_shingles] = False
    is_duplicate = _meets_jaccard_threshold(
        intersection_sizes, sizes[left] + sizes[right], threshold
    )
    roots, inverse = np.unique(tile["root"].to_numpy(), return_inverse=True)
    new_roots = roots[
        label_components(
            inverse[left[is_duplicate]], inverse[right[is_duplicate]], len(roots)
        )
    ]
    return pa.table(
        {"node": roots[new_roots != roots], "root": new_roots[new_roots != roots]}
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return from_lists(lists)[0].reshape(len(lists), -1)
