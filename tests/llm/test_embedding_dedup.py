from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.embedding_dedup import (
    find_candidate_cells,
    count_tiles,
    find_similar_vectors,
    spherical_kmeans,
)
from tests.llm.corpora import to_multiset


def make_vectors_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).repartition(3)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = np.arange(len(vectors))
    while (
        (new_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) != roots
    ).any():
        roots = new_roots
    return [
        (i, adjacency[i].sum() - 1, root, root == i) for i, root in enumerate(roots)
    ]


def collect_results(df):
    return to_multiset(df, "vec_id", "n_links", "component_id", "kept")


@pytest.mark.parametrize(
    "block", [70, 9], ids=["tiles of one block", "tiles of several"]
)
def test_counts_each_link_exactly_once(spark, like_a_cluster, block):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(200, 6))
    cluster = base[0] + rng.normal(scale=0.2, size=(100, 6))
    vectors = rng.permutation(
        np.concatenate([base, cluster, base[[1] * 150], 3 * base[:5]])
    )
    vectors_df = make_vectors_df(spark, vectors)
    result_df = find_similar_vectors(vectors_df, cells=3, block_vectors=block)
    assert collect_results(result_df) == to_multiset(brute_force_dedup(vectors))


def test_tiles_grow_to_memory_limit_before_tile_count_increases():
    sizes = [0, 5_000, 400_000, 4_000_000]
    assert [count_tiles(size, 64, 2048) for size in sizes] == [1, 3, 8, 62]
    assert count_tiles(400_000, 4096, 2048) == 196


def test_recall_is_high_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(7)
    base = l2_normalize(rng.normal(size=(2500, 64)))
    noise = rng.normal(size=(2500, 64))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    cosines = np.where(np.arange(2500) < 2000, 0.9001, 0.8999)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result_df = find_similar_vectors(make_vectors_df(spark, vectors))
    actual = np.array([row[1] for row in sorted(collect_results(result_df))])
    expected = np.array([row[1] for row in brute_force_dedup(vectors)])
    assert (actual <= expected).all()
    assert actual.sum() == expected.sum()


def test_finds_all_links_in_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(34_000, 64))
    cluster = base[0] + rng.normal(scale=0.1, size=(17_000, 64))
    vectors = rng.permutation(np.concatenate([base, cluster]))
    normed = l2_normalize(vectors)
    expected = [
        (chunk @ normed.T >= 0.9).sum(axis=1) - 1
        for chunk in np.array_split(normed, 1000)
    ]
    actual = [
        row[1]
        for row in sorted(
            collect_results(find_similar_vectors(make_vectors_df(spark, vectors)))
        )
    ]
    np.testing.assert_array_equal(actual, np.concatenate(expected))


def test_finds_all_links_when_most_cells_are_pruned(spark):
    vectors = np.random.default_rng(10).normal(size=(3000, 4))
    result_df = find_similar_vectors(
        make_vectors_df(spark, vectors), cells=300, block_vectors=16
    )
    assert collect_results(result_df) == to_multiset(brute_force_dedup(vectors))


@pytest.mark.parametrize("threshold", [0.3, 0.9, 0.99])
def test_prunes_only_cells_without_similar_vectors(threshold):
    unit_vectors = l2_normalize(np.random.default_rng(11).normal(size=(2000, 3)))
    centroids = spherical_kmeans(unit_vectors, 40)
    cells = (unit_vectors @ centroids.T).argmax(axis=1)
    is_candidate = find_candidate_cells(
        unit_vectors, centroids[cells], centroids, threshold
    )
    left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
    assert is_candidate[left, cells[right]].all()
    assert not is_candidate.all()


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [1e300, 1e300],
        [2.0, 2.0],
    ]
    ids = [*range(12), 20, 21, 22, 20, None]
    result_df = find_similar_vectors(make_vectors_df(spark, invalid + valid, ids))
    linked = [(20, 3, 20, True)] * 2 + [
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    assert collect_results(result_df) == to_multiset(
        [(i, 0, i, True) for i in range(12)] + linked
    )


def test_kmeans_centroids_converge_to_cluster_centers():
    rng = np.random.default_rng(8)
    unit_vectors = l2_normalize(
        np.tile(np.eye(3), (100, 1)) + rng.normal(scale=0.2, size=(300, 3))
    )
    assert np.diag(spherical_kmeans(unit_vectors, 3)).min() > 0.995
