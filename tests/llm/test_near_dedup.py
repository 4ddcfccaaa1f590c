from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import minhash
from starmart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    rank,
)


def brute_force_dedup(rows, shingle_size):
    """Yield (document ID, distinct shingle count, component ID, kept flag) for each row."""
    shingle_sets = []
    for _, text in rows:
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        component_id = min((rows[member][0] for member in component), key=rank)
        yield doc_id, len(shingles), component_id, component_id == doc_id


def collect_results(df):
    return to_multiset(df, "doc_id", "n_shingles", "component_id", "kept")


def test_edge_case_components_match_brute_force(documents, corpus):
    assert collect_results(find_near_duplicates(documents)) == to_multiset(
        brute_force_dedup(corpus, 5)
    )


def test_clusters_near_threshold_match_brute_force(spark, like_a_cluster):
    rng = random.Random(4)
    base = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    # The first texts become the pivots of most buckets but are too dissimilar to match any others.
    outliers = [apply_random_edits(rng, base, 9) for _ in range(60)]
    variants = [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(150)]
    rows = list(
        enumerate(outliers + rng.sample(variants + chain, len(variants) + len(chain)))
    )
    result_df = find_near_duplicates(make_documents_df(spark, rows), 2, tile_nodes=32)
    assert collect_results(result_df) == to_multiset(brute_force_dedup(rows, 2))


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    rows = [
        (1, "a b c d"),
        (2, "A B C D e"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, ""),
        (6, None),
    ]
    duplicates = [rows[0], rows[4], (None, "x y"), (None, "x y")]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows + duplicates), shingle_words=1
    )
    assert to_multiset(deduped_df) == to_multiset([rows[0], *rows[2:], (None, "x y")])


@pytest.mark.parametrize(
    ("shared", "tolerance"), [(800, 0.03), (900, 0.02), (990, 0.006)]
)
def test_odd_sketch_error_decreases_as_similarity_increases(shared, tolerance):
    unions = np.random.default_rng(5).integers(2**63, size=(200, 1000))
    n_exclusive = (1000 - shared) // 2
    left, right = (
        minhash.odd_sketches(minhash.minhash_signatures(sets))
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    hamming_distances = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
    errors = minhash.estimated_similarity(hamming_distances) - shared / 1000
    assert np.sqrt(np.mean(errors**2)) < tolerance
    assert hamming_distances.max() <= minhash.max_hamming_distance(0.8)
