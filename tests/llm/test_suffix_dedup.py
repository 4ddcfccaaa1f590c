from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from tests.llm.corpora import to_multiset, make_documents_df, rank


def brute_force(rows, length):
    """Yield the expected (doc_id, byte count, removed count, removed spans, kept bytes) for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen_rank = {}
    for doc_id, data in sorted(rows, key=lambda row: rank(row[0])):
        for start in range(len(data) - length + 1):
            first_seen_rank.setdefault(data[start : start + length], rank(doc_id))
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank[data[start : start + length]] < rank(doc_id):
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), spans, kept_bytes


def collect_results(deduped_df):
    rows = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    ).collect()
    return to_multiset(
        (*row[:3], tuple(map(tuple, row[3])), bytes(row[4])) for row in rows
    )


@pytest.mark.parametrize(("length", "crowded_runs"), [(50, 3), (11, 20), (1, 500)])
def test_dedup_matches_brute_force(documents, corpus, length, crowded_runs):
    deduped_df = remove_repeated_bytes(documents, length, crowded_runs=crowded_runs)
    assert collect_results(deduped_df) == to_multiset(brute_force(corpus, length))


def test_dedup_matches_brute_force_with_relayed_shuffle(documents, corpus, many_shards):
    assert collect_results(remove_repeated_bytes(documents)) == to_multiset(
        brute_force(corpus, 50)
    )


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=120))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, text[30:90]),
        (4, text[:49] + "!"),
        (5, text[:50]),
    ]
    deduped_df = remove_repeated_bytes(make_documents_df(spark, rows, partitions=1))
    assert to_multiset(deduped_df, "doc_id", "n_removed") == to_multiset(
        [(1, 0), (2, 0), (3, 0), (4, 0), (5, 50)]
    )


def assert_sorted(data: bytes, depth: int):
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(data)))
    assert prefixes == sorted(prefixes)


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"\xff" * 20])), st.integers(1, 70)
)
def test_suffix_array_is_sorted_to_requested_depth(parts, depth):
    assert_sorted(b"".join(parts), depth)


def test_pointer_updates_within_a_pass_preserve_sort_order():
    rng = random.Random(2)
    phrases = [rng.randbytes(13).replace(b"\0", b"x") for _ in range(4)]
    assert_sorted(b"".join(rng.choices(phrases, k=12_000)), 50)
