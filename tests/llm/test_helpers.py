from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.arrays import label_components
from starmart.llm.ngram_tables import count_distinct_rows, factorize_rows
from starmart.llm.parcels import (
    MAX_FAN_OUT,
    ShuffleRouter,
    gather_records,
    pack,
    unpack,
)
from starmart.llm.tasks import block_slices, passing_table
from starmart.llm.texts import TextBuffer
from starmart.storage.folders import glob_paths
from tests.llm.corpora import split_lowercase_words

many_examples = settings(max_examples=200)
integers = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))
texts = st.lists(st.none() | st.text("aB é\t\n\x0b\x1c 語", max_size=60) | st.text())


@many_examples
@given(st.lists(integers | integers.map(sorted), max_size=4))
def test_pack_unpack_round_trip(columns):
    restored = unpack(pack(*(np.array(column, np.int64) for column in columns)))
    assert [column.tolist() for column in restored] == columns


def test_routes_records_by_address_preserving_order():
    rows = np.arange(12, dtype=np.uint8).reshape(4, 3)
    messages = ShuffleRouter.to(2).deal(
        np.array([70_000, 1, 70_000, 1]), 9, np.array([4, 3, 2, 1]), rows
    )
    senders, values, matrix = gather_records(messages)
    assert messages["address"].to_pylist() == [1, 70_000]
    assert (values.tolist(), senders.tolist()) == ([3, 1, 4, 2], [9] * 4)
    assert matrix.tolist() == rows[[1, 3, 0, 2]].tolist()


def test_block_fan_out_is_bounded_for_millions_of_shards():
    addresses = np.arange(0, 20_000_000, 400)
    assert (
        len(ShuffleRouter.to(20_000_000).deal(addresses, 0))
        <= MAX_FAN_OUT
        < len(addresses)
    )


@many_examples
@given(texts)
def test_splits_words_and_hashes_them_without_collisions(values):
    buffer = TextBuffer.of(pa.array(["skipped", *values], pa.string())[1:]).lower()
    words = buffer.words()
    expected = [split_lowercase_words(value) for value in values]
    actual = [
        buffer.data[start:end].tobytes().decode() for start, end in zip(*words[:2])
    ]
    assert actual == [word for text_words in expected for word in text_words]
    assert words.per_text.tolist() == [len(text_words) for text_words in expected]
    hashes = buffer.hashes(words.starts, words.ends).tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(hashes, actual)))


@many_examples
@given(texts, st.integers(1, 80))
def test_blocks_cover_all_rows_and_exceed_limit_by_at_most_one_text(values, limit):
    blocks = [
        values[span] for span in block_slices(pa.array(values, pa.string()), limit)
    ]
    assert [value for block in blocks for value in block] == values
    assert all(
        sum(len((value or "").encode()) for value in block[:-1]) <= limit
        for block in blocks
    )


@many_examples
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**38])] * 3)))
def test_distinct_rows_are_sorted_even_if_packed_key_overflows(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    (distinct, codes), (keys, counts) = factorize_rows(columns), count_distinct_rows(
        columns
    )
    assert list(zip(zip(*keys), counts)) == sorted(Counter(rows).items())
    distinct = list(zip(*(column.tolist() for column in distinct)))
    assert distinct == sorted(set(rows))
    assert [distinct[code] for code in codes] == rows


@many_examples
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_labels_connected_components_by_smallest_node(edges):
    expected = list(range(20))
    for src, dst in edges:
        edge_roots = expected[src], expected[dst]
        expected = [
            min(edge_roots) if root in edge_roots else root for root in expected
        ]
    assert (
        label_components(*np.array(edges, np.int64).reshape(-1, 2).T, 20).tolist()
        == expected
    )


def test_temporary_table_is_deleted_on_exit(spark):
    with passing_table(spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3
        path = numbers_df.inputFiles()[0]
    assert not glob_paths(spark, path)
