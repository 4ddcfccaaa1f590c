"""Deduplicate passages using Rabin-Karp hashes of sliding word windows.

Each window has two hashes: one selects its shard and the other is its key within that shard. A
window can therefore only collide with the million or so in its shard, a probability of about 1e-13
regardless of corpus size. Each block of documents shuffles only its first occurrence of a window,
so even boilerplate found in a third of all documents adds just one record per block to its shard.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, when

from starmart.llm.arrays import (
    min_by_group,
    factorize,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from starmart.llm.parcels import BlockRequest, query_corpus, plan_shards
from starmart.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    flatten_spans,
    merge_windows,
)
from starmart.llm.tasks import (
    PART_BYTES,
    block_slices,
    checkpoint,
    select_keyed_texts,
    release_freed_memory,
    count_text_bytes,
    join_results,
)
from starmart.llm.texts import TextBuffer

TEXT_BYTES_PER_SHARD = 6 << 20
# The bases must be odd to be invertible modulo 2 ** 64.
_KEY_BASE = 0x9E3779B97F4A7C15
_SHARD_BASE = 0xD1342543DE82EF95


def remove_repeated_windows(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by starting word position, so rows with the same id
    and text do not deduplicate each other. Matches are computed on the original input. Words are
    compared exactly, ignoring the whitespace between them.

    Duplicate words and their trailing whitespace are removed from ``text``. Texts with nothing to
    remove, including null, empty and short ones, are unchanged. Adds ``n_words`` (before removal),
    ``removed_spans`` (maximal, in word positions) and ``n_removed``. Existing columns with these
    names are overwritten and the rest are preserved. Null ids sort last. Empty input yields empty
    output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    shards = plan_shards(
        documents.sparkSession, count_text_bytes(documents), TEXT_BYTES_PER_SHARD
    )
    spans_df = query_corpus(
        select_keyed_texts(documents),
        shards,
        partial(_build_window_request, window=window),
        _flag_duplicate_windows,
        partial(_compute_removed_spans, window=window),
        f"n_words long, removed_spans {SPANS_TYPE}",
    )
    joined_df = join_results(documents, checkpoint(spans_df, "repeated_windows"))
    has_spans = size("removed_spans") > 0
    cleaned_text = arrow_udf(_remove_word_spans, "string")(
        when(has_spans, col("text")), "removed_spans"
    )
    text = when(has_spans, cleaned_text).otherwise(col("text"))
    return joined_df.withColumns(
        {"text": text, "n_removed": total_span_length("removed_spans")}
    )


def rolling_hashes(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Return ``sum(tokens[i + j] * base ** (window - 1 - j))`` mod 2 ** 64 for each start ``i``."""
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _build_window_request(block: pa.RecordBatch, window: int) -> BlockRequest:
    n_words, keys, shard_keys = _hash_windows(block["text"], window)
    codes, keys = factorize(keys)
    shard_keys[codes] = shard_keys.copy()
    rows, starts = _window_positions(n_words, window)
    ids = block["doc_key"].to_numpy()[rows]
    first_ids, first_starts, is_later = _find_first_occurrences(
        codes, len(keys), ids, starts
    )
    return BlockRequest(
        [keys, first_ids, first_starts],
        shard_keys[: len(keys)],
        [n_words, codes, is_later],
    )


def _hash_windows(column: pa.Array, window: int) -> list[np.ndarray]:
    """Return the word count of each text, and the key hash and shard hash of each window."""
    chunks = []
    for block in block_slices(column, PART_BYTES):
        texts = TextBuffer.of(column[block])
        words = texts.words()
        tokens = texts.hashes(words.starts, words.ends)
        rows, starts = _window_positions(words.per_text, window)
        positions = sizes_to_offsets(words.per_text)[rows] + starts
        hashes = (
            rolling_hashes(tokens, window, base)[positions]
            for base in (_KEY_BASE, _SHARD_BASE)
        )
        chunks.append((words.per_text, *hashes))
    return [np.concatenate(values) for values in zip(*chunks)]


def _flag_duplicate_windows(
    keys: np.ndarray, ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Flag the duplicate windows in a shard, excluding the first occurrence of each."""
    codes, unique_keys = factorize(keys)
    is_duplicate = np.bincount(codes)[codes] > 1
    *_, is_later = _find_first_occurrences(
        codes[is_duplicate], len(unique_keys), ids[is_duplicate], starts[is_duplicate]
    )
    is_duplicate[np.flatnonzero(is_duplicate)] = is_later
    return is_duplicate


def _compute_removed_spans(
    answers: np.ndarray,
    n_words: np.ndarray,
    which: np.ndarray,
    later: np.ndarray,
    window: int,
) -> dict:
    rows, starts = _window_positions(n_words, window)
    duplicate_indices = np.flatnonzero(later | answers[which])
    spans = merge_windows(
        rows[duplicate_indices], starts[duplicate_indices], window, len(n_words)
    )
    return {"n_words": n_words, "removed_spans": spans}


def _window_positions(
    n_words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    n_windows = np.maximum(n_words - window + 1, 0)
    return segment_ids(n_windows), concat_ranges(0, n_windows)


def _find_first_occurrences(
    groups: np.ndarray, n_groups: int, ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id and start of each group's first occurrence, and a mask of later occurrences."""
    first_ids = min_by_group(groups, ids, n_groups)
    in_first_doc = ids == first_ids[groups]
    first_starts = min_by_group(groups[in_first_doc], starts[in_first_doc], n_groups)
    return first_ids, first_starts, ~in_first_doc | (starts > first_starts[groups])


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = []
    for block in block_slices(column, PART_BYTES):
        texts = TextBuffer.of(column[block])
        words = texts.words()
        rows, starts, ends = flatten_spans(spans[block])
        word_offsets = sizes_to_offsets(words.per_text)[rows]
        next_word_starts = np.append(words.starts, len(texts.data))[word_offsets + ends]
        byte_ends = np.minimum(next_word_starts, texts.offsets[rows + 1])
        chunks.append(
            texts.without(words.starts[word_offsets + starts], byte_ends).to_arrow()
        )
    release_freed_memory()
    return pa.concat_arrays(chunks).cast(pa.string())
