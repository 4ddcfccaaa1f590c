"""Deduplicate byte substrings using suffix arrays built by bucket-pointer refinement.

The suffixes of the corpus are partitioned so that those with the same first ``min_length`` bytes
land in the same shard, and each shard is sorted independently:

1. A suffix's *anchor* (minimizer) is the q-gram with the smallest hash in those bytes. Consecutive
   suffixes usually share an anchor, and each such *run* is shuffled as one short text snippet.
2. Anchors are counted across the corpus. A run with a unique anchor cannot match and is not
   shuffled. To avoid skew, the suffixes of a hot anchor are partitioned individually by a hash of
   all ``min_length`` bytes. All other runs are partitioned by anchor.
3. Each shard builds the suffix array of its distinct snippets, as in Schürmann and Stoye, "An
   incomplex algorithm for fast suffix array construction" (2007), and compares adjacent suffixes.

Hashes are used only for partitioning and matches are compared byte for byte, so the result is exact.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    octet_length,
    size,
    when,
)

from starmart.llm.arrays import (
    run_start_mask,
    min_by_group,
    sum_by_group,
    mix64,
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
    KEY_COLUMNS,
    checkpoint,
    select_keyed_texts,
    passing_table,
    count_text_bytes,
    text_or_empty,
    join_results,
)
from starmart.llm.texts import LOW_BYTE_MASKS, TextBuffer, sliding_uint64

TEXT_BYTES_PER_SHARD = 12 << 20
SNIPPETS_PER_SHARD = 30_000
# An anchor with more runs than this is a hot key, and its suffixes are spread across all shards.
HOT_ANCHOR_RUNS = 8192

_UNIQUE, _SHARED, _CROWDED = range(3)
_MAX_RUN_LENGTH = 27
_SNIPPET_BLOCK_BYTES = 2 << 20
# Process this many positions at a time so that array operations fit in the CPU cache.
_STRIDE = 1 << 15


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 50, *, crowded_runs: int = HOT_ANCHOR_RUNS
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches are computed on the
    original input and never cross document boundaries. Duplicates within a document, or between
    rows with the same id, are kept. Null ids sort last.

    Adds ``n_bytes``, ``removed_spans`` (maximal, in byte positions), ``n_removed`` and
    ``kept_bytes``, which is binary because a match may end mid-character. Existing columns with
    these names are overwritten and the rest are preserved. Empty input yields empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    spark = documents.sparkSession
    texts_df = select_keyed_texts(documents)
    classified_df = query_corpus(
        texts_df,
        plan_shards(spark, count_text_bytes(documents), TEXT_BYTES_PER_SHARD),
        partial(_build_anchor_request, length=min_length),
        partial(_classify_anchors, crowded_runs=crowded_runs),
        _classify_runs,
        "kinds binary, n_shared long",
    )
    with passing_table(
        classified_df.filter(col("n_shared") > 0), "shared_runs"
    ) as candidates_df:
        n_snippets = candidates_df.agg(F.sum("n_shared")).first()[0] or 0
        spans_df = query_corpus(
            texts_df.join(candidates_df, KEY_COLUMNS),
            plan_shards(spark, n_snippets, SNIPPETS_PER_SHARD),
            partial(_build_snippet_request, length=min_length),
            partial(_flag_duplicate_suffixes, length=min_length),
            partial(_compute_removed_spans, length=min_length),
            f"removed_spans {SPANS_TYPE}",
            _SNIPPET_BLOCK_BYTES,
        )
        spans_df = checkpoint(
            spans_df.filter(size("removed_spans") > 0), "repeated_bytes"
        )

    text_bytes = text_or_empty().cast("binary")
    has_spans = col("removed_spans").isNotNull()
    cleaned_bytes = arrow_udf(_remove_byte_spans, "binary")(
        when(has_spans, text_bytes), "removed_spans"
    )
    output_columns = {
        "n_bytes": octet_length(text_bytes).cast("long"),
        "kept_bytes": when(has_spans, cleaned_bytes).otherwise(text_bytes),
        "removed_spans": coalesce("removed_spans", array().cast(SPANS_TYPE)),
    }
    cleaned_df = join_results(documents, spans_df).withColumns(output_columns)
    return cleaned_df.withColumn("n_removed", total_span_length("removed_spans"))


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are first bucketed by their leading 8 bytes; a suffix's *pointer* is the start index of
    its bucket. A bucket with a common prefix of ``offset`` bytes is sorted by the pointers
    ``offset`` bytes ahead, then split. Pointers are updated in place, so later buckets are sorted
    by keys that are already refined. The data is treated as zero-padded at the end.
    """
    prefixes = sliding_uint64(data)[:-1].byteswap()
    suffixes = np.argsort(prefixes)
    pointers = np.full(len(data) + depth, -1)
    unsorted = _refine_buckets(
        suffixes, pointers, np.arange(len(data)), prefixes[suffixes]
    )
    offset = 8
    while offset < depth and len(unsorted):
        bucket_starts = np.flatnonzero(run_start_mask(pointers[suffixes[unsorted]]))
        still_unsorted = []
        for start, end in pairwise(
            [*bucket_starts[run_start_mask(bucket_starts // _STRIDE)], len(unsorted)]
        ):
            slots = unsorted[start:end]
            members = suffixes[slots]
            keys = pointers[members] * (len(data) + 1) + pointers[members + offset]
            order = np.argsort(keys)
            suffixes[slots] = members[order]
            still_unsorted.append(
                _refine_buckets(suffixes, pointers, slots, keys[order])
            )
        unsorted = np.concatenate(still_unsorted)
        offset = 2 * offset
    return suffixes


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets where the sorted keys change, and return the slots in non-singleton buckets."""
    is_start = run_start_mask(keys)
    pointers[suffixes[slots]] = np.maximum.accumulate(slots * is_start)
    return slots[~(is_start & np.roll(is_start, -1))]


class _SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes sharing an anchor, by row index, start offset and suffix count."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def cut(self, max_sizes: np.ndarray) -> _SuffixRuns:
        """Split each run into chunks of at most its maximum size. A maximum of 0 drops the run."""
        n_chunks = np.where(
            max_sizes > 0, -(-self.sizes // np.maximum(max_sizes, 1)), 0
        )
        run_ids = segment_ids(n_chunks)
        offsets = concat_ranges(0, n_chunks) * max_sizes[run_ids]
        sizes = np.minimum(self.sizes[run_ids] - offsets, max_sizes[run_ids])
        return _SuffixRuns(
            self.rows[run_ids],
            self.starts[run_ids] + offsets,
            sizes,
            self.anchors[run_ids],
        )


def _find_suffix_runs(texts: TextBuffer, length: int) -> _SuffixRuns:
    """Group suffixes of at least ``length`` bytes into runs. Runs depend only on their own text."""
    n_grams = min(_MAX_RUN_LENGTH, length // 2 + 2, length)
    packed_bytes = sliding_uint64(texts.data)
    n_suffixes = max(len(texts.data) - length + 1, 0)
    is_start = np.zeros(len(texts.data) + 1, bool)
    is_start[texts.offsets] = True
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, n_suffixes, _STRIDE):
        scan_start = max(start - 1, 0)
        end = min(start + _STRIDE, n_suffixes)
        minimizers = _compute_minimizers(
            packed_bytes[scan_start:], end - scan_start, length - n_grams + 1, n_grams
        )
        is_start[scan_start + 1 : end] |= minimizers[1:] != minimizers[:-1]
        anchors.append(minimizers[start - scan_start :][is_start[start:end]])
    positions = np.flatnonzero(is_start[:n_suffixes])
    rows = segment_ids(np.diff(np.searchsorted(positions, texts.offsets)))
    ends = np.minimum(
        np.append(positions, n_suffixes)[1:], texts.offsets[rows + 1] - length + 1
    )
    runs = _SuffixRuns(
        rows,
        positions - texts.offsets[rows],
        ends - positions,
        mix64(np.concatenate(anchors)),
    )
    return runs.cut(np.where(runs.sizes > 0, _MAX_RUN_LENGTH, 0))


def _compute_minimizers(
    packed_bytes: np.ndarray, n_suffixes: int, q: int, n_grams: int
) -> np.ndarray:
    """Return the minimum hash among the first ``n_grams`` q-grams of each suffix."""
    hashes = np.zeros(n_suffixes + n_grams - 1, np.uint64)
    for offset in range(0, q, 8):
        hashes ^= (
            packed_bytes[offset : offset + len(hashes)]
            & LOW_BYTE_MASKS[min(q - offset, 8)]
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    window_size = 1
    while window_size < n_grams:
        step = min(window_size, n_grams - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes


def _build_anchor_request(block: pa.RecordBatch, length: int) -> BlockRequest:
    runs = _find_suffix_runs(TextBuffer.of(block["text"]), length)
    codes, anchors = factorize(runs.anchors)
    # 32 hash bits are enough within a shard: a collision only shuffles a few extra snippets.
    records = [anchors.astype(np.uint32), np.bincount(codes)]
    runs_per_text = np.bincount(runs.rows, minlength=len(block))
    return BlockRequest(records, anchors, [runs_per_text, codes])


def _classify_anchors(
    anchors: np.ndarray, counts: np.ndarray, crowded_runs: int
) -> np.ndarray:
    codes, unique_anchors = factorize(anchors)
    totals = sum_by_group(codes, counts, len(unique_anchors))
    return np.select(
        [totals == 1, totals > crowded_runs], [_UNIQUE, _CROWDED], _SHARED
    )[codes]


def _classify_runs(
    answers: np.ndarray, runs_per_text: np.ndarray, which: np.ndarray
) -> dict:
    kinds = answers.astype(np.uint8)[which]
    offsets = sizes_to_offsets(runs_per_text)
    n_shared = np.diff(sizes_to_offsets(kinds != _UNIQUE)[offsets])
    return {"kinds": TextBuffer(kinds, offsets).to_arrow(), "n_shared": n_shared}


def _build_snippet_request(block: pa.RecordBatch, length: int) -> BlockRequest:
    """Encode runs as fixed-width snippets: text bytes, zero padding and a final suffix count."""
    texts = TextBuffer.of(block["text"])
    kinds = TextBuffer.of(block["kinds"]).data
    runs = _find_suffix_runs(texts, length)
    hot_anchors = runs.anchors[kinds == _CROWDED]
    runs = runs.cut(np.array([0, _MAX_RUN_LENGTH, 1])[kinds])
    positions = texts.offsets[runs.rows] + runs.starts
    width = length + _MAX_RUN_LENGTH
    snippets = sliding_window_view(
        np.append(texts.data, np.zeros(width, np.uint8)), width
    )[positions]
    snippets *= _snippet_text_mask(runs.sizes, length)
    snippets[:, -1] = runs.sizes

    ids = block["doc_key"].to_numpy()[runs.rows]
    codes, snippets, first_ids = _deduplicate_snippets(snippets, ids)
    first_indices = min_by_group(codes, np.arange(len(codes)), len(snippets))
    shard_keys = runs.anchors[first_indices]
    positions = positions[first_indices]
    is_hot = np.isin(shard_keys, hot_anchors)
    shard_keys[is_hot] = texts.hashes(positions[is_hot], positions[is_hot] + length)
    runs_per_text = np.bincount(runs.rows, minlength=len(block))
    block_state = [
        runs_per_text,
        runs.starts,
        runs.sizes,
        codes,
        ids > first_ids[codes],
    ]
    return BlockRequest([snippets, first_ids], shard_keys, block_state)


def _snippet_text_mask(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask selecting the text bytes of each snippet."""
    return np.tri(_MAX_RUN_LENGTH + 1, length + _MAX_RUN_LENGTH, length - 2, bool)[
        sizes
    ]


def _deduplicate_snippets(
    snippets: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dictionary codes, the distinct snippets and the minimum id of each of those."""
    count, width = snippets.shape
    buffers = [None, pa.py_buffer(snippets.ravel())]
    encoded = pa.Array.from_buffers(
        pa.binary(width), count, buffers
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_snippets = TextBuffer.of(encoded.dictionary).data
    return (
        codes,
        unique_snippets.reshape(-1, width),
        min_by_group(codes, ids, len(encoded.dictionary)),
    )


def _flag_duplicate_suffixes(
    snippets: np.ndarray, ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a bitmask per snippet of the suffixes whose prefix also occurs under a smaller id."""
    codes, snippets, first_ids = _deduplicate_snippets(snippets, ids)
    sizes = snippets[:, -1].astype(np.int64)
    data = snippets[_snippet_text_mask(sizes, length)]
    offsets = sizes_to_offsets(sizes + length - 1)
    suffix_to_snippet = np.full(len(data), -1, np.int32)
    suffix_to_snippet[concat_ranges(offsets[:-1], sizes)] = segment_ids(sizes)

    suffixes = build_suffix_array(data, length)
    suffixes = suffixes[suffix_to_snippet[suffixes] >= 0]
    snippet_ids = suffix_to_snippet[suffixes]
    prefix_ids = np.cumsum(_differs_from_previous(data, suffixes, length)) - 1
    doc_ids = first_ids[snippet_ids]
    is_duplicate = (
        doc_ids > min_by_group(prefix_ids, doc_ids, prefix_ids[-1] + 1)[prefix_ids]
    )
    snippet_ids = snippet_ids[is_duplicate]
    suffixes = suffixes[is_duplicate]
    bitmasks = sum_by_group(
        snippet_ids, 1 << (suffixes - offsets[snippet_ids]), len(snippets)
    )
    return np.where(ids > first_ids[codes], (1 << sizes[codes]) - 1, bitmasks[codes])


def _differs_from_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    packed_bytes = sliding_uint64(data)
    matches = np.arange(1, len(suffixes))
    for offset in range(0, length, 8):
        diff = (
            packed_bytes[suffixes[matches] + offset]
            ^ packed_bytes[suffixes[matches - 1] + offset]
        )
        matches = matches[(diff & LOW_BYTE_MASKS[min(length - offset, 8)]) == 0]
    differs = np.ones(len(suffixes), bool)
    differs[matches] = False
    return differs


def _compute_removed_spans(
    answers: np.ndarray,
    runs_per_text: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    which: np.ndarray,
    later_in_block: np.ndarray,
    length: int,
) -> dict:
    bitmasks = np.where(later_in_block, -1, answers[which])
    sizes = sizes * (bitmasks != 0)
    run_ids = segment_ids(sizes)
    offsets = concat_ranges(0, sizes)
    duplicate_indices = np.flatnonzero(bitmasks[run_ids] >> offsets & 1)
    run_ids = run_ids[duplicate_indices]
    offsets = offsets[duplicate_indices]
    rows = segment_ids(runs_per_text)[run_ids]
    return {
        "removed_spans": merge_windows(
            rows, starts[run_ids] + offsets, length, len(runs_per_text)
        )
    }


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = TextBuffer.of(column)
    rows, starts, ends = flatten_spans(spans)
    return texts.without(
        texts.offsets[rows] + starts, texts.offsets[rows] + ends
    ).to_arrow()
