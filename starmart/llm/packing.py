"""Build padding-free training sequences by power-of-two decomposition.

A document of 2,348 tokens becomes sequences of 1024, 1024, 256, 32, 8 and 4 tokens. Sequences of
equal length form a bucket, from which a trainer samples batches that need neither padding nor
cross-document masks (Pouransari et al., "Dataset Decomposition", 2024). No shuffle is required.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starmart.llm.arrays import to_list_array, from_lists, sizes_to_offsets, segment_ids
from starmart.llm.tasks import map_blocks, text_or_empty
from starmart.llm.texts import TextBuffer
from starmart.llm.tokenizing import WordCache, read_tokenizer_file

SEQUENCE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, bucket int, sequence_id long, "
    "token_ids binary"
)
# Sequence id layout, from high to low bits: bucket, partition id, and a counter for that pair.
_BUCKET_SHIFT, _TASK_SHIFT = 58, 33


def pack_documents(
    documents: DataFrame,
    max_length: int = 1024,
    *,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into sequences of power-of-two lengths.

    ``tokenizer`` is the path to a byte-level BPE file for the ``tokenizers`` library. Each output
    row is one sequence: the document's id and token count, the ``start`` and ``length`` within it,
    the ``bucket`` (log2 of the length), and ``token_ids`` as little-endian 32-bit integers.
    ``sequence_id`` is unique and sorts by bucket; it has gaps and depends on input partitioning.

    A null or empty text yields one sequence containing only ``end_id``. Every row is packed,
    including those with null or duplicate ids. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < max_length < 2**31 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    definition = read_tokenizer_file(tokenizer, "byte_bpe_50k.json")
    _require_byte_level(json.loads(definition))
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    build_sequences = partial(
        _build_sequences, definition=definition, max_length=max_length, end_id=end_id
    )
    # Sort so that sequence ids are deterministic across task retries.
    return map_blocks(
        texts.sortWithinPartitions("doc_id", "text"), build_sequences, SEQUENCE_SCHEMA
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new directory, with one Parquet partition ``length=N`` per bucket."""
    sequences.write.partitionBy("length").parquet(path, compression="zstd")


def decompose_lengths(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and bucket, longest first within each document."""
    buckets = np.arange(max_length.bit_length())[::-1]
    counts = sizes[:, None] >> buckets
    counts[:, 1:] &= 1
    return segment_ids(counts.sum(axis=1)), np.repeat(
        np.tile(buckets, len(sizes)), counts.ravel()
    )


def _build_sequences(
    blocks: Iterator[pa.RecordBatch], definition: bytes, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    partition_bits = TaskContext.get().partitionId() << _TASK_SHIFT
    next_ids = [
        bucket << _BUCKET_SHIFT | partition_bits
        for bucket in range(max_length.bit_length())
    ]
    for block in blocks:
        texts = TextBuffer.of(block["text"])
        token_ids, sizes = from_lists(
            _get_word_cache(definition).encode(texts, _find_word_ends(texts.data))
        )
        token_ids = np.insert(token_ids, np.cumsum(sizes), end_id)
        sizes = sizes + 1
        doc_indices, buckets = decompose_lengths(sizes, max_length)
        offsets = sizes_to_offsets(1 << buckets)
        sequence_ids = np.empty(len(doc_indices), np.int64)
        for bucket, count in enumerate(np.bincount(buckets)):
            sequence_ids[buckets == bucket] = next_ids[bucket] + np.arange(count)
            next_ids[bucket] += count
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": offsets[:-1] - sizes_to_offsets(sizes)[doc_indices],
                "length": 1 << buckets,
                "doc_tokens": sizes[doc_indices],
                "bucket": buckets.astype(np.int32),
                "sequence_id": sequence_ids,
                "token_ids": TextBuffer(
                    token_ids.view(np.uint8), 4 * offsets
                ).to_arrow(),
            }
        )


def _require_byte_level(definition: dict) -> None:
    """Validate that the tokenizer is a plain byte-level BPE that splits on whitespace.

    Word-by-word encoding matches the tokenizer's own output only if no token spans two words.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
            for t in added_tokens
        )
    ):
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE that splits at white space"
        )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag spaces and line feeds that follow a character known not to be Unicode whitespace."""
    after_non_space = np.zeros(len(data), bool)
    after_non_space[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_non_space[2:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    return after_non_space & ((data == 0x20) | (data == 0x0A))


@lru_cache(maxsize=1)
def _get_word_cache(definition: bytes) -> WordCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        [encoding] = tokenizer.encode_batch_fast(
            [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.int32)
        offsets = np.searchsorted(
            sizes_to_offsets(token_byte_lengths[token_ids]),
            TextBuffer.of(words).offsets,
        )
        return to_list_array(token_ids, np.diff(offsets))

    return WordCache(encode_words)
