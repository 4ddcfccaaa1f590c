"""Word shingling, MinHash signatures, LSH band keys and odd sketches.

An odd sketch flips one bit for each value in a MinHash signature. Values shared by two documents
cancel in the XOR of their sketches, so the Hamming distance reflects only those that differ. At
high similarities, a 128-byte sketch is almost as accurate as the 2,048-byte signature
(Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches",
2014).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import run_start_mask, mix64, sizes_to_offsets
from starmart.llm.texts import TextBuffer

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024
# Maximum probability that a pair exactly at the threshold shares no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Prune pairs whose estimate is more than this (about five standard errors) below the threshold.
ESTIMATE_MARGIN = 0.13

_PERMUTATIONS = (mix64(np.arange(NUM_PERMUTATIONS)) | np.uint64(1)).astype(np.uint32)
_SHINGLES_PER_BATCH = 256


def shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes.

    A text with at least one word but fewer than ``shingle_words`` forms a single shingle.
    """
    texts = TextBuffer.of(column).lower()
    words = texts.words()
    hashes = texts.hashes(words.starts, words.ends)
    offsets = sizes_to_offsets(words.per_text)
    remaining_words = np.repeat(offsets[1:], words.per_text) - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, shingle_words):
        extended_hashes = mix64(shingles[:-step]) + hashes[step:]
        np.copyto(
            shingles[:-step], extended_hashes, where=remaining_words[:-step] > step
        )
    counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    )
    return [
        text_shingles[run_start_mask(text_shingles)].view(np.int64)
        for text_shingles in sorted_shingles
    ]


def minhash_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one signature row per set, hashing each permutation's index with its minimum value."""
    min_hashes = np.full((len(sets), NUM_PERMUTATIONS), 2**32 - 1, np.uint32)
    for row, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
            np.minimum(row, (batch[:, None] * _PERMUTATIONS).min(axis=0), out=row)
    return mix64(min_hashes + (np.arange(NUM_PERMUTATIONS) << 32))


def band_keys(signatures: np.ndarray, threshold: float) -> np.ndarray:
    """Return one key per LSH band, using the longest bands within ``MAX_FALSE_NEGATIVE_RATE``."""
    band_size = max(
        r
        for r in range(1, 33)
        if (1 - threshold**r) ** (NUM_PERMUTATIONS // r) <= MAX_FALSE_NEGATIVE_RATE
    )
    bands = signatures[:, : NUM_PERMUTATIONS // band_size * band_size].reshape(
        len(signatures), -1, band_size
    )
    return bands.sum(axis=2).view(np.int64)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return the parity of the number of signature values mapped to each bit, in 64-bit words."""
    bit_indices = (signatures % np.uint64(SKETCH_BITS)).view(np.int64)
    bit_indices += SKETCH_BITS * np.arange(len(signatures))[:, None]
    parities = np.zeros(len(signatures) * SKETCH_BITS, np.uint8)
    np.add.at(parities, bit_indices.ravel(), np.uint8(1))
    return np.packbits(parities & 1).view(np.int64).reshape(len(signatures), -1)


def estimated_similarity(hamming_distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    parity_bias = np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def max_hamming_distance(threshold: float) -> int:
    """Return the largest Hamming distance at which a pair qualifies for exact verification."""
    # Estimates of lower similarities are less precise and need a wider margin.
    margin = ESTIMATE_MARGIN * max(1, math.exp(3 * (0.8 - threshold)))
    estimates = estimated_similarity(np.arange(SKETCH_BITS + 1))
    return int(np.count_nonzero(estimates >= threshold - margin)) - 1
