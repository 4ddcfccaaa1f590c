"""Vectorized word splitting and hashing over a block of texts held in one byte buffer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm.arrays import mix64, sizes_to_offsets, combine_chunks

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_SLICE_BYTES = 32


class WordSpans(NamedTuple):
    """Byte offsets of all words in a block, and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty texts."""
        values = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large_binary = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_binary.cast(pa.binary())

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return TextBuffer(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def words(self, word_mask: np.ndarray | None = None) -> WordSpans:
        """Return the spans that match ``WORD_PATTERN``, or the byte runs set in ``word_mask``."""
        if word_mask is None:
            word_mask = (self.data != 0x20) & ((self.data - np.uint8(0x09)) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.diff(np.searchsorted(starts, self.offsets)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each slice that depends only on its bytes."""
        windows = sliding_uint64(self.data)
        sizes = ends - starts
        hashes = mix64(
            mix64(sizes) ^ (windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_SLICE_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                windows[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : ends[index]]
            )
        return hashes

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Return a copy with the given slices removed.

        The slices must be sorted and disjoint, and must not cross text boundaries.
        """
        bounds = np.concatenate(
            [[0], np.stack([starts, ends], 1).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        offset_shifts = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBuffer(self.data[keep_mask], self.offsets - offset_shifts)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded eight-byte window at each offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
