"""Shared tokenizer utilities: loading vocabulary files and caching token ids per distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import to_list_array
from starmart.llm.texts import TextBuffer

# Capacity of each worker's token id cache, in bytes of distinct words.
REMEMBERED_BYTES = 10 << 20
_WORDS_PER_BATCH = 4096


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class WordCache:
    """Encodes texts word by word, with an LRU cache of each word's token ids."""

    def __init__(
        self,
        encode_words: Callable[[pa.StringArray], pa.ListArray],
        batch_size: int = _WORDS_PER_BATCH,
    ):
        self._encode_words = encode_words
        self._at_once = batch_size
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: TextBuffer, split_mask: np.ndarray) -> pa.ListArray:
        """Return each text's token ids. ``split_mask`` marks bytes that always start a token."""
        split_mask = np.append(split_mask, True)
        split_mask[texts.offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = TextBuffer(texts.data, word_offsets).to_arrow().dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        text_bounds = token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, texts.offsets)
        ]
        return to_list_array(token_ids.values, np.diff(text_bounds))

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        starts = range(0, len(misses), self._at_once)
        encoded = [
            self._encode_words(misses.slice(start, self._at_once)) for start in starts
        ]
        token_ids = pa.concat_arrays([self._ids, *encoded]).take(cache_indices)

        unused_indices = np.flatnonzero(input_indices < 0)
        sizes = pc.binary_length(self._words).to_numpy()[unused_indices]
        retained_indices = unused_indices[np.cumsum(sizes) <= REMEMBERED_BYTES]
        self._words = pa.concat_arrays([words, self._words.take(retained_indices)])
        self._ids = pa.concat_arrays([token_ids, self._ids.take(retained_indices)])
        return token_ids
