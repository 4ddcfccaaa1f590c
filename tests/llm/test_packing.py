from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import tokenizing
from starmart.llm.packing import decompose_lengths, pack_documents, write_buckets
from starmart.llm.texts import TextBuffer
from tests.llm.corpora import to_multiset, make_documents_df

# Synthetic texts that exercise the tokenizer's splitting rules.
TOKENIZER_EDGE_CASES = [
    "it's  we'll\n\n 'd \n's x  y  z\u0085 é é\n  end  ",
    "one <|endoftext|> two<|endoftext|>three  <|endoftext|>",
    "12 345,6 !? \t\r\n語 語\n😀 \x1f \x7f a",
]


def brute_force_pack(rows, max_length):
    """Yield (document ID, start offset, length, document length, token IDs) for each chunk."""
    tokenizer = Tokenizer.from_buffer(
        tokenizing.read_tokenizer_file(None, "byte_bpe_50k.json")
    )
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while remaining := len(token_ids) - start:
            length = min(max_length, 1 << remaining.bit_length() - 1)
            token_bytes = np.array(token_ids[start : start + length], "<u4").tobytes()
            yield doc_id, start, length, len(token_ids), token_bytes
            start += length


@pytest.mark.parametrize("max_length", [16, 1024])
def test_chunk_token_ids_match_reference_tokenizer(spark, corpus, max_length):
    rows = [*corpus, *enumerate(TOKENIZER_EDGE_CASES, 1000)]
    chunks = pack_documents(make_documents_df(spark, rows), max_length).collect()
    actual = to_multiset((*chunk[:4], bytes(chunk["token_ids"])) for chunk in chunks)
    assert actual == to_multiset(brute_force_pack(rows, max_length))
    assert all(chunk["length"] == 2 ** chunk["bucket"] for chunk in chunks)
    lengths = dict(sorted((chunk["sequence_id"], chunk["length"]) for chunk in chunks))
    assert list(lengths.values()) == sorted(chunk["length"] for chunk in chunks)


def test_decomposes_lengths_into_powers_of_two():
    row_indices, buckets = decompose_lengths(np.array([2348, 1]), 1024)
    assert (1 << buckets).tolist() == [1024, 1024, 256, 32, 8, 4, 1]
    assert row_indices.tolist() == [0, 0, 0, 0, 0, 0, 1]


def test_write_buckets_partitions_by_length(spark, tmp_path):
    write_buckets(
        pack_documents(make_documents_df(spark, [(1, "a b c d"), (2, "")])),
        f"{tmp_path}/buckets",
    )
    assert sorted(path.name for path in tmp_path.glob("*/length=*")) == [
        "length=1",
        "length=4",
    ]


def test_rejects_invalid_max_length_and_tokenizer(documents):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents, 1000)
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents, tokenizer=f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_word_cache_evicts_least_recently_used_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2)
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = tokenizing.WordCache(encode_words)
    for words in (["aa", "aa"], ["bb"], ["aa", "cc"], ["dd"], ["bb", "aa"]):
        encoded = cache.encode(
            TextBuffer.of(pa.array(words)), np.zeros(2 * len(words), bool)
        )
        assert [bytes(token_ids).decode() for token_ids in encoded.to_pylist()] == words
    assert cache_misses == ["aa", "bb", "cc", "dd", "bb"]
