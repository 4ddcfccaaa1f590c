from __future__ import annotations

from itertools import chain, cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starmart.llm.sentence_pieces import (
    PieceVocabulary,
    decode_pieces,
    encode_pieces,
    load_pieces,
)
from starmart.llm.tokenizing import read_tokenizer_file
from tests.llm.corpora import to_multiset

TEXTS = (
    st.text("the ringa.=-\n▁é語😀", max_size=80)
    | st.text(" a=", max_size=80)
    | st.text()
)


@pytest.fixture(scope="module")
def proto():
    return read_tokenizer_file(None, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram(proto):
    """Return the model proto with the same pieces and scores but the trainer's model type set to unigram."""
    return proto.replace(b"\x18\x02\x20", b"\x18\x01\x20")


def whole_lattice_viterbi(vocab, text):
    """Return the piece IDs of the best segmentation, building the full lattice before backtracking."""
    best = [(0.0, 0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + vocab.scored[piece][0], start, [vocab.scored[piece][1]])
            for start in range(max(end - 16, 0), end)
            if (piece := text[start:end]) in vocab.scored
        ]
        byte_fallback_ids = [3 + byte for byte in text[end - 1].encode()]
        candidates.append(
            (best[-1][0] + vocab.fallback_score, end - 1, byte_fallback_ids)
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    ids, end = [], len(text)
    while end:
        _, end, segment_ids = best[end]
        ids += reversed(segment_ids)
    return ids[::-1]


@settings(max_examples=300)
@given(TEXTS)
def test_streaming_finds_best_segmentation_and_round_trips(unigram, text):
    vocab = load_pieces(unigram)
    assert list(vocab.stream(text)) == whole_lattice_viterbi(vocab, text)
    ids = vocab.encode(pa.array([text]))
    assert ids.to_pylist() == [whole_lattice_viterbi(vocab, text and f" {text}")]
    assert vocab.decode(ids).to_pylist() == [text.encode()]


@settings(max_examples=30)
@given(st.lists(TEXTS, min_size=20))
def test_bpe_encoding_matches_sentencepiece(proto, texts):
    texts = [text.replace("▁", " " * 21) for text in texts]
    expected = SentencePieceProcessor(model_proto=proto).encode(texts, num_threads=1)
    assert load_pieces(proto).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("model", ["proto", "unigram"])
def test_only_long_words_use_streaming_encoder(request, monkeypatch, model):
    vocab = PieceVocabulary(request.getfixturevalue(model))
    streamed_words = []
    long_word = "nation" * 30
    texts = [
        f"the {long_word} ring",
        "é語😀 a\0b ▁  =====",
        "unheardofwordsruntogether x",
    ]
    original_stream = vocab.stream
    monkeypatch.setattr(
        vocab,
        "stream",
        lambda word: streamed_words.append(word) or original_stream(word),
    )
    assert vocab.encode(pa.array(texts)).to_pylist() == [
        [*original_stream(f" {text}")] for text in texts
    ]
    assert streamed_words == [f" {long_word}"]


def test_streaming_emits_ids_incrementally_for_unbounded_word(proto):
    word = "internationalisation"
    first_ids = list(islice(load_pieces(proto).stream(chain(" ", cycle(word))), 50))
    assert first_ids == SentencePieceProcessor(model_proto=proto).encode(word * 50)[:50]


def test_documents_round_trip_and_ids_match_sentencepiece(documents, corpus, proto):
    encoded_df = encode_pieces(documents)
    reference_tokenizer = SentencePieceProcessor(model_proto=proto)
    for row in encoded_df.collect():
        assert row["round_trip"]
        assert row["piece_ids"] == reference_tokenizer.encode(row["text"] or "")
    decoded_df = decode_pieces(encoded_df.drop("text"))
    assert to_multiset(decoded_df, "doc_id", "text") == to_multiset(
        (doc_id, text or "") for doc_id, text in corpus
    )


def test_decode_handles_null_control_and_invalid_ids(spark):
    expected = {
        None: "",
        (): "",
        (1, 2): "",
        (None,): "⁇ ",
        (-1,): "⁇ ",
        (3 + 0xFF,): "�",
    }
    cases_df = spark.createDataFrame(
        list(expected.items()), "piece_ids array<long>, wanted string"
    )
    assert all(
        row["text"] == row["wanted"] for row in decode_pieces(cases_df).collect()
    )
