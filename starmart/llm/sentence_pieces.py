"""SentencePiece encoding with a streaming Viterbi algorithm, and the matching decoding.

For a unigram model, the best path through a text is the one with the highest total piece score.
For a BPE model, a transition is valid only if BPE merging would reproduce its piece and the
previous piece. Exactly one path consists only of valid transitions, and it equals the BPE output.

Texts are not normalised. A leading space is added, as in SentencePiece, and out-of-vocabulary
characters (including a literal ``▁``) use byte fallback, so encoding is lossless.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from starmart.llm.arrays import to_list_array, factorize, sizes_to_offsets
from starmart.llm.tasks import block_slices, ship_package, text_or_empty
from starmart.llm.texts import TextBuffer
from starmart.llm.tokenizing import WordCache, read_tokenizer_file

# SentencePiece scores an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "
_BLOCK_BYTES = 4 << 20
_MAX_CACHED_STEPS = 1 << 18
# Maximum batch size (in words) and word length (in characters) for vectorised Viterbi.
_WORDS_ABREAST, _SHORT_WORD = 1 << 16, 48
_CODE_POINT_BITS = 21
# Protobuf field numbers of the trainer spec and the model type, and the enum value for BPE.
_TRAINER_SPEC, _MODEL_TYPE, _BPE = 2, 3, 2


def encode_pieces(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``piece_ids`` and a ``round_trip`` flag that is true if they decode to the input text.

    ``model`` is a SentencePiece model file with byte fallback. Null or empty text yields no ids.
    Only ``text`` is read, so null or duplicate document ids have no effect. Existing columns with
    either output name are overwritten and the rest are preserved. Empty input yields empty output.
    """
    proto = _load_validated_model(documents, model)

    def encode(column: pa.Array) -> pa.Array:
        vocab, chunks = load_pieces(proto), []
        for block in block_slices(column, _BLOCK_BYTES):
            ids = vocab.encode(column[block])
            round_trip = pc.equal(vocab.decode(ids), column[block].cast(pa.binary()))
            chunks.append(
                pa.StructArray.from_arrays(
                    [ids, round_trip], ["piece_ids", "round_trip"]
                )
            )
        return pa.concat_arrays(chunks)

    encoded = arrow_udf(encode, "piece_ids array<int>, round_trip boolean")(
        text_or_empty()
    )
    return documents.withColumns(
        {name: encoded[name] for name in ("piece_ids", "round_trip")}
    )


def decode_pieces(df: DataFrame, model: str | None = None) -> DataFrame:
    """Decode ``piece_ids`` into the ``text`` column.

    Null lists and control pieces decode to an empty string. Null and unknown ids become ``⁇``,
    and byte pieces that form invalid UTF-8 become U+FFFD.
    """
    proto = _load_validated_model(df, model)

    def decode(ids: pa.Array) -> pa.Array:
        return load_pieces(proto).decode(ids)

    decoded = arrow_udf(decode, "binary")("piece_ids")
    return df.withColumn("text", make_valid_utf8(decoded.cast("string")))


def _load_validated_model(df: DataFrame, model: str | None) -> bytes:
    proto = read_tokenizer_file(model, "piece_bpe_32k.model")
    load_pieces(proto)
    ship_package(df.sparkSession)
    return proto


@lru_cache(maxsize=1)
def load_pieces(proto: bytes) -> PieceVocabulary:
    return PieceVocabulary(proto)


class PieceVocabulary:
    """The vocabulary of a SentencePiece model, with ``▁`` replaced by a space."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        self.scored: dict[str, tuple[float, int]] = {}
        self._byte_ids = {}
        self._unknown = model.unk_id()
        piece_bytes = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace("▁", " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes.fromhex(piece[3:-1]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                piece_bytes.append(
                    _UNKNOWN_TEXT.encode() if piece_id == self._unknown else b""
                )
            else:
                piece_bytes.append(piece.encode())
                if not model.is_unused(piece_id):
                    self.scored[piece] = (model.get_score(piece_id), piece_id)
        if len(self._byte_ids) != 256:
            raise ValueError("The model must have byte fallback")
        trie_entries, self._allowed = self.scored, None
        if (
            _read_proto_field(_read_proto_field(proto, _TRAINER_SPEC), _MODEL_TYPE)
            == _BPE
        ):
            trie_entries = {
                piece: (0.0, piece_id) for piece, (_, piece_id) in self.scored.items()
            }
            self._allowed = lru_cache(_MAX_CACHED_STEPS)(self._survive_merging)
        self.fallback_score = min(trie_entries.values())[0] - UNKNOWN_PENALTY
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._trie = _build_trie(trie_entries)
        self._nodes = _flatten_trie(self._trie)
        self._spans_words = any(" " in piece.lstrip(" ") for piece in self.scored)
        self._cache = WordCache(self._encode_words, _WORDS_ABREAST)

    def stream(self, chars: Iterable[str]) -> Iterator[int]:
        """Yield the ids of the best segmentation as soon as later input cannot change them.

        The window holds one entry per start position of a partial piece match, so its size is
        bounded by the longest piece. Each entry stores the best path to that position as
        backpointers ``(position, ids, previous, piece)``. The common prefix of these paths is
        committed. Ties are broken in favour of the path with the longest last piece.
        """
        trie = self._trie
        is_allowed = self._allowed
        window = []
        score, path = 0.0, [0, (), None, ""]
        committed = path
        for position, char in enumerate(chars, 1):
            window.append((trie, score, path))
            fallback_score = score + self.fallback_score
            prev_path = path
            score = None
            active = []
            for children, start_score, start_path in window:
                if node := children.get(char):
                    subtrie, piece_score, ids, piece = node
                    if subtrie:
                        active.append((subtrie, start_score, start_path))
                    improved = ids and (
                        score is None or start_score + piece_score > score
                    )
                    if improved and (
                        is_allowed is None or is_allowed(start_path[3], piece)
                    ):
                        score = start_score + piece_score
                        path = [position, ids, start_path, piece]
            if score is None or fallback_score > score:
                byte_ids = [self._byte_ids[byte] for byte in char.encode()]
                score = fallback_score
                path = [position, byte_ids, prev_path, char]
            window = active
            if not window or window[0][2] is not committed:
                common_prefix = path
                for _, _, other_path in window:
                    while other_path is not common_prefix:
                        if other_path[0] > common_prefix[0]:
                            other_path = other_path[2]
                        else:
                            common_prefix = common_prefix[2]
                if common_prefix is not committed:
                    yield from _backtrack_ids(common_prefix)
                    committed, common_prefix[2] = common_prefix, None
        yield from _backtrack_ids(path)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. Words are independent unless a piece spans two words."""
        prefixed = pc.binary_replace_slice(column, 0, 0, " ")
        texts = TextBuffer.of(pc.if_else(pc.equal(column, ""), column, prefixed))
        split_mask = np.zeros(len(texts.data), bool)
        if not self._spans_words:
            split_mask[1:] = (texts.data[1:] == 0x20) & (texts.data[:-1] != 0x20)
        return self._cache.encode(texts, split_mask)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, offsets = TextBuffer.of(self._spellings.take(ids))
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = TextBuffer(data, offsets[sizes_to_offsets(sizes)])
        text_starts = texts.offsets[:-1][texts.sizes > 0]
        leading_spaces = text_starts[data[text_starts] == 0x20]
        return texts.without(leading_spaces, leading_spaces + 1).to_arrow()

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE merging (highest score first, then leftmost) yields these two pieces."""
        symbols = [*left, *right]
        while merges := [
            (-self.scored[first + second][0], index)
            for index, (first, second) in enumerate(pairwise(symbols))
            if first + second in self.scored
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        is_long = pc.utf8_length(words).to_numpy() > _SHORT_WORD
        long_word_ids = _to_id_list_array(
            [*self.stream(word)] for word in words.filter(is_long).to_pylist()
        )
        ids = pa.concat_arrays(
            [self._stream_abreast(words.filter(~is_long)), long_word_ids]
        )
        return ids.take(
            np.where(
                is_long, np.cumsum(is_long) + (~is_long).sum(), np.cumsum(~is_long)
            )
            - 1
        )

    def _stream_abreast(self, words: pa.StringArray) -> pa.ListArray:
        """Run a vectorised :meth:`stream` over short words, committing at the end of each word."""
        text = TextBuffer.of(words).data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        # A step is either a trie node or a byte-fallback character, indexed after the trie nodes.
        char_indices, unique_code_points = factorize(code_points)
        alphabet = np.array([*map(chr, unique_code_points)], object)
        byte_ids = _to_id_list_array(
            [self._byte_ids[byte] for byte in char.encode()] for char in alphabet
        )
        pieces = np.concatenate([self._nodes.pieces, alphabet])
        fallback_steps = char_indices + len(self._nodes.pieces)
        steps, lengths = self._best_steps(code_points, offsets, fallback_steps, pieces)

        on_path = np.zeros(len(steps), bool)
        starts = offsets[:-1]
        ends = offsets[1:]
        while (unfinished := ends > starts).any():
            starts = starts[unfinished]
            ends = ends[unfinished]
            on_path[ends - 1] = True
            ends = ends - lengths[ends - 1]
        ids = pa.concat_arrays([self._nodes.ids, byte_ids]).take(steps[on_path])
        return to_list_array(
            ids.values,
            np.diff(ids.offsets.to_numpy()[sizes_to_offsets(on_path)[offsets]]),
        )

    def _best_steps(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        fallback_steps: np.ndarray,
        pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last step of the best path ending at each character, and that step's length.

        Each window entry covers all words with a partial piece match from the same start position.
        """
        trie = self._nodes
        sizes = np.diff(offsets)
        window = []
        scores = np.full(len(code_points), -np.inf)
        steps, lengths = np.zeros((2, len(code_points)), np.int64)
        has_next = np.ones(len(code_points), bool)
        has_next[offsets[1:] - 1] = False
        for position in range(sizes.max(initial=0)):
            current = offsets[:-1][sizes > position] + position
            root = np.zeros(len(current), np.int64)
            score, step = (
                (scores[current - 1], steps[current - 1]) if position else (root, root)
            )
            window.append((1, current, root, score, step))
            active = []
            for length, indices, nodes, start_score, prev_steps in window:
                nodes = (
                    trie.edges.get_indexer(
                        nodes << _CODE_POINT_BITS | code_points[indices]
                    )
                    + 1
                )
                new_scores = start_score + trie.scores[nodes]
                improved = np.flatnonzero(new_scores > scores[indices])
                if self._allowed:
                    codes, pairs = factorize(
                        prev_steps[improved] * len(pieces) + nodes[improved]
                    )
                    left, right = (
                        pieces[side] for side in np.divmod(pairs, len(pieces))
                    )
                    improved = improved[
                        np.fromiter(map(self._allowed, left, right), bool)[codes]
                    ]
                ends = indices[improved]
                scores[ends], steps[ends], lengths[ends] = (
                    new_scores[improved],
                    nodes[improved],
                    length,
                )
                if len(
                    keep := np.flatnonzero(trie.continues[nodes] & has_next[indices])
                ):
                    active.append(
                        (
                            length + 1,
                            indices[keep] + 1,
                            nodes[keep],
                            start_score[keep],
                            prev_steps[keep],
                        )
                    )
            fallback_scores = score + self.fallback_score
            improved = fallback_scores > scores[current]
            ends, window = current[improved], active
            scores[ends], steps[ends], lengths[ends] = (
                fallback_scores[improved],
                fallback_steps[ends],
                1,
            )
        return steps, lengths


class _ArrayTrie(NamedTuple):
    """An array-backed trie. Edge ``i`` leads to node ``i + 1``; 0 is both the root and "no match"."""

    edges: pd.Index
    continues: np.ndarray
    scores: np.ndarray
    ids: pa.ListArray
    pieces: np.ndarray


def _flatten_trie(trie: dict) -> _ArrayTrie:
    nodes, edges = [[trie, 0.0, (), ""]], []
    for node_id, (children, *_) in enumerate(nodes):
        edges += [node_id << _CODE_POINT_BITS | ord(char) for char in children]
        nodes += children.values()
    subtries, scores, ids, pieces = zip(*nodes)
    return _ArrayTrie(
        pd.Index(edges, np.int64),
        np.array([False, *map(bool, subtries[1:])]),
        np.where([*map(bool, ids)], scores, -np.inf),
        _to_id_list_array(ids),
        np.array(pieces, object),
    )


def _to_id_list_array(id_lists: Iterable[Iterable[int]]) -> pa.ListArray:
    return pa.array([*id_lists], pa.list_(pa.int32()))


def _build_trie(entries: dict[str, tuple[float, int]]) -> dict:
    """Build a trie mapping a character to its subtrie and the score, ids and piece ending there."""
    trie: dict = {}
    for piece, (score, piece_id) in entries.items():
        children = trie
        for char in piece:
            node = children.setdefault(char, [{}, 0.0, (), ""])
            children = node[0]
        node[1:] = score, (piece_id,), piece
    return trie


def _backtrack_ids(path: list) -> list[int]:
    """Return the ids from the last committed position to the end of the path."""
    ids: list[int] = []
    while path[2] is not None:
        ids += path[1][::-1]
        path = path[2]
    return ids[::-1]


def _read_proto_field(message: bytes, target_field: int) -> bytes | int:
    """Read a top-level protobuf field. Needed as SentencePiece does not expose the model type."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        value = (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
        if field_number == target_field:
            return value
    return b""
