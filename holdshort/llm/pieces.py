"""Represent a SentencePiece model as a scored lattice for Viterbi token counting and encoding.

For a unigram model, the best path maximizes the sum of piece scores, with ties broken by the
longest final piece. A BPE model has no such objective, but the same search finds its segmentation
when transitions are restricted to pairs of pieces that merging would leave adjacent. Exactly one
path satisfies that constraint (Berglund and van der Merwe, 2023).

Scores are summed per word; `near_ties` resolves cases that depend on the tokenizer's rounding. In a
BPE model, user-defined symbols are matched up front, longest first, and are never split or merged.
"""

import io
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import SparkSession

from holdshort.llm.batches import Words, flatten_bytes
from holdshort.llm.near_ties import NearTieDetector

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece escapes spaces with this marker. Pieces and words here use a literal space instead.
_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
# Score per byte, excluding the first, of a user-defined symbol in a unigram model.
_SYMBOL_BONUS = 0.1
_PAIR_CACHE_SIZE = 2**17
_REMEMBERED_WORDS = 2**19
# Protobuf field numbers in the model file, and the enum value for user-defined pieces.
_PIECE_FIELD = 1
_TEXT_FIELD = 1
_TYPE_FIELD = 3
_USER_DEFINED = 4

Piece = tuple[str, float, tuple[int, ...]]


class Vocabulary(NamedTuple):
    """Model data needed on executors. `pieces` maps piece text to (text, score, token ids)."""

    serialized: bytes
    is_unigram: bool
    pieces: dict[str, Piece]
    byte_ids: list[int]
    unknown_ids: tuple[int]
    unknown_score: float
    surfaces: list[bytes]
    is_inside_a_piece: np.ndarray
    symbols: frozenset[str]

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
        if not model_path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a model, or set TOKENIZER_DIR to where {DEFAULT_MODEL} is."
            )
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        serialized = Path(model_path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        pieces, byte_ids, surfaces = {}, {}, []
        for token_id in range(model.get_piece_size()):
            text = model.id_to_piece(token_id).replace(_WORD_BOUNDARY_MARKER, " ")
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[surfaces[-1]] = token_id
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(text.encode())
                if not model.is_unused(token_id):
                    pieces[text] = (text, model.get_score(token_id), (token_id,))

        is_unigram = _supports_nbest(model)
        symbols = frozenset(_parse_user_defined_symbols(serialized))
        for text in symbols:
            bonus = _SYMBOL_BONUS * (
                len(text.replace(" ", _WORD_BOUNDARY_MARKER).encode()) - 1
            )
            pieces[text] = (text, bonus if is_unigram else math.inf, pieces[text][2])
        is_inside_a_piece = np.zeros(2**16, bool)
        byte_pairs = [a << 8 | b for text in pieces for a, b in pairwise(text.encode())]
        is_inside_a_piece[byte_pairs] = True
        by_second_byte = is_inside_a_piece.reshape(256, 256).T
        by_second_byte[0x80:0xC0] = True
        if not byte_ids:
            # Consecutive unknown characters form one token, so they must stay in the same word.
            by_second_byte[np.arange(256) != ord(" ")] = True
        return cls(
            serialized,
            is_unigram,
            pieces,
            [token_id for _, token_id in sorted(byte_ids.items())],
            (model.unk_id(),),
            min(score for _, score, _ in pieces.values()) - _UNKNOWN_PENALTY,
            surfaces,
            is_inside_a_piece,
            frozenset() if is_unigram else symbols,
        )

    def broadcast(self, spark: SparkSession) -> Callable[[], "Vocabulary"]:
        """Broadcast the vocabulary, which scales with model size, and return a getter for tasks."""
        broadcast_fields = spark.sparkContext.broadcast(tuple(self))
        return lambda: Vocabulary(*broadcast_fields.value)

    def unknown_pieces(self, words: Iterable[str]) -> Iterator[Piece]:
        """Yield a byte-fallback or unknown-token piece for each out-of-vocabulary character."""
        for char in set("".join(words)).difference(self.pieces):
            fallback_ids = tuple(
                self.byte_ids[byte] for byte in char.encode() if self.byte_ids
            )
            yield char, self.unknown_score, fallback_ids or self.unknown_ids

    def succession_rule(self) -> Callable[[str, str], bool]:
        """Return a predicate for whether piece `right` may follow `left` (empty at word start)."""
        if self.is_unigram:
            return lambda left, right: True
        return _make_split_predicate(self.pieces, self.symbols)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )


def _parse_user_defined_symbols(serialized: bytes) -> Iterator[str]:
    """Yield user-defined symbols, which the library API does not distinguish from other pieces."""
    for field, value in _fields(serialized):
        piece = dict(_fields(value)) if field == _PIECE_FIELD else {}
        if piece.get(_TYPE_FIELD) == _USER_DEFINED:
            yield piece[_TEXT_FIELD].decode().replace(_WORD_BOUNDARY_MARKER, " ")


def _supports_nbest(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _make_split_predicate(
    pieces: dict[str, Piece], user_symbols: frozenset[str]
) -> Callable[[str, str], bool]:
    scores = {
        text: score for text, score, _ in pieces.values() if text not in user_symbols
    }
    no_merge = -math.inf

    @cache
    def get_merge_steps(piece: str) -> list[tuple[float, str, str]]:
        """Return the score and the pre-merge first and last symbols for each BPE merge step."""
        symbols, steps = list(piece), []
        while True:
            merge_scores = [scores.get(a + b, no_merge) for a, b in pairwise(symbols)]
            best_score = max(merge_scores, default=no_merge)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == no_merge:
                return steps
            idx = merge_scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_valid_split(left: str, right: str) -> bool:
        """Replay merges by score, leftmost on ties, and check that none crosses the boundary."""
        if left in user_symbols or right in user_symbols:
            return not left
        right_steps = get_merge_steps(right)
        is_fully_merged = right_steps[-1][1] == right
        if not left or not is_fully_merged:
            return is_fully_merged
        left_steps, i, j = get_merge_steps(left), 0, 0
        while True:
            (left_score, _, suffix), (right_score, prefix, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = scores.get(suffix + prefix, no_merge)
            if left_score < boundary_score >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > no_merge:
                i += 1
            else:
                return True

    return is_valid_split


class CachedWordTokenizer:
    """Splits texts into normalized words and caches the result for each distinct word per task.

    `ids_to_result` converts a resolved near tie's token ids to a per-word `tokenize_words` result.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        tokenize_words: Callable[[pa.Array], pa.Array],
        ids_to_result: Callable[[list[int]], object],
    ):
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.serialized
        )
        self._is_inside_a_piece = vocabulary.is_inside_a_piece
        sorted_symbols = sorted(
            map(str.encode, vocabulary.symbols), key=len, reverse=True
        )
        self._symbol = re.compile(b"|".join(map(re.escape, sorted_symbols)))
        self._solve = tokenize_words
        self._result_of = ids_to_result
        self._near_ties = NearTieDetector(vocabulary) if vocabulary.is_unigram else None
        self._known = pa.array([], pa.large_string())
        self._results = tokenize_words(self._known)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-word results and each text's word offsets. Texts must be non-null."""
        words = self._words(texts)
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            retained = slice(_REMEMBERED_WORDS // 2)
            self._known, self._results = self._known[retained], self._results[retained]
        cache_indices = (
            pc.index_in(words.distinct, self._known).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._known) + np.arange(is_cache_miss.sum())
        new_words = words.distinct.filter(is_cache_miss)
        self._known = pa.concat_arrays([self._known, new_words])
        self._results = pa.concat_arrays([self._results, self._solve(new_words)])
        results = self._results.take(cache_indices[words.codes])
        return (
            self._settled(results, words) if self._near_ties else results
        ), words.offsets

    def _settled(self, results: pa.Array, words: Words) -> pa.Array:
        word_strings = words.distinct.to_numpy(zero_copy_only=False)[words.codes]
        indices, overrides = np.arange(len(results)), []
        for start, end in pairwise(words.offsets):
            for position, ids in self._near_ties.settled(word_strings[start:end]):
                indices[start + position] = len(results) + len(overrides)
                overrides.append(self._result_of(ids))
        return pa.concat_arrays([results, pa.array(overrides, results.type)]).take(
            indices
        )

    def _words(self, texts: pa.Array) -> Words:
        """Split between bytes that are never adjacent in a piece, as every path breaks there."""
        normalize = self._model.normalize
        normalized = [
            normalize(text).replace(_WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._is_inside_a_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_split[offsets] = True
        for text_range in pairwise(offsets) if self._symbol.pattern else ():
            for start, end in map(
                re.Match.span, self._symbol.finditer(data.data, *text_range)
            ):
                is_split[start:end], is_split[[start, end]] = False, True
        splits = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        encoded = words.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy(), splits.searchsorted(offsets)
        )
