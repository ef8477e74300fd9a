"""Resolve near ties between a word's unigram segmentations the same way SentencePiece does.

The tokenizer accumulates one float32 score over the whole text, so rounding error can segment the
same word differently at different positions. For most words the best path wins by more than any
rounding error, so only the running score is updated. For the rest, Viterbi is rerun starting from
the running score at that position.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

if TYPE_CHECKING:
    from holdshort.llm.pieces import Vocabulary

# SentencePiece 0.2.3 resets its running score to zero once the magnitude exceeds this value.
_RECENTRE_THRESHOLD = 1e5
# Twice the maximum error one more piece on each of two paths adds to their gap, relative to score.
_ROUNDING_TOLERANCE = 2.0**-22
_REMEMBERED_WORDS = 2**17


class _BestPath(NamedTuple):
    """A Viterbi path, its minimum margin over a runner-up (`lead`) and peak |score| (`reach`)."""

    ids: list[int]
    gains: list[float]
    score: np.float32
    lead: float
    reach: float


class NearTieDetector:
    """Finds the words in a text whose segmentation depends on floating-point rounding."""

    def __init__(self, vocabulary: "Vocabulary"):
        self._vocabulary = vocabulary
        self._longest = max(map(len, vocabulary.pieces))
        self._alone = lru_cache(_REMEMBERED_WORDS)(
            lambda word: self._best(word, np.float32(0))
        )

    def settled(self, words: Iterable[str]) -> Iterator[tuple[int, list[int]]]:
        """Yield (position, token ids) for each near tie, given all normalized words of one text."""
        score = np.float32(0)
        for position, word in enumerate(words):
            path = self._alone(word)
            max_magnitude = abs(float(score)) + path.reach
            error_bound = len(word) * max_magnitude * _ROUNDING_TOLERANCE
            if (
                path.lead > error_bound
                and max_magnitude + error_bound < _RECENTRE_THRESHOLD
            ):
                for piece_score in path.gains:
                    score += piece_score
            else:
                path = self._best(word, score)
                score = path.score
                yield position, path.ids

    def _best(self, word: str, initial_score: np.float32) -> _BestPath:
        pieces = self._vocabulary.pieces
        unknown_ids = self._vocabulary.unknown_ids
        unknown_pieces = {
            piece[0]: piece for piece in self._vocabulary.unknown_pieces([word])
        }
        best = [initial_score] + [-math.inf] * len(word)
        backpointers = [None] * (len(word) + 1)
        second_best = [-math.inf] * len(best)
        for start in range(len(word)):
            ends = range(start + 1, min(start + self._longest, len(word)) + 1)
            if abs(offset := best[start]) > _RECENTRE_THRESHOLD:
                best[start : ends.stop] = [
                    score - offset for score in best[start : ends.stop]
                ]
            for end in ends:
                if piece := pieces.get(word[start:end]) or unknown_pieces.get(
                    word[start:end]
                ):
                    candidate_score = best[start] + piece[1]
                    second_best[end] = max(
                        second_best[end], min(candidate_score, best[end])
                    )
                    if candidate_score > best[end]:
                        best[end], backpointers[end] = candidate_score, piece

        ids = []
        piece_scores = []
        margin = math.inf
        end = len(word)
        while end:
            text, piece_score, piece_ids = backpointers[end]
            if not piece_ids == unknown_ids == tuple(ids[-1:]):
                ids += piece_ids[::-1]
            piece_scores.append(piece_score)
            margin = min(margin, float(best[end] - second_best[end]))
            end = end - len(text)
        return _BestPath(
            ids[::-1], piece_scores[::-1], best[-1], margin, float(max(map(abs, best)))
        )
