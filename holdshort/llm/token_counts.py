"""Count tokens without materializing the token sequence.

An Aho-Corasick automaton finds all vocabulary matches in a word in one pass. Viterbi tracks the
best score and that path's token count at each position, so no backtracking is needed.
"""

import math
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from holdshort.llm.batches import sizes_to_offsets, sanitize_text, make_sliced_udf
from holdshort.llm.pieces import Piece, Vocabulary, CachedWordTokenizer


def with_token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add n_tokens, the SentencePiece token count of `text`, excluding <s> and </s>.

    Null or empty text counts as 0, and long text is not truncated. Control strings are treated as
    plain text. All rows are preserved, including duplicates, and empty input gives empty output.
    Does not shuffle. An existing n_tokens column is overwritten.
    """
    return docs.withColumn("n_tokens", token_count(docs.sparkSession, model_path))


def token_count(spark: SparkSession, model_path: str | None = None) -> Column:
    """Return the token count expression used by `with_token_counts`."""
    get_vocabulary = Vocabulary.load(model_path).broadcast(spark)
    return make_sliced_udf(lambda: TokenCounter(get_vocabulary()), "long")(
        sanitize_text("text")
    )


class TokenCounter:
    """Per-task token counter for non-null texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._may_follow = vocabulary.succession_rule()
        self._automaton = ahocorasick.Automaton()
        self._learn(vocabulary.pieces.values())
        self._per_word = CachedWordTokenizer(vocabulary, self._count_words, len)

    def __call__(self, texts: pa.Array) -> pa.Array:
        counts, offsets = self._per_word(texts)
        return pa.array(np.diff(sizes_to_offsets(counts.to_numpy())[offsets]))

    def _learn(self, pieces: Iterable[Piece]) -> None:
        for text, score, ids in pieces:
            if text not in self._automaton:
                is_unknown = ids == self._vocabulary.unknown_ids
                self._automaton.add_word(
                    text, (text, len(text), score, len(ids), is_unknown)
                )
        if self._automaton.kind != ahocorasick.AHOCORASICK:
            self._automaton.make_automaton()

    def _count_words(self, words: pa.Array) -> pa.Array:
        words = words.to_numpy(zero_copy_only=False)
        self._learn(self._vocabulary.unknown_pieces(words))
        return pa.array(np.fromiter(map(self._count, words), np.int64, len(words)))

    def _count(self, word: str) -> int:
        """Count a word's tokens. Matches with the same end arrive longest first, which wins ties."""
        may_follow = self._may_follow
        # Best path per end position: (score, token count, last piece, last piece is unknown).
        # The sentinel at index -1 is the empty path.
        best = [(-math.inf, 0, "", False)] * len(word) + [(0.0, 0, "", False)]
        for end, (
            piece,
            length,
            piece_score,
            n_ids,
            is_unknown,
        ) in self._automaton.iter(word):
            score, count, prev_piece, prev_is_unknown = best[end - length]
            if score + piece_score > best[end][0] and may_follow(prev_piece, piece):
                count += 0 if is_unknown and prev_is_unknown else n_ids
                best[end] = (score + piece_score, count, piece, is_unknown)
        return best[-2][1]
