"""Encode text to SentencePiece token ids and decode token ids to text.

Each task sorts its distinct normalized words, which amounts to a depth-first traversal of their
trie. The Viterbi columns for the current branch are kept on a stack, so only the characters after
the common prefix with the previous word need to be processed. No shuffle is required.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from holdshort.llm.batches import (
    SLICE_BYTES,
    Kernel,
    flatten_bytes,
    sizes_to_offsets,
    sanitize_text,
    make_sliced_udf,
    make_struct_array,
)
from holdshort.llm.pieces import Piece, Vocabulary, CachedWordTokenizer


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add token_ids (without <s> and </s>), n_tokens and round_trips (ids decode back to `text`).

    Null text is treated as empty and has no tokens. Long texts are not truncated. Control strings
    are encoded as plain text. The round trip fails only where the model is lossy, for example when
    it reads U+2581 as a space. All rows are preserved, including duplicates, and empty input
    produces empty output. Existing columns with the same names as the added ones are replaced.
    """
    get_vocabulary = Vocabulary.load(model_path).broadcast(docs.sparkSession)

    def make_kernel() -> Kernel:
        encode = Encoder(get_vocabulary())
        decode = Decoder(get_vocabulary())

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            n_tokens = ids.value_lengths().cast(pa.int64())
            round_trips = pc.equal(decode(ids), texts)
            return make_struct_array(
                token_ids=ids, n_tokens=n_tokens, round_trips=round_trips
            )

        return encode_batch

    return_schema = "token_ids array<int>, n_tokens long, round_trips boolean"
    encoded = make_sliced_udf(make_kernel, return_schema)(sanitize_text("text"))
    added_cols = "token_ids", "n_tokens", "round_trips"
    return docs.withColumns({name: encoded[name] for name in added_cols})


def decode_tokens(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode token_ids into a `text` column.

    Null or empty lists decode to an empty string. Control tokens are skipped, null and out-of-range
    ids are treated as the unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_vocabulary = Vocabulary.load(model_path).broadcast(df.sparkSession)
    decode_udf = make_sliced_udf(
        lambda: Decoder(get_vocabulary()), "string", SLICE_BYTES // 4
    )
    return df.withColumn("text", decode_udf("token_ids"))


class Encoder:
    """Encodes non-null texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._may_follow = vocabulary.succession_rule()
        # Map each suffix of a piece to the pieces that the suffix ends with, longest first.
        self._matches: dict[str, tuple[Piece, ...]] = {}
        suffixes = {text[i:] for text in vocabulary.pieces for i in range(len(text))}
        for suffix in sorted(suffixes, key=len):
            exact_match = (
                (vocabulary.pieces[suffix],) if suffix in vocabulary.pieces else ()
            )
            self._matches[suffix] = exact_match + self._matches.get(suffix[1:], ())
        self._per_word = CachedWordTokenizer(vocabulary, self._encode_words, list)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._per_word(texts)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        sort_order = pc.sort_indices(words)
        encoded = self._walk(words.take(sort_order).to_numpy(zero_copy_only=False))
        return pa.array(list(encoded), pa.list_(pa.int32())).take(
            pc.sort_indices(sort_order)
        )

    def _walk(self, sorted_words: Sequence[str]) -> Iterator[list[int]]:
        get_matches = self._matches.get
        may_follow = self._may_follow
        unknown = {
            piece[0]: (piece,)
            for piece in self._vocabulary.unknown_pieces(sorted_words)
        }
        # One entry per node on the current trie branch: (best score, last piece, ids, predecessor).
        stack = [(0.0, "", (), None)]
        prev_word = ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del stack[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                matches, start = (), end - 1
                while (
                    start >= 0
                    and (longer_matches := get_matches(word[start:end])) is not None
                ):
                    matches, start = longer_matches, start - 1
                best = (-math.inf,)
                for piece, piece_score, ids in matches + unknown.get(word[end - 1], ()):
                    prev_node = stack[-len(piece)]
                    if prev_node[0] + piece_score > best[0] and may_follow(
                        prev_node[1], piece
                    ):
                        best = (prev_node[0] + piece_score, piece, ids, prev_node)
                stack.append(best)
            yield self._trace(stack[-1])
            prev_word = word

    def _trace(self, node: tuple) -> list[int]:
        reversed_ids = []
        unknown_ids = self._vocabulary.unknown_ids
        while (prev_node := node[3]) is not None:
            is_repeated_unknown = node[2] is unknown_ids and prev_node[2] is unknown_ids
            if not is_repeated_unknown:
                reversed_ids += node[2][::-1]
            node = prev_node
        return reversed_ids[::-1]


class Decoder:
    """Decodes lists of token ids within one task."""

    def __init__(self, vocabulary: Vocabulary):
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.serialized)
        self._added_prefix = b"" if model.normalize("a") == "a" else b" "
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        (self._unknown_id,) = vocabulary.unknown_ids

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, token_offsets = flatten_bytes(self._surfaces.take(ids))
        offsets = token_offsets[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        parts = np.split(data, offsets[1:-1])
        texts = (part.tobytes().removeprefix(self._added_prefix) for part in parts)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
