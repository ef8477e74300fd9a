"""Column functions that sketch texts and compare them by estimated or exact Jaccard similarity."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdshort.llm.batches import flatten_bytes, make_sliced_udf, make_struct_array
from holdshort.llm.setsketch import (
    REGISTER_DTYPE,
    JointLikelihood,
    SetSketch,
    hash_shingle_sets,
    build_shingle_set,
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    `shingle_words` words has one shingle, and a text without words has none.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch: SetSketch = SetSketch()

    def sketched(self, text_col: str) -> Column:
        """Return a struct of the text's digest, shingle set size and sketch registers."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingles, offsets = hash_shingle_sets(texts, self.shingle_words)
            return make_struct_array(
                digest=[
                    hashlib.sha256(text.as_buffer()).digest()[:16] for text in texts
                ],
                size=np.diff(offsets),
                registers=[
                    row.tobytes() for row in self.sketch.registers(shingles, offsets)
                ],
            )

        return make_sliced_udf(
            lambda: sketch_batch, "digest binary, size long, registers binary"
        )(text_col)

    def hashed(self, text_col: str) -> Column:
        """Return the text's shingle set as an array of 64-bit hashes."""

        def hash_batch(texts: pa.Array) -> pa.Array:
            shingles, offsets = hash_shingle_sets(texts, self.shingle_words)
            return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

        return make_sliced_udf(lambda: hash_batch, "array<long>")(text_col)

    def is_plausible(
        self, register_cols: tuple[str, str], size_cols: tuple[str, str]
    ) -> Column:
        """Return false for pairs whose set sizes or sketch likelihood rule out a match."""

        def check_candidates(
            a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
        ) -> pa.Array:
            shape = (len(a), self.sketch.n_registers)
            registers = tuple(
                flatten_bytes(side)[0].view(REGISTER_DTYPE).reshape(shape)
                for side in (a, b)
            )
            likelihood = JointLikelihood(
                self.sketch, registers, (size_a.to_numpy(), size_b.to_numpy())
            )
            return pa.array(likelihood.may_reach(self.min_percent / 100))

        return F.arrow_udf(check_candidates, "boolean")(*register_cols, *size_cols)

    def holds(self, left_col: str, right_col: str) -> Column:
        """Return whether two texts are similar, comparing exact shingle sets rather than hashes."""

        def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            get_shingles = lru_cache(8)(
                lambda text: build_shingle_set(text.encode(), self.shingle_words)
            )

            def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
                a = get_shingles(left.as_py())
                b = get_shingles(right.as_py())
                n_shared = len(a & b)
                return (
                    100 * n_shared
                    >= self.min_percent * (len(a) + len(b) - n_shared)
                    > 0
                )

            for left_texts, right_texts in batches:
                yield pa.array(map(is_similar, left_texts, right_texts), pa.bool_())

        return F.arrow_udf(compare, "boolean")(left_col, right_col)
