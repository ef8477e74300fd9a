"""Utilities for processing Arrow batches of text within a task, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings so any task can decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about `slice_size` text bytes or list elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    row_offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(
        np.diff(row_offsets // slice_size, prepend=-1)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(values)])


def make_sliced_udf(
    make_kernel: Callable[[], Kernel], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that builds its kernel once per task and applies it to bounded slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield kernel(batch[row_slice])

    return F.arrow_udf(apply, return_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_struct_array(**fields: Iterable) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, where `codes` index into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets = tokens.offsets.to_numpy()
        offsets = offsets - empty_indices.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocab = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return hashes[self.codes]
