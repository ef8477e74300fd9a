"""Sparse histograms aggregated by tree training tasks, with compact serialization for shuffles."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdshort.operators.blocks import from_bytes, serialize_arrays


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative whole numbers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize and zstd-compress arrays for a shuffle.

    Small counts need entropy coding, which Spark's default codec lacks.
    """
    return pa.compress(serialize_arrays(*arrays), "zstd", asbytes=True)


def decompressed(payload: bytes) -> list[np.ndarray]:
    """Decompress and deserialize the output of `compress_arrays`."""
    return from_bytes(pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read())


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them.

    If both fit in an int64, each key is packed with its position in the low bits. Sorting the
    packed values is several times faster than an argsort of the keys.
    """
    n_bits = len(keys).bit_length()
    if not n_bits or int(keys.max()).bit_length() + n_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = keys.astype(np.int64, copy=False) << n_bits
    packed |= np.arange(len(keys))
    packed.sort()
    sorted_keys = packed >> n_bits
    inverse = np.empty(len(keys), np.intp)
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    inverse[packed & (2**n_bits - 1)] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), inverse


class Tally(NamedTuple):
    """Sparse histogram of row weights, sorted by a key of node, sampled feature, bin and label.

    Histograms for exact trees also store each key's minimum and maximum feature value.
    """

    keys: np.ndarray
    weights: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def of(
        cls, keys: np.ndarray, weights: np.ndarray, *value_bounds: np.ndarray
    ) -> "Tally":
        """Sum weights by key, dropping keys whose weights cancel out."""
        unique_keys = None
        if keys.max(initial=0) >= 8 * len(keys):
            unique_keys, keys = factorize_keys(keys)
        totals = np.bincount(keys, weights).astype(float, copy=False)
        present, bounds = np.flatnonzero(totals > 0), []
        for values, ufunc, initial in zip(
            value_bounds, (np.minimum, np.maximum), (np.inf, -np.inf)
        ):
            ufunc.at(bound := np.full(len(totals), initial), keys, values)
            bounds.append(bound[present])
        return cls(
            present if unique_keys is None else unique_keys[present],
            totals[present],
            *bounds,
        )

    @classmethod
    def merged(cls, tallies: Sequence["Tally"]) -> "Tally":
        """Return the sum of one or more histograms."""
        if len(tallies) == 1:
            return tallies[0]
        return cls.of(
            *(np.concatenate(parts) for parts in zip(*tallies) if parts[0] is not None)
        )

    @classmethod
    def unpacked(cls, payload: bytes) -> "Tally":
        """Deserialize a histogram from the output of `packed`."""
        first_key, deltas, weights, *value_bounds = decompressed(payload)
        return cls(
            np.cumsum(np.append(first_key, deltas.astype(int))),
            weights.astype(float),
            *value_bounds,
        )

    def packed(self) -> bytes:
        """Serialize the histogram, using about one byte per key if it has no value bounds."""
        value_bounds = () if self.low is None else (self.low, self.high)
        deltas = downcast_counts(np.diff(self.keys))
        weights = downcast_counts(self.weights)
        return compress_arrays(self.keys[:1], deltas, weights, *value_bounds)

    def between(self, first_key: int, end_key: int) -> "Tally":
        """Return the entries with keys in the range [`first_key`, `end_key`)."""
        key_slice = slice(*np.searchsorted(self.keys, [first_key, end_key]))
        return Tally(*(array[key_slice] for array in self if array is not None))


EMPTY_TALLY = Tally(np.empty(0, int), np.empty(0))


class SparseTallyAccumulator:
    """A running sum that merges only once buffered histograms exceed its size, to amortize cost."""

    def __init__(self):
        self._tallies, self._n_new_keys = [], 0

    def add(self, tally: Tally) -> None:
        self._n_new_keys += len(tally.keys) if self._tallies else 0
        self._tallies.append(tally)
        if self._n_new_keys > len(self._tallies[0].keys):
            self._tallies, self._n_new_keys = [self.total()], 0

    def total(self) -> Tally:
        return Tally.merged(self._tallies)


class DenseTallyAccumulator:
    """A running sum with one entry per key below `n_keys`, so rows are added without sorting."""

    def __init__(self, n_keys: int):
        self._weights = np.zeros(n_keys)

    def add(self, keys: np.ndarray, weights: np.ndarray, offset: int = 0) -> None:
        np.add.at(self._weights[offset:], keys, weights)

    def total(self) -> Tally:
        keys = np.flatnonzero(self._weights > 0)
        return Tally(keys, self._weights[keys])
