"""SetSketch (Ertl, 2021) over the word shingles of texts.

Each register stores the minimum of a set's exponentially distributed hash values, quantized to a
power of `base`. The sketch of a union is the register-wise maximum, and the collision probability
of two registers is at least the Jaccard similarity of their sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdshort.functions.scalars import DEFAULT_SEED
from holdshort.llm.batches import Words, sizes_to_offsets, ranges

REGISTER_DTYPE = np.dtype("<u2")

_ELEMENTS_PER_BLOCK = 2**16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEARCH_STEPS = 24


def build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ASCII-lowercased `width`-word shingles; fewer words form one shingle."""
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(width, len(words))))))


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's `build_shingle_set` as concatenated 64-bit hashes, plus set offsets."""
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Zero-pad between texts so that a text with fewer than `width` words still forms one shingle.
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(words.offsets[-1] + (len(texts) + 1) * width, np.uint64)
    padded[ranges(text_starts, n_words)] = words.hashes()
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        window_hashes = (
            window_hashes ^ padded[i : i + len(window_hashes)]
        ) * _ODD_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)

    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = window_hashes[ranges(text_starts, n_shingles)]
    offsets = sizes_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
    duplicate_indices = duplicate_indices[~np.isin(duplicate_indices, offsets)]
    return np.delete(
        shingles, duplicate_indices
    ), offsets - duplicate_indices.searchsorted(offsets)


@dataclass(frozen=True)
class SetSketch:
    """Sketch and LSH banding parameters.

    With the defaults, about one in two million pairs with similarity 0.8 has no matching band.
    """

    n_bands: int = 48
    band_width: int = 6
    base: float = 1.001
    rate: float = 20.0
    seed: int = DEFAULT_SEED

    @property
    def n_registers(self) -> int:
        """Number of registers per sketch."""
        return self.n_bands * self.band_width

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes, all zero for an empty set.

        Elements are sketched in blocks that fit the CPU cache, and the partial sketches are merged.
        """
        registers = np.zeros((len(offsets) - 1, self.n_registers), REGISTER_DTYPE)
        keys = (elements >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(keys), _ELEMENTS_PER_BLOCK):
            block = keys[start : start + _ELEMENTS_PER_BLOCK]
            bounds = np.clip(offsets - start, 0, len(block))
            set_ids = np.flatnonzero(np.diff(bounds))
            registers[set_ids] = self.merge(
                registers[set_ids], self._sketch(block, bounds[set_ids])
            )
        return registers

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def _sketch(self, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hash_params = np.random.SeedSequence(self.seed).generate_state(
            2 * self.n_registers
        )
        minima = np.empty((self.n_registers, len(starts)), np.uint32)
        permuted = np.empty_like(keys)
        for row, multiplier, increment in zip(
            minima, hash_params[::2] | 1, hash_params[1::2]
        ):
            np.multiply(keys, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        # The exponential quantile function is monotonic, so it is applied only to the minima.
        exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / self.rate
        exponent = np.floor(1 - np.log(exponential) / np.log(self.base))
        return exponent.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


class JointLikelihood:
    """Likelihood of the Jaccard similarity, given the sketches and sizes of non-empty sets."""

    def __init__(
        self,
        sketch: SetSketch,
        registers: tuple[np.ndarray, np.ndarray],
        sizes: tuple[np.ndarray, np.ndarray],
    ):
        self._base = sketch.base
        self._n_greater = (registers[0] > registers[1]).sum(axis=1)
        self._n_less = (registers[0] < registers[1]).sum(axis=1)
        self._n_equal = sketch.n_registers - self._n_greater - self._n_less
        self._share = sizes[0] / (sizes[0] + sizes[1])
        self._most = np.minimum(*sizes) / np.maximum(*sizes)

    def log_at(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the counts of greater, smaller and equal registers."""

        def exceedance_probability(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = size_fraction - (1 - size_fraction) * similarity
            return -np.log1p(
                -exclusive_fraction * (self._base - 1) / self._base
            ) / np.log(self._base)

        p_greater = exceedance_probability(self._share)
        p_less = exceedance_probability(1 - self._share)
        probabilities = np.maximum([p_greater, p_less, 1 - p_greater - p_less], 1e-12)
        return (
            np.log(probabilities) * [self._n_greater, self._n_less, self._n_equal]
        ).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search on the concave log-likelihood."""
        low, high = np.zeros_like(self._most), self._most
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_at(left) < self.log_at(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, n_sigmas: float = 6.0) -> np.ndarray:
        """Return whether each pair's similarity could reach `threshold`.

        False where the set sizes rule it out, or the estimate is more than `n_sigmas` standard
        deviations below it.
        """
        estimate = self.estimate()
        log_likelihood_ratio = self.log_at(estimate) - self.log_at(
            np.maximum(estimate, threshold)
        )
        return (self._most >= threshold) & (log_likelihood_ratio <= n_sigmas**2 / 2)
