"""Stateless seeded random numbers that are deterministic across passes and task retries."""

import math
from statistics import NormalDist

import numpy as np

_QUANTILE_BITS = 12
_PROBABILITIES = (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS
_NORMAL_QUANTILES = np.array(
    [NormalDist().inv_cdf(p) for p in _PROBABILITIES], dtype=np.float32
)
# Poisson sampling uses the normal approximation at or above this mean.
_NORMAL_APPROX_MIN_MEAN = 32


def _poisson_quantiles(mean: int) -> np.ndarray:
    pmf = math.exp(-mean) * np.cumprod(
        [1, *(mean / np.arange(1, 3 * _NORMAL_APPROX_MIN_MEAN))]
    )
    return np.searchsorted(np.cumsum(pmf), _PROBABILITIES).astype(np.uint8)


_POISSON_QUANTILES = np.concatenate(
    [_poisson_quantiles(mean) for mean in range(_NORMAL_APPROX_MIN_MEAN)]
)


def splitmix64(seeds: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash seeds and salt to pseudorandom 64-bit integers with the SplitMix64 output function."""
    z = seeds.astype(np.uint64, copy=False)
    z = z + (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    z ^= z >> 30
    z *= 0xBF58476D1CE4E5B9
    z ^= z >> 27
    z *= 0x94D049BB133111EB
    z ^= z >> 31
    return z


def bootstrap_weights(
    copies: np.ndarray, row_seeds: np.ndarray, seed: np.ndarray
) -> np.ndarray:
    """Sample each row's bootstrap count from a Poisson distribution with mean `copies`."""
    idx = (splitmix64(row_seeds, seed) >> (64 - _QUANTILE_BITS)).view(np.int64)
    weights = _POISSON_QUANTILES.take(
        (copies << _QUANTILE_BITS) + idx, mode="clip"
    ).astype(np.int64)
    large = np.flatnonzero(copies >= _NORMAL_APPROX_MIN_MEAN)
    weights[large] = np.rint(
        copies[large] + np.sqrt(copies[large]) * _NORMAL_QUANTILES[idx[large]]
    )
    return weights
