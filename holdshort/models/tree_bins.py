"""Feature binning for trees, with cut points chosen from histograms of all training rows.

A feature's histogram has one bucket (min value, max value, class 0 count, class 1 count) per
distinct value. Values with the same leading bits are merged only if `_MAX_BUCKETS` is exceeded.
Even rare values are counted, and the result does not depend on how the rows are partitioned.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from holdshort.models.base import training_bit
from holdshort.models.tree_tallies import factorize_keys
from holdshort.operators.blocks import Blocks

DEFAULT_BINS = 256

_MAX_BUCKETS = 8192
_GRID_CELLS_PER_CUT = 64


def as_values(x: np.ndarray, exact: bool = False) -> np.ndarray:
    """Return contiguous features, cast to float32 to remove rounding noise unless `exact` is set."""
    if exact:
        return np.ascontiguousarray(x + 0.0)
    float32_max = np.finfo(np.float32).max
    return np.ascontiguousarray(x.clip(-float32_max, float32_max), np.float32)


class Bins:
    """Cut points for each feature. Values less than or equal to a cut go left.

    A feature with `n_levels` above 0 holds category codes instead. It is treated as one indicator
    per level and uses one-vs-rest splits.
    """

    def __init__(self, cuts: Sequence[np.ndarray], n_levels: Sequence[int]):
        self.n_levels = n_levels
        self.width = int(max(2, *(len(c) + 1 for c in cuts), *n_levels))
        self.code_type = np.min_scalar_type(self.width - 1)
        self.cuts = np.full((len(cuts), self.width), np.inf)
        for row, feature_cuts in zip(self.cuts, cuts):
            row[: len(feature_cuts)] = feature_cuts

    @classmethod
    def at_all_values(cls, x: np.ndarray, n_levels: Sequence[int]) -> "Bins":
        """Create one bin per distinct feature value in `x`, using the value as its cut point."""
        return cls([np.unique(column) for column in x.T], n_levels)

    def encode(self, x: np.ndarray) -> np.ndarray:
        """Map each value to its bin index, preserving the memory layout of `x`."""
        codes = np.empty_like(x, self.code_type)
        for feature, (cuts, n_levels) in enumerate(zip(self.cuts, self.n_levels)):
            cuts = cuts[cuts < np.inf]
            codes[:, feature] = (
                x[:, feature] if n_levels else _count_cuts_below(cuts, x[:, feature])
            )
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Map each bin index to a value on the same side of every cut as the values in that bin."""
        values = np.where(
            np.greater(self.n_levels, 0)[:, None], np.arange(self.width), self.cuts
        )
        return values.take(codes + np.arange(0, values.size, self.width))


def _count_cuts_below(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the sorted cuts below each value.

    Uses a uniform grid as a lookup table, with binary search only for cells that contain a cut.
    """
    if len(cuts) == 1:
        return ~(values <= cuts[0])
    with np.errstate(over="ignore"):
        span = cuts[-1] - cuts[0] if len(cuts) else 0
    if not 0 < span < np.inf:
        return np.searchsorted(cuts, values)
    n_cells = min(_GRID_CELLS_PER_CUT * len(cuts), len(values))
    values = values.astype(float)

    def get_cell_indices(x: np.ndarray) -> np.ndarray:
        return (
            (np.fmin(x, cuts[-1]).clip(min=cuts[0]) - cuts[0]) / span * n_cells
        ).astype(np.intp)

    cuts_per_cell = np.bincount(get_cell_indices(cuts))
    n_below = np.where(cuts_per_cell, -1, np.cumsum(cuts_per_cell)).take(
        get_cell_indices(values)
    )
    unresolved_idx = np.flatnonzero(n_below < 0)
    n_below[unresolved_idx] = np.searchsorted(cuts, values[unresolved_idx])
    return n_below


def learn_bins(
    blocks: Blocks,
    folds: Sequence[int],
    n_levels: Sequence[int],
    max_bins: int = DEFAULT_BINS,
) -> dict[int, Bins]:
    """Learn bins for each held-out fold's model in one pass over (x, label, trains, copies)."""
    max_buckets = max(_MAX_BUCKETS, 2 * max_bins)

    def build_histograms(x, label, trains, copies, *_) -> list[np.ndarray]:
        """Build histograms ordered by feature, then fold. Each feature is sorted only once."""
        weights = [np.where(trains & training_bit(fold), copies, 0.0) for fold in folds]
        histograms = []
        for column in x.T:
            values, inverse = _distinct(as_values(column))
            keys = inverse + len(values) * label.astype(int)
            for weight in weights:
                counts = np.bincount(keys, weight, 2 * len(values)).reshape(2, -1)
                buckets = np.vstack([values, values, counts]).compress(
                    counts.any(axis=0), axis=1
                )
                histograms.append(_coarsen_histogram(max_buckets, buckets))
        return histograms

    if not (
        histograms := blocks.reduce(build_histograms, partial(_merged, max_buckets))
    ):
        raise ValueError("There are no rows to learn cut points from.")
    cuts = [_cuts(histogram, max_bins) for histogram in histograms]
    return {fold: Bins(cuts[i :: len(folds)], n_levels) for i, fold in enumerate(folds)}


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply `factorize_keys` to float32 values using order-preserving integer keys."""
    bits = (values + 0.0).view(np.int32).astype(np.int64)
    keys, inverse = factorize_keys((bits ^ (bits >> 31 & 2**31 - 1)) + 2**31)
    distinct = np.empty(len(keys), np.float32)
    distinct[inverse] = values
    return distinct, inverse


def _merged(max_buckets: int, *histograms: np.ndarray) -> np.ndarray:
    """Merge histograms at the finest resolution allowed by the inputs and `max_buckets`."""
    columns = np.hstack([histogram.T for histogram in histograms])
    return _coarsen_histogram(
        max_buckets, columns.take(np.argsort(columns[0], kind="stable"), axis=1)
    )


def _coarsen_histogram(max_buckets: int, columns: np.ndarray) -> np.ndarray:
    """Coarsen a histogram, given as four columns sorted by min value, to at most `max_buckets`."""
    low, high = (
        (columns[:2] + 0.0)
        .astype(np.float32, order="C")
        .view(np.uint32)
        .astype(np.int64)
    )
    bit_diffs = low[1:] ^ low[:-1]
    ignored_bits = (low ^ high).max(initial=0)
    if len(bit_diffs) >= max_buckets:
        ignored_bits |= np.partition(bit_diffs, -max_buckets)[-max_buckets]
    is_first = np.append(True, bit_diffs >> int(ignored_bits).bit_length() > 0)
    if is_first.all():
        return columns.T
    bucket = np.cumsum(is_first) - 1
    bucket_min = columns[0].compress(is_first)
    np.maximum.at(bucket_max := bucket_min.copy(), bucket, columns[1])
    return np.array(
        [bucket_min, bucket_max, *(np.bincount(bucket, n) for n in columns[2:])]
    ).T


def _cuts(histogram: np.ndarray, max_bins: int) -> np.ndarray:
    """Select cut points from the midpoints between buckets.

    Uses all midpoints if they fit within `max_bins`. Otherwise, combines quantiles, equal-width
    cuts, cuts in both tails and the best root split.
    """
    low, high, n0, n1 = histogram.T
    midpoints = (high[:-1] + low[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    n_rows = (n0 + n1).sum()
    n_left = np.cumsum(n0 + n1)[:-1]
    excess_positives = np.cumsum(n1)[:-1] - n_left * n1.sum() / n_rows
    best_idx = np.argmax(excess_positives**2 / (n_left * (n_rows - n_left)))
    n_quantiles = max_bins // 8 * 5
    tail_ranks = np.geomspace(1, n_rows / max(n_quantiles, 1), n_quantiles // 8)
    ranks = np.concatenate(
        [np.linspace(0, n_rows, n_quantiles), tail_ranks, n_rows - tail_ranks]
    )
    uniform_idx = np.searchsorted(
        low[1:], np.linspace(low[0], high[-1], max_bins - len(ranks) - 2)
    )
    selected_idx = np.concatenate(
        [np.searchsorted(n_left, ranks), uniform_idx, [best_idx]]
    )
    return np.unique(midpoints.take(selected_idx, mode="clip"))
