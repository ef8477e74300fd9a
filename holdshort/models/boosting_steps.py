"""Histogram aggregation and tree building for one round of second-order boosting.

A node's histogram holds the gradient and Hessian of the log loss, summed by feature and bin. Both
are fixed-point integers in units of `_RESOLUTION`. Histograms therefore sum exactly in any order,
and a node's histogram is exactly its parent's minus its sibling's.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from holdshort.models.draws import splitmix64

# Sums over up to 2 ** 43 rows fit in 64 bits at this resolution.
_RESOLUTION = 2.0**-20
# Margins up to this magnitude give probabilities distinct from 0 and 1 in double precision.
_MAX_MARGIN = 36
_MAX_NODES_BY_COLUMN = np.iinfo(np.int8).max


class Step(NamedTuple):
    """A regression tree of margin (log odds) updates, stored as arrays indexed by node.

    Values above a node's `cut` go to its right child, `left + 1`. A leaf points to itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    change: np.ndarray
    depth: int

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row, given a matrix of shape (n_features, n_rows)."""
        if len(self.left) <= _MAX_NODES_BY_COLUMN:
            return self._leaves_by_column(columns)
        rows = np.arange(columns.shape[1])
        node = np.zeros_like(rows)
        offsets = self.feature * len(rows)
        for _ in range(self.depth):
            goes_right = columns.take(offsets.take(node) + rows) > self.cut.take(node)
            node = self.left.take(node) + goes_right
        return node

    def _leaves_by_column(self, columns: np.ndarray) -> np.ndarray:
        """Find leaves by comparing whole columns, cheaper than per-row lookups in a small tree."""
        leaf_ids = {}
        is_binned = columns.dtype.kind in "iu"
        nodes = zip(self.feature.tolist(), self.cut, self.left.tolist())
        for node, (feature, threshold, left) in reversed(list(enumerate(nodes))):
            leaf_ids[node] = np.int8(node)
            if left != node:
                goes_right = columns[feature] > (
                    math.floor(threshold) if is_binned else threshold
                )
                left_ids = leaf_ids.pop(left)
                right_ids = leaf_ids.pop(left + 1)
                leaf_ids[node] = left_ids + goes_right.view(np.int8) * (
                    right_ids - left_ids
                )
        return np.broadcast_to(leaf_ids[0], columns.shape[1])

    def on_values(self, cuts: np.ndarray) -> "Step":
        """Return a copy with each bin-index threshold replaced by that bin's upper edge."""
        is_split = np.isfinite(self.cut)
        upper_edges = cuts[self.feature, np.where(is_split, self.cut, 0).astype(int)]
        return self._replace(cut=np.where(is_split, upper_edges, np.inf))


def compute_margins(
    start: np.ndarray | float, trees: Sequence[Step], columns: np.ndarray
):
    """Return each row's log odds: the base margin `start` plus the outputs of `trees`."""
    margins = np.full(columns.shape[1], start)
    for tree in trees:
        margins += tree.change.take(tree.leaves(columns), mode="wrap")
    return margins


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities strictly between 0 and 1."""
    return 1 / (1 + np.exp(-margins.clip(-_MAX_MARGIN, _MAX_MARGIN)))


class TreeSample(NamedTuple):
    """The row and feature subsample used to train one tree."""

    training_bit: int
    seed: int
    row_share: float
    features: np.ndarray

    def holds(self, fold_mask: np.ndarray, row_id: np.ndarray) -> np.ndarray:
        """Return a mask of the sampled training rows. Sampling depends only on row id and seed."""
        in_sample = fold_mask & self.training_bit != 0
        if self.row_share < 1:
            in_sample &= splitmix64(row_id, self.seed) < int(self.row_share * 2**64)
        return in_sample


class HistogramRequest(NamedTuple):
    """Everything a task needs to compute histograms for selected leaves of a partial tree.

    A block holds bin indices for each binning and margins for each model, indexed by `binning` and
    `model`. `pending` holds the trees completed since the block's margins were computed.
    """

    binning: int
    model: int
    n_bins: int
    sample: TreeSample
    pending: Sequence[Step]
    growing: Step
    nodes: Sequence[int]

    def tally(self, label, fold_mask, copies, row_id, binned, margins) -> np.ndarray:
        """Compute one block's histograms, indexed by node, derivative, sampled feature and bin."""
        node_to_slot = np.full(len(self.growing.left), -1)
        node_to_slot[self.nodes] = np.arange(len(self.nodes))
        slots = node_to_slot.take(
            self.growing.leaves(binned[self.binning]), mode="wrap"
        )
        arrays = slots, label, copies, binned[self.binning], margins[self.model]
        if not (
            is_selected := (slots >= 0) & self.sample.holds(fold_mask, row_id)
        ).all():
            rows = np.flatnonzero(is_selected)
            arrays = [array.take(rows, axis=-1, mode="wrap") for array in arrays]
        slots, label, copies, binned, margins = arrays

        # Pack the gradient and Hessian into a complex number to accumulate both in one operation.
        p = margins_to_probabilities(compute_margins(margins, self.pending, binned))
        grad_hess = np.empty(len(p), complex)
        grad_hess.real = np.rint((p - label) / _RESOLUTION) * copies
        grad_hess.imag = np.rint(p * (1 - p) / _RESOLUTION) * copies

        offsets = slots * self.n_bins
        sums = np.zeros(
            (len(self.sample.features), len(self.nodes), self.n_bins), complex
        )
        for feature_sums, feature in zip(sums, self.sample.features):
            np.add.at(feature_sums.ravel(), offsets + binned[feature], grad_hess)
        return (
            np.array([sums.real, sums.imag])
            .transpose(2, 0, 1, 3)
            .astype(np.int64, order="C")
        )


class TreeRegularization(NamedTuple):
    """Limits on tree size and shrinkage of leaf values. See `BoostingParams` for the fields."""

    rate: float
    max_depth: int
    penalty: float
    min_child_weight: float
    min_gain: float


class LevelWiseTreeBuilder:
    """Builds a tree one level at a time from the histograms of the nodes listed in `wanted`."""

    def __init__(self, regularization: TreeRegularization, sample: TreeSample):
        self.restraints = regularization
        self.sample = sample
        self.wanted = [0]
        self._nodes = [(0, np.inf, 0, 0.0)]
        self._depth = 0
        self._untallied: list[tuple[int, int, np.ndarray]] = []

    def step(self) -> Step:
        """Return the tree built so far."""
        return Step(*map(np.array, zip(*self._nodes)), self._depth)

    def advance(self, histograms: Mapping[int, np.ndarray]) -> None:
        """Split every node in the current level that has sufficient gain.

        Only the child with the smaller Hessian sum is requested next. Its sibling's histogram is
        derived by subtraction.
        """
        level_histograms = dict(histograms)
        for node, sibling, parent_histogram in self._untallied:
            level_histograms[node] = parent_histogram - histograms[sibling]
        if self._depth == 0:
            self._nodes[0] = self._leaf(0, level_histograms[0][:, 0].sum(axis=1))
        self._untallied, self._depth = [], self._depth + 1
        for node in sorted(level_histograms):
            self._split(node, level_histograms[node])
        below_max_depth = self._depth < self.restraints.max_depth
        self.wanted = [sibling for _, sibling, _ in self._untallied if below_max_depth]

    def _split(self, node: int, histogram: np.ndarray) -> None:
        left = histogram.cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        gains = self._worth(left) + self._worth(right) - self._worth(total)
        smaller_child_weight = np.minimum(left[1], right[1]) * _RESOLUTION
        gains[smaller_child_weight < self.restraints.min_child_weight] = -np.inf
        feature, bin_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, bin_idx] <= self.restraints.min_gain:
            return
        left_id = len(self._nodes)
        children = (left[:, feature, bin_idx], right[:, feature, bin_idx])
        self._nodes[node] = (self.sample.features[feature], bin_idx, left_id, 0.0)
        self._nodes += [
            self._leaf(left_id + i, sums) for i, sums in enumerate(children)
        ]
        smaller_child = int(children[1][1] < children[0][1])
        self._untallied.append(
            (left_id + 1 - smaller_child, left_id + smaller_child, histogram)
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        """Return the reduction in regularised loss from a full Newton step on these sums."""
        gradient, hessian = sums * _RESOLUTION
        return gradient**2 / (hessian + self.restraints.penalty) / 2

    def _leaf(self, node: int, sums: np.ndarray) -> tuple:
        gradient, hessian = sums * _RESOLUTION
        newton_step = -gradient / (hessian + self.restraints.penalty)
        return 0, np.inf, node, self.restraints.rate * newton_step
