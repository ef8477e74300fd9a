"""Exact split finding from histograms, for nodes of any size (Jin and Agrawal, 2003).

Each bucket of a node's histogram tracks its min and max value, so the gaps between buckets are
exact split candidates. Impurity is concave in the counts on one side, which gives a lower bound
for any threshold inside a bucket. A node stays open while any bucket could contain the best split,
and the next pass subdivides only those buckets over their own range. No sort or shuffle of the
rows is needed.
"""

from dataclasses import dataclass

import numpy as np

from holdshort.models.tree_bins import Bins
from holdshort.models.tree_nodes import (
    NO_CUTS,
    OPEN,
    SplitHistogram,
    Rows,
    SortedRuns,
    Splitter,
    SplitResult,
)
from holdshort.models.tree_tallies import Tally

# Splits whose mean impurities differ by no more than this are treated as tied.
TIE_TOLERANCE = 1e-12
# Each pass divides about this many times `max_bins` cuts among a node's unresolved buckets.
_CUTS_PER_BIN = 16


def _ordered(bits: np.ndarray) -> np.ndarray:
    """Convert float64 bit patterns to order-preserving integers, or back again."""
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)


def generate_cuts(low: np.ndarray, high: np.ndarray, n_cuts: np.ndarray) -> np.ndarray:
    """Return the concatenated cut points for each range, starting at `low`.

    Cuts are evenly spaced over the representable doubles rather than by value, so a few passes
    can isolate any value even with extreme outliers.
    """
    step_idx = np.arange(n_cuts.sum()) - np.repeat(np.cumsum(n_cuts) - n_cuts, n_cuts)
    first, last = (
        np.repeat(_ordered(bound.view(np.int64)), n_cuts) for bound in (low, high)
    )
    n_steps = np.repeat(n_cuts, n_cuts)
    step = np.maximum(last // n_steps - first // n_steps, 1)
    return _ordered(np.minimum(first + step * step_idx, last)).view(float)


def compute_midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of each pair, or the lower value if no double lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


@dataclass(frozen=True)
class ExactSplitter(Splitter):
    """Splitter that considers the midpoint of every pair of adjacent values in a node.

    The best split is applied even if its gain is zero. Ties go to the earlier feature, in sampling
    order or otherwise column order, and then to the lower threshold.

    `cuts` holds the refinement cuts of open nodes as sorted complex numbers. The real part is
    node id * slots per node + slot, and the imaginary part is the cut value. If `cuts` is None,
    rows hold bin indices and every distinct value has its own bin.
    """

    def width(self, bins: Bins, cuts: np.ndarray | None) -> int:
        if cuts is None:
            return bins.width
        return bins.width + int(
            np.unique(cuts.real, return_counts=True)[1].max(initial=0)
        )

    def decide(
        self, nodes: np.ndarray, tally: Tally, bins: Bins, cuts: np.ndarray | None
    ) -> SplitResult:
        hist = self._bars(nodes, tally, self.width(bins, cuts))
        if cuts is None:
            low = high = bins.cuts[hist.feature, hist.code]
        else:
            low = np.minimum.reduceat(tally.low, hist.first_key)
            high = np.maximum.reduceat(tally.high, hist.first_key)

        by_node = hist.by_node
        tolerance = TIE_TOLERANCE * np.dot(self.class_weights, hist.total)
        max_tied_cost = by_node.minimum(hist.cost) + tolerance
        best = by_node.place_of_minimum(hist.cost > max_tied_cost)
        threshold = compute_midpoints(high[best], low.take(best + 1, mode="clip"))
        decisions = self._decisions(nodes, hist, best, threshold)
        if cuts is None:
            return SplitResult(decisions, NO_CUTS)

        # Buckets up to the current best only need to tie; later ones must beat it by the tolerance.
        node_best = by_node.spread(best)
        lower_bound = self._least_cost_inside(hist, low < high)
        cutoff = np.where(
            np.arange(len(lower_bound)) <= node_best,
            max_tied_cost,
            hist.cost[node_best] - tolerance,
        )
        # Whether a feature can split the node at all also affects which features are candidates.
        no_split_found = SortedRuns(hist.slot).minimum(hist.cost) == np.inf
        unresolved = (lower_bound < np.inf) & ((lower_bound <= cutoff) | no_split_found)

        n_unresolved = np.add.reduceat(unresolved.astype(int), by_node.first)
        for name, reset_value in (("state", OPEN), ("threshold", np.inf), ("gain", 0)):
            decisions[name][n_unresolved > 0] = reset_value
        max_bins = self.setting.max_bins
        n_cuts = (
            _CUTS_PER_BIN * max_bins // by_node.spread(n_unresolved)[unresolved]
        ).clip(2, max_bins)
        slot_ids = np.repeat(self.slot_names(nodes)[hist.slot[unresolved]], n_cuts)
        return SplitResult(
            decisions,
            slot_ids + 1j * generate_cuts(low[unresolved], high[unresolved], n_cuts),
        )

    def finish(self, roots: np.ndarray, rows: Rows, bins: Bins) -> np.ndarray:
        bins = Bins.at_all_values(rows.values, self.n_levels)
        return self._grown(
            roots, rows._replace(values=bins.encode(rows.values)), rows.values, bins
        )

    def tally(
        self, nodes: np.ndarray, rows: Rows, bins: Bins, cuts: np.ndarray | None
    ) -> Tally:
        """Aggregate histogram counts, using only rows with the higher value for binary features.

        Counts for the lower value are derived by subtraction from the node totals. Slots with no
        higher-valued rows cannot split and are omitted, except for the first slot, which ensures
        every node appears in the tally.
        """
        features = np.sort(self.features)
        is_binary = (np.isfinite(bins.cuts[:, :3]).sum(axis=1) <= 2) & np.equal(
            self.n_levels, 0
        )
        binary_slots = 1 + np.flatnonzero(is_binary[features[1:]])
        if (
            self.setting.max_features != "all"
            or cuts is not None
            or not len(binary_slots)
        ):
            return super().tally(nodes, rows, bins, cuts)

        slot_stride = 2 * bins.width
        node_stride = self.keys_per_node(bins, cuts)
        base_keys = rows.place * node_stride + rows.label
        weight = rows.weight.astype(float)
        row_idx, col_idx = np.divmod(
            np.flatnonzero(rows.values[:, features[binary_slots]] > 0),
            len(binary_slots),
        )
        high = Tally.of(
            base_keys[row_idx] + binary_slots[col_idx] * slot_stride + 2,
            weight[row_idx],
        )
        slots = np.unique(high.keys // slot_stride)
        totals = np.bincount(
            2 * rows.place + rows.label, weight, 2 * len(nodes)
        ).reshape(-1, 2)
        keys = [
            high.keys,
            high.keys - 2,
            (slots[:, None] * slot_stride + [0, 1]).ravel(),
        ]
        weights = [high.weights, -high.weights, totals[slots // self._n_slots].ravel()]
        for slot in np.delete(np.arange(len(features)), binary_slots):
            keys.append(
                base_keys + 2 * (slot * bins.width + rows.values[:, features[slot]])
            )
            weights.append(weight)
        return Tally.of(np.concatenate(keys), np.concatenate(weights))

    def node_of(self, cuts: np.ndarray) -> np.ndarray:
        """Return the node id of each refinement cut."""
        return cuts.real.astype(int) // self._n_slots

    def slot_features(self, seeds: np.ndarray) -> np.ndarray:
        if self.setting.max_features == "all":
            return np.tile(np.sort(self.features), len(seeds))
        return super().slot_features(seeds)

    def slot_names(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's slot ids, used as the real parts of its refinement cuts."""
        node_ids = nodes["left"].astype(float)
        return (node_ids[:, None] * self._n_slots + np.arange(self._n_slots)).ravel()

    def _least_cost_inside(
        self, hist: SplitHistogram, has_range: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on split cost inside each bucket, or infinity if no split is valid.

        A threshold inside a bucket sends some but not all of its rows left. The feasible class
        counts form a polygon, and a concave cost is minimised at one of its vertices.
        """
        n_total, preceding, in_bucket = (
            counts.sum(axis=0) for counts in (hist.total, hist.before, hist.own)
        )
        splittable = has_range & hist.competes & self._can_split(hist.total)
        splittable &= (
            np.minimum(preceding + in_bucket, n_total - preceding)
            > self.setting.min_leaf
        )
        total, preceding, in_bucket = (
            counts[:, splittable] for counts in (hist.total, hist.before, hist.own)
        )
        min_cost = np.full(in_bucket.shape[1], np.inf)
        for unit in np.eye(2)[:, :, None]:
            for left_counts in (unit, in_bucket * unit, in_bucket - unit):
                right_counts = in_bucket - left_counts
                feasible = (np.minimum(left_counts, right_counts) >= 0).all(axis=0)
                feasible &= left_counts.any(axis=0) & right_counts.any(axis=0)
                cost = self._cost(preceding + left_counts.clip(0, in_bucket), total)
                min_cost = np.minimum(min_cost, np.where(feasible, cost, np.inf))
        lower_bound = np.full(len(splittable), np.inf)
        lower_bound[splittable] = min_cost
        return lower_bound
