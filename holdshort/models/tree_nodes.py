"""NumPy kernels for tree training tasks: row routing, histogram building and split selection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from holdshort.models.base import Setting
from holdshort.models.draws import splitmix64
from holdshort.models.tree_bins import DEFAULT_BINS, Bins
from holdshort.models.tree_tallies import Tally, factorize_keys

OPEN, SPLIT, LEAF = range(3)
# A row goes to `left + 1` if its `feature` exceeds `threshold` (or equals it, for a categorical
# split), and otherwise to `left`. An unsplit node has an infinite threshold and is its own `left`.
_DECISION_FIELDS = [
    *[("state", "i1"), ("is_level", "?"), ("feature", "i4")],
    *[(name, "f8") for name in ("threshold", "gain", "n0", "n1")],
]
NODE_DTYPE = np.dtype(
    [*_DECISION_FIELDS, ("left", "i4"), ("depth", "i4"), ("seed", "i8")], align=True
)
DECISION_DTYPE = np.dtype(
    [*_DECISION_FIELDS, ("node", "i4"), ("left_n0", "f8"), ("left_n1", "f8")]
)
NO_CUTS = np.empty(0, complex)

# The root and five full levels below it.
_TOP_NODES = 63
_STRIDE = 5


@dataclass(frozen=True)
class TreeSetting(Setting):
    """Decision tree settings. `max_depth` None is unlimited; `max_features` is sqrt, log2 or all.

    `only_features` restricts the model to a subset of the training features, so that models on
    different subsets can be fitted together. With `until_pure`, a node is split as long as any
    feature separates its rows, even if none of the sampled features does or the gain is zero.

    An `exact` tree searches all thresholds in double precision; `max_bins` then only sets the
    histogram resolution. Other trees choose among the edges of at most `max_bins` bins per
    feature. By default, a tree is exact if it is grown `until_pure`, or if it is a single tree of
    unlimited depth.
    """

    criterion: str = "gini"
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    max_features: str = "all"
    balanced: bool = False
    n_trees: int = field(default=1, repr=False)
    bootstrap: bool = field(default=False, repr=False)
    random_thresholds: bool = field(default=False, repr=False)
    until_pure: bool = field(default=False, repr=False)
    only_features: tuple[str, ...] | None = field(default=None, repr=False)
    exact: bool | None = field(default=None, repr=False)
    max_bins: int = field(default=DEFAULT_BINS, repr=False)

    def __post_init__(self):
        if self.max_bins < 2:
            raise ValueError("A feature needs at least two bins.")

    @property
    def is_exact(self) -> bool:
        """Whether all candidate thresholds are evaluated."""
        by_default = self.until_pure or (self.max_depth is None and self.n_trees == 1)
        return (
            by_default if self.exact is None else self.exact
        ) and not self.random_thresholds

    @property
    def is_binned(self) -> bool:
        """Whether the tree needs only bin indices rather than raw feature values."""
        return not (self.is_exact or self.random_thresholds)

    @property
    def batch_share(self) -> float:
        return max(1 / 16, self.n_trees / 256)


@dataclass(frozen=True)
class ForestSetting(TreeSetting):
    """A random forest (Breiman, 2001): each tree is trained on its own bootstrap sample."""

    max_features: str = "sqrt"
    n_trees: int = 100
    bootstrap: bool = field(default=True, repr=False)


@dataclass(frozen=True)
class ExtraTreesSetting(TreeSetting):
    """Extremely randomised trees (Geurts et al., 2006): a random threshold per sampled feature."""

    max_features: str = "sqrt"
    n_trees: int = 100
    random_thresholds: bool = field(default=True, repr=False)


class Rows(NamedTuple):
    """Training rows. `place` holds the index of each row's node in a node array."""

    place: np.ndarray
    values: np.ndarray
    label: np.ndarray
    weight: np.ndarray


class SplitResult(NamedTuple):
    """One decision per node in a histogram, plus finer cut points for nodes that remain open."""

    decisions: np.ndarray
    finer_cuts: np.ndarray


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid, skipping the bounds check for speed."""
    return values.take(indices, mode="wrap")


def round_down_thresholds(thresholds: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Cast thresholds to `dtype`, rounding down so values of that type split the same way."""
    with np.errstate(over="ignore"):
        rounded = thresholds.astype(dtype)
    is_rounded_up = rounded > thresholds
    rounded[is_rounded_up] = np.nextafter(rounded[is_rounded_up], -np.inf)
    return rounded


class _Forks(NamedTuple):
    """Split rules as plain arrays for routing. `is_level` is None if no node is categorical."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    is_level: np.ndarray | None

    @classmethod
    def of(cls, nodes: np.ndarray, dtype: np.dtype) -> "_Forks":
        feature = nodes["feature"].astype(np.intp)
        left = nodes["left"].astype(np.intp)
        is_categorical = nodes["is_level"].copy() if nodes["is_level"].any() else None
        return cls(
            feature,
            round_down_thresholds(nodes["threshold"], dtype),
            left,
            is_categorical,
        )

    def step(
        self, node_ids: np.ndarray, x: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Route the rows starting at flat `offsets` in `x` one level down from `node_ids`."""
        flat_indices = _take_unchecked(self.feature, node_ids)
        flat_indices += offsets
        value = _take_unchecked(x, flat_indices)
        threshold = _take_unchecked(self.limit, node_ids)
        goes_right = value > threshold
        if self.is_level is not None:
            is_categorical = _take_unchecked(self.is_level, node_ids)
            goes_right = (
                goes_right & ~is_categorical | (value == threshold) & is_categorical
            )
        node_ids = _take_unchecked(self.left, node_ids)
        node_ids += goes_right
        return node_ids


def route(
    nodes: np.ndarray,
    x: np.ndarray,
    start: np.ndarray | None = None,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Return the terminal node for each of the `rows` of `x`, descending from `start` or the root.

    Rows that have reached a terminal node are dropped from the active set every few levels.
    """
    rules = _Forks.of(nodes, x.dtype)
    is_split = nodes["state"] == SPLIT
    flat_x = x.ravel()
    rows = np.arange(len(x)) if rows is None else rows
    result = (
        np.zeros(len(rows), dtype=np.intp) if start is None else start.astype(np.intp)
    )
    active = np.flatnonzero(_take_unchecked(is_split, result))
    levels_left = nodes["depth"].max()
    node_ids = _take_unchecked(result, active)
    if start is not None and len(active):
        levels_left -= _take_unchecked(nodes["depth"].copy(), node_ids).min()
    while len(active):
        offsets = _take_unchecked(rows, active) * x.shape[1]
        for _ in range(min(_STRIDE, levels_left)):
            node_ids = rules.step(node_ids, flat_x, offsets)
        result[active], levels_left = node_ids, levels_left - _STRIDE
        still_active = np.flatnonzero(_take_unchecked(is_split, node_ids))
        active = _take_unchecked(active, still_active)
        node_ids = _take_unchecked(node_ids, still_active)
    return result


def route_top_levels(nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the node each row reaches in the first few levels, given the features as `columns`.

    Near the root, comparing whole columns for all nodes is cheaper than a per-row lookup.
    """
    top_nodes = nodes[:_TOP_NODES]
    thresholds = round_down_thresholds(top_nodes["threshold"], columns.dtype)
    splits = top_nodes[["state", "is_level", "feature", "left"]].tolist()
    reached = {}
    for node, (state, is_categorical, feature, left) in reversed(
        list(enumerate(splits))
    ):
        reached[node] = np.int8(node)
        if state == SPLIT and left + 1 < len(top_nodes):
            goes_right = (np.equal if is_categorical else np.greater)(
                columns[feature], thresholds[node]
            )
            left_ids = reached.pop(left)
            right_ids = reached.pop(left + 1)
            reached[node] = left_ids + goes_right.view(np.int8) * (right_ids - left_ids)
    return np.broadcast_to(reached[0], columns.shape[1])


class Router:
    """Routes successive blocks of rows through one tree.

    If the tree `is_shallow`, rows at terminal nodes stay active, as filtering them out costs more.
    """

    def __init__(self, nodes: np.ndarray, exact: bool):
        depths = nodes["depth"][
            (nodes["state"] == SPLIT) & (nodes["left"] + 1 >= _TOP_NODES)
        ]
        self._nodes = nodes
        self._n_steps = np.ptp(depths) + 1 if len(depths) else 0
        self.is_shallow = self._n_steps <= _STRIDE
        self._forks = (
            _Forks.of(nodes, float if exact else np.float32)
            if self.is_shallow
            else None
        )

    def top(self, columns: np.ndarray) -> np.ndarray:
        return route_top_levels(self._nodes, columns)

    def onward(
        self, x: np.ndarray, node_ids: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Finish routing `rows` of `x` through a shallow tree from the nodes returned by `top`."""
        if self._n_steps:
            node_ids = node_ids.astype(np.intp)
            offsets = rows * x.shape[1]
            for _ in range(self._n_steps):
                node_ids = self._forks.step(node_ids, x, offsets)
        return node_ids


def compute_weighted_impurity(
    n0: np.ndarray, n1: np.ndarray, criterion: str
) -> np.ndarray:
    """Return each node's impurity multiplied by its total weight."""
    total = np.maximum(n0 + n1, 1e-300)
    if criterion == "gini":
        return 2 * n0 * n1 / total
    if criterion in ("entropy", "log_loss"):
        return -sum(n * np.log2(np.maximum(n / total, 1e-300)) for n in (n0, n1))
    raise ValueError(f"Unknown criterion {criterion!r}.")


class SortedRuns:
    """The runs of equal values in a sorted array, for sums and minima within each run."""

    def __init__(self, values: np.ndarray):
        self.first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        self.last = np.append(self.first[1:], len(values)) - 1
        starts = np.zeros(len(values), np.intp)
        starts[self.first[1:]] = 1
        self.run_no = np.cumsum(starts, out=starts)

    def spread(self, per_run: np.ndarray) -> np.ndarray:
        return per_run.take(self.run_no, axis=-1, mode="wrap")

    def running_sum(self, values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values, axis=-1)
        sums -= self.spread(
            sums.take(self.first, axis=-1) - values.take(self.first, axis=-1)
        )
        return sums

    def minimum(self, values: np.ndarray) -> np.ndarray:
        return self.spread(np.minimum.reduceat(values, self.first))

    def place_of_minimum(self, values: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(values == self.minimum(values))
        return indices[np.searchsorted(indices, self.first)]


class SplitHistogram(NamedTuple):
    """The non-empty bins of all slots, where a slot is a (node, sampled feature) pair.

    Each bin defines a candidate split: after the bin, or one-vs-rest for a categorical feature.
    Count arrays have one row per label: the bin's `own` counts, those `before` it, those `left` of
    the split and the node's `total`. The `cost` is infinite unless the split is valid and its
    feature is a candidate (`competes`).
    """

    first_key: np.ndarray
    slot: np.ndarray
    code: np.ndarray
    feature: np.ndarray
    by_node: SortedRuns
    own: np.ndarray
    before: np.ndarray
    left: np.ndarray
    total: np.ndarray
    competes: np.ndarray | bool
    cost: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Finds and applies the splits for one tree.

    All randomness comes from each node's seed, which is derived from its path. The tree is
    therefore the same regardless of how the rows are partitioned or where a node is split.

    `cuts` are the random thresholds sampled for each slot; if None, rows hold bin indices.
    """

    setting: TreeSetting
    n_levels: Sequence[int]
    features: Sequence[int]
    class_weights: Sequence[float]

    def width(self, bins: Bins, cuts: np.ndarray | None) -> int:
        """Return the maximum number of bins per slot."""
        return max(2, *self.n_levels) if self.setting.random_thresholds else bins.width

    def keys_per_node(self, bins: Bins, cuts: np.ndarray | None) -> int:
        """Return the number of histogram keys per node: one per slot, bin and label."""
        return self._n_slots * self.width(bins, cuts) * 2

    def _n_competing(self, n_features: int) -> int:
        choices = {
            "sqrt": math.sqrt(n_features),
            "log2": math.log2(n_features),
            "all": n_features,
        }
        return max(1, int(choices[self.setting.max_features]))

    @property
    def _n_slots(self) -> int:
        """The number of features in each node's histogram."""
        n_features = len(self.features)
        return n_features if self.setting.until_pure else self._n_competing(n_features)

    def _impurity(self, n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
        w0, w1 = self.class_weights
        return compute_weighted_impurity(n0 * w0, n1 * w1, self.setting.criterion)

    def _cost(self, left: np.ndarray, total: np.ndarray) -> np.ndarray:
        return self._impurity(*left) + self._impurity(*(total - left))

    def _can_split(self, total: np.ndarray) -> np.ndarray:
        return (total.sum(axis=0) >= self.setting.min_split) & total.all(axis=0)

    def slot_features(self, seeds: np.ndarray) -> np.ndarray:
        """Return the features sampled for each node seed, flattened in node order."""
        sort_keys = splitmix64(seeds[:, None], np.arange(len(self.features)) + 2)
        return np.take(
            self.features, np.argsort(sort_keys, axis=1)[:, : self._n_slots]
        ).ravel()

    def _fraction(self, seeds: np.ndarray, stream_ids: np.ndarray) -> np.ndarray:
        return splitmix64(seeds, stream_ids + 2 + len(self.n_levels)) / 2.0**64

    def _by_slot(self, nodes: np.ndarray, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots of each row's node and the row's feature value for each slot."""
        slots = rows.place * self._n_slots + np.arange(self._n_slots)[:, None]
        flat_indices = _take_unchecked(self.slot_features(nodes["seed"]), slots)
        flat_indices += np.arange(0, rows.values.size, rows.values.shape[1])
        return slots, _take_unchecked(rows.values, flat_indices)

    def ranges(self, nodes: np.ndarray, rows: Rows) -> np.ndarray:
        """Return each slot's minimum and negated maximum, so that both can be merged with min."""
        slots, values = map(np.ravel, self._by_slot(nodes, rows))
        minima = np.full((2, len(nodes) * self._n_slots), np.inf, np.float32)
        np.minimum.at(minima[0], slots, values)
        np.minimum.at(minima[1], slots, -values)
        return minima

    def draw_within(self, nodes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Sample a threshold uniformly from each slot's range; NaN for categorical slots."""
        features = self.slot_features(nodes["seed"])
        low, high = np.nan_to_num(ranges).astype(float) * [[1], [-1]]
        fraction = self._fraction(np.repeat(nodes["seed"], self._n_slots), features)
        return np.where(
            np.take(self.n_levels, features), np.nan, low + fraction * (high - low)
        )

    def tally(
        self, nodes: np.ndarray, rows: Rows, bins: Bins, cuts: np.ndarray | None
    ) -> Tally:
        """Build a histogram by slot, bin and label. Raw values are binned by the sampled `cuts`."""
        return Tally.of(*self.entries(nodes, rows, bins, cuts))

    def entries(
        self, nodes: np.ndarray, rows: Rows, bins: Bins, cuts: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the unaggregated input to `tally`: a key and a weight for each row and slot."""
        slots, codes = self._by_slot(nodes, rows)
        if cuts is not None:
            values = codes
            codes = codes > _take_unchecked(cuts, slots)
            if any(self.n_levels):
                codes = np.where(np.isnan(cuts)[slots], values, codes).astype(np.int32)
        return self._keyed(slots, codes, rows, self.width(bins, cuts))

    def _keyed(
        self, slots: np.ndarray, codes: np.ndarray, rows: Rows, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return histogram keys and their weights. The keys overwrite `slots` in place."""
        slots *= width
        slots += codes
        slots *= 2
        slots += rows.label
        return slots.ravel(), np.tile(rows.weight.astype(float), self._n_slots)

    def heritable(self, nodes: np.ndarray, tally: Tally, bins: Bins) -> Tally:
        """Filter the histogram to nodes whose children would both sample the parent's features."""
        seeds = (
            nodes["seed"],
            splitmix64(nodes["seed"], 0),
            splitmix64(nodes["seed"], 1),
        )
        sampled = np.sort(
            [self.slot_features(seed).reshape(len(nodes), -1) for seed in seeds]
        )
        mask = (sampled == sampled[0]).all(axis=(0, 2))[
            tally.keys // self.keys_per_node(bins, None)
        ]
        return Tally(tally.keys[mask], tally.weights[mask])

    def moved(
        self,
        tally: Tally,
        nodes: np.ndarray,
        target_indices: np.ndarray,
        targets: np.ndarray,
        bins: Bins,
    ) -> Tally:
        """Re-key each node's histogram to its target in `target_indices`, or drop it if that is -1.

        A node and its target must have sampled the same features, in any order.
        """
        slot, key_offset = np.divmod(tally.keys, 2 * bins.width)
        target = target_indices[slot // self._n_slots]
        feature = self.slot_features(nodes["seed"])[slot]
        slot_lookup = np.zeros((len(targets), len(self.n_levels)), int)
        new_slots = np.arange(len(targets) * self._n_slots)
        slot_lookup[new_slots // self._n_slots, self.slot_features(targets["seed"])] = (
            new_slots
        )
        mask = target >= 0
        keys = (
            slot_lookup[target[mask], feature[mask]] * 2 * bins.width + key_offset[mask]
        )
        return Tally.of(keys, tally.weights[mask])

    def decide(
        self, nodes: np.ndarray, tally: Tally, bins: Bins, cuts: np.ndarray | None
    ) -> SplitResult:
        """Choose the best valid split for each node in the histogram, or mark it as a leaf."""
        hist = self._bars(nodes, tally, self.width(bins, cuts))
        best = hist.by_node.place_of_minimum(hist.cost)
        mid_bin = (hist.code[best] + hist.code.take(best + 1, mode="clip") - 1) // 2
        threshold = (
            bins.cuts[hist.feature[best], mid_bin]
            if cuts is None
            else cuts[hist.slot[best]]
        )
        return SplitResult(self._decisions(nodes, hist, best, threshold), NO_CUTS)

    def _bars(self, nodes: np.ndarray, tally: Tally, width: int) -> SplitHistogram:
        by_bin = SortedRuns(tally.keys >> 1)
        first_key = by_bin.first
        bin_counts = np.zeros((2, len(by_bin.first)))
        bin_counts.ravel()[
            (tally.keys & 1) * len(first_key) + by_bin.run_no
        ] = tally.weights
        code = _take_unchecked(tally.keys, first_key) >> 1
        slot = code // width
        code -= slot * width
        by_slot = SortedRuns(slot)
        node = slot // self._n_slots
        feature = _take_unchecked(self.slot_features(nodes["seed"]), slot)
        by_node = SortedRuns(node) if self._n_slots > 1 else by_slot
        is_categorical = _take_unchecked(np.greater(self.n_levels, 0), feature)

        left = cumulative = by_slot.running_sum(bin_counts)
        total = by_slot.spread(cumulative.take(by_slot.last, axis=1))
        if any(self.n_levels):
            left = np.where(is_categorical, total - bin_counts, cumulative)
        n_left, is_candidate = left[0] + left[1], True
        is_valid = (
            np.minimum(n_left, total[0] + total[1] - n_left) >= self.setting.min_leaf
        )
        if self.setting.until_pure:
            # Sample numeric features and category indicators at random, always including the
            # valid one with the lowest draw.
            n_encoded = int(np.maximum(self.n_levels, 1)[self.features].sum())
            encoded_feature = feature + len(self.n_levels) * code * is_categorical
            draws = self._fraction(nodes["seed"][node], encoded_feature)
            min_draw = by_node.minimum(np.where(is_valid, draws, np.inf))
            is_candidate = draws <= np.maximum(
                min_draw, self._n_competing(n_encoded) / n_encoded
            )
        cost = self._cost(left, total)
        cost[~(is_valid & is_candidate)] = np.inf
        counts = bin_counts, cumulative - bin_counts, left, total
        return SplitHistogram(
            first_key, slot, code, feature, by_node, *counts, is_candidate, cost
        )

    def _decisions(
        self,
        nodes: np.ndarray,
        hist: SplitHistogram,
        best: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        """Build decisions that split each node at its `best` bin unless a stopping rule applies."""
        total = hist.total[:, best]
        cost = hist.cost[best]
        code = hist.code[best]
        parent_cost = self._impurity(*total)
        is_categorical = np.greater(self.n_levels, 0)[hist.feature[best]]
        needs_gain = not (self.setting.until_pure or self.setting.is_exact)
        cost_limit = parent_cost * (1 - 1e-12) if needs_gain else np.inf
        is_split = self._can_split(total) & (cost < cost_limit)

        decisions = np.empty(len(best), dtype=DECISION_DTYPE)
        decisions["node"] = nodes["left"][hist.slot[best] // self._n_slots]
        decisions["feature"], decisions["is_level"] = hist.feature[best], is_categorical
        decisions["state"] = np.where(is_split, SPLIT, LEAF)
        decisions["threshold"] = np.select(
            [~is_split, is_categorical], [np.inf, code], threshold
        )
        decisions["gain"] = np.where(is_split, (parent_cost - cost).clip(min=0), 0)
        decisions["n0"], decisions["n1"] = total
        decisions["left_n0"], decisions["left_n1"] = hist.left[:, best]
        return decisions

    def apply(self, nodes: np.ndarray, decisions: np.ndarray) -> np.ndarray:
        """Return a copy of `nodes` with the decisions applied and the new children appended."""
        splits = decisions[decisions["state"] == SPLIT]
        updated = np.zeros(len(nodes) + 2 * len(splits), dtype=NODE_DTYPE)
        # Copy as raw bytes, since NumPy would copy structured records field by field.
        updated[: len(nodes)].view(np.uint8)[:] = np.ascontiguousarray(
            nodes, NODE_DTYPE
        ).view(np.uint8)
        for name, _ in _DECISION_FIELDS:
            updated[name][decisions["node"]] = decisions[name]
        updated["left"][splits["node"]] = np.arange(len(nodes), len(updated), 2)

        children = updated[len(nodes) :]
        parents = np.repeat(splits["node"], 2)
        children["left"], children["threshold"] = (
            np.arange(len(nodes), len(updated)),
            np.inf,
        )
        children["depth"] = nodes["depth"][parents] + 1
        children["seed"] = splitmix64(
            nodes["seed"][parents], np.arange(len(children)) % 2
        )
        for count_field in ("n0", "n1"):
            children[count_field][0::2] = splits[f"left_{count_field}"]
            children[count_field][1::2] = (
                splits[count_field] - splits[f"left_{count_field}"]
            )
        n0, n1 = children["n0"], children["n1"]
        min_size = max(self.setting.min_split, 2 * self.setting.min_leaf)
        can_split = (n0 > 0) & (n1 > 0) & (n0 + n1 >= min_size)
        can_split &= children["depth"] < (self.setting.max_depth or np.inf)
        children["state"] = np.where(can_split, OPEN, LEAF)
        return updated

    def finish(self, roots: np.ndarray, rows: Rows, bins: Bins) -> np.ndarray:
        """Grow small subtrees to completion from all their rows. `rows.place` indexes `roots`."""
        if not self.setting.is_binned:
            return self._grown(roots, rows, rows.values, bins)
        rows = self._merged(rows, bins)
        return self._grown(roots, rows, bins.decode(rows.values), bins)

    def _merged(self, rows: Rows, bins: Bins) -> Rows:
        """Deduplicate rows on their label and the bins of all usable features, summing weights."""
        if 2 * bins.width ** len(self.features) >= 2**63:
            return rows
        keys = rows.label.astype(np.int64)
        for feature in self.features:
            keys *= bins.width
            keys += rows.values[:, feature]
        unique_keys, inverse = factorize_keys(keys)
        row_indices = np.empty(len(unique_keys), np.intp)
        row_indices[inverse] = np.arange(len(keys))
        return Rows(
            *(a.take(row_indices, axis=0) for a in rows[:3]),
            np.bincount(inverse, rows.weight),
        )

    def _grown(
        self, roots: np.ndarray, rows: Rows, x: np.ndarray, bins: Bins
    ) -> np.ndarray:
        """Grow subtrees level by level, using `rows` for histograms and `x` for routing.

        Each iteration processes only the open nodes, so completed levels are not copied again.
        """
        level, (node_ids, values, label, weight), active = (
            roots.copy(),
            rows,
            np.arange(len(x)),
        )
        level["left"], levels, n_nodes = np.arange(len(roots)), [level], len(roots)
        while len(open_ids := np.flatnonzero(is_open := level["state"] == OPEN)):
            open_rows = np.flatnonzero(_take_unchecked(is_open, node_ids))
            active = _take_unchecked(active, open_rows)
            open_rank = _take_unchecked(
                np.cumsum(is_open) - 1, _take_unchecked(node_ids, open_rows)
            )
            open_nodes, cuts = level.take(open_ids), None
            open_nodes["left"] = np.arange(len(open_ids))
            rows = Rows(
                open_rank,
                values.take(active, axis=0),
                _take_unchecked(label, active),
                _take_unchecked(weight, active),
            )
            if self.setting.random_thresholds:
                cuts = self.draw_within(open_nodes, self.ranges(open_nodes, rows))
            tally = self.tally(open_nodes, rows, bins, cuts)
            updated = self.apply(
                open_nodes, self.decide(open_nodes, tally, bins, cuts).decisions
            )
            node_ids = _Forks.of(updated[: len(open_ids)], x.dtype).step(
                open_rank, x, active * x.shape[1]
            )
            node_ids -= len(open_ids)
            # Drop rows whose nodes became leaves, as they did not move to a child.
            if len(split_rows := np.flatnonzero(node_ids >= 0)) < len(node_ids):
                active = _take_unchecked(active, split_rows)
                node_ids = _take_unchecked(node_ids, split_rows)

            n_children = len(updated) - len(open_ids)
            final_ids = np.append(
                level["left"][open_ids], n_nodes + np.arange(n_children)
            )
            updated["left"] = final_ids[updated["left"]]
            level.put(open_ids, updated[: len(open_ids)])
            level = updated[len(open_ids) :]
            n_nodes = n_nodes + n_children
            levels.append(level)
        return np.concatenate([nodes.view(np.uint8) for nodes in levels]).view(
            NODE_DTYPE
        )

    def votes(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's score contribution: its weighted fraction of label 1 / `n_trees`."""
        n0 = nodes["n0"] * self.class_weights[0]
        n1 = nodes["n1"] * self.class_weights[1]
        probabilities = np.divide(
            n1, n0 + n1, out=np.full(len(nodes), 0.5), where=n0 + n1 > 0
        )
        return probabilities / self.setting.n_trees
