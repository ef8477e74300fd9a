"""Select the tree nodes to split in the next pass and plan their histogram aggregation.

Two optimisations reduce shuffle size. When two siblings sample the same features as their parent,
only the smaller is aggregated, and the larger is derived by histogram subtraction. Small nodes are
deferred to local subtree training only if shuffling their rows takes fewer bytes than shuffling
histograms down to the depth limit.
"""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from holdshort.models.tree_bins import Bins
from holdshort.models.tree_nodes import (
    LEAF,
    NO_CUTS,
    OPEN,
    SPLIT,
    Splitter,
    SplitResult,
)
from holdshort.models.tree_tallies import EMPTY_TALLY, Tally

# Top trees always grow to this depth, so the first levels can be described without the subtrees.
MIN_TOP_TREE_DEPTH = 3

# Size of a shuffled row excluding its features: the node index, label and weight.
_ROW_OVERHEAD_BYTES = 3


@dataclass
class Tree:
    """One tree of the model for a fold and setting. Open nodes are the roots of its subtrees."""

    fold: int
    setting_no: int
    splitter: Splitter
    nodes: np.ndarray | None = None
    bins: Bins | None = None

    def open_ids(self) -> np.ndarray:
        """Return the ids of nodes that are neither split nor leaves."""
        return np.flatnonzero(self.nodes["state"] == OPEN)

    def lots(self, lot_rows: int) -> np.ndarray:
        """Return each open node's subtree group. A group has at most twice `lot_rows` rows."""
        return (np.cumsum(self.sizes(self.open_ids())) // lot_rows).astype(int)

    def sizes(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the number of training rows that reach each of the given nodes."""
        return self.nodes["n0"][node_ids] + self.nodes["n1"][node_ids]


class SplitRequest(NamedTuple):
    """The nodes of one tree to evaluate in a pass, and the `cuts` for their histograms.

    `ids` starts with `n_pairs` (smaller, larger) sibling pairs. Larger siblings are not
    aggregated; `inherited` holds their parents' histograms at their positions. If `bequeaths` is
    set, the pass also returns the histograms that the next pass can reuse for subtraction.
    """

    ids: np.ndarray
    cuts: np.ndarray | None
    n_pairs: int
    inherited: Tally
    keys_per_node: int
    bequeaths: bool = False

    @property
    def derived(self) -> slice:
        """The positions in `ids` of nodes whose histograms are derived by subtraction."""
        return slice(1, 2 * self.n_pairs, 2)

    @property
    def n_keys(self) -> int:
        """The maximum number of histogram keys across all requested nodes."""
        return len(self.ids) * self.keys_per_node

    def identity(self, tree: Tree) -> Hashable:
        """Return the histogram deduplication key, shared by similar trees until they diverge."""
        setting = tree.splitter.setting
        features = tuple(tree.splitter.features)
        binning = setting.is_exact, setting.random_thresholds, setting.max_bins
        sampling = setting.bootstrap, setting.max_features, setting.until_pure, features
        splits = (
            tree.nodes[name]
            for name in ("feature", "is_level", "threshold", "left", "seed")
        )
        arrays = *splits, self.ids, NO_CUTS if self.cuts is None else self.cuts
        return (
            tree.fold,
            binning,
            sampling,
            self.n_pairs,
            *(array.tobytes() for array in arrays),
        )

    def completed(self, tree: Tree, tally: Tally, positions: range) -> Tally:
        """Return the histograms for `positions`, deriving the larger siblings' by subtraction."""
        if positions.start >= 2 * self.n_pairs:
            return tally
        nodes = tree.nodes[self.ids]
        larger_positions = np.full(len(self.ids), -1)
        larger_positions[: 2 * self.n_pairs : 2] = np.arange(len(self.ids))[
            self.derived
        ]
        keys, weights, *_ = tree.splitter.moved(
            tally, nodes, larger_positions, nodes, tree.bins
        )
        key_bounds = (
            positions.start * self.keys_per_node,
            positions.stop * self.keys_per_node,
        )
        return Tally.merged(
            [tally, self.inherited.between(*key_bounds), Tally(keys, -weights)]
        )


class SplitResponse(NamedTuple):
    """Split results and reusable histograms for part of a request, with row and byte counts."""

    verdict: SplitResult
    bequest: Tally
    n_rows: int
    n_bytes: int


class Frontier:
    """A tree being trained, with the state carried over from its previous pass."""

    def __init__(self, initial_tree: Tree, lot_rows: int):
        self.tree = replace(initial_tree, nodes=initial_tree.nodes.copy())
        self._lot_rows = lot_rows
        self._cuts = NO_CUTS if initial_tree.splitter.setting.is_exact else None
        self._parents = np.empty(0, int)
        self._bequest = EMPTY_TALLY
        self._bytes_per_node = 0.0
        self._rows_per_weight = 1.0
        self._leaves_small_nodes = False

    def request(self, max_keys: int) -> SplitRequest:
        """Request as many open top-tree nodes as fit `max_keys`, but at least one if any remain."""
        tree, ids = self.tree, self.tree.open_ids()
        can_defer = tree.sizes(ids) <= self._lot_rows
        can_defer &= tree.nodes["depth"][ids] >= MIN_TOP_TREE_DEPTH
        if can_defer.any() and (
            self._leaves_small_nodes or self._rows_are_cheaper(ids)
        ):
            self._leaves_small_nodes, ids = True, ids[~can_defer]
        keys_per_node = tree.splitter.keys_per_node(tree.bins, self._cuts)
        ids = ids[: 1 + max_keys // keys_per_node]

        parents = tree.nodes[self._parents]
        cached_positions = np.unique(self._bequest.keys // keys_per_node)
        pairs = parents["left"][cached_positions, None] + np.arange(2)
        can_subtract = (parents["state"][cached_positions] == SPLIT) & np.isin(
            pairs, ids
        ).all(axis=1)
        cached_positions = cached_positions[can_subtract]
        pairs = pairs[can_subtract]
        pairs = np.take_along_axis(pairs, tree.sizes(pairs).argsort(), axis=1)
        ids = np.append(pairs, np.setdiff1d(ids, pairs))
        larger_positions = np.full(len(parents), -1)
        larger_positions[cached_positions] = 2 * np.arange(len(pairs)) + 1
        parent_tally = tree.splitter.moved(
            self._bequest, parents, larger_positions, tree.nodes[ids], tree.bins
        )
        return SplitRequest(ids, self._cuts, len(pairs), parent_tally, keys_per_node)

    def forget_bequest(self) -> None:
        """Clear the parent histograms cached for subtraction, which are held for one pass only."""
        self._bequest = EMPTY_TALLY

    def enter(self, request: SplitRequest, responses: Sequence[SplitResponse]) -> None:
        """Apply the results of a pass. A node with no rows has no result and becomes a leaf."""
        tree = self.tree
        tree.nodes["state"][request.ids] = LEAF
        if not responses:
            return
        split_results, reusable_tallies, n_rows, n_bytes = zip(*responses)
        decisions, refined_cuts = map(np.concatenate, zip(*split_results))
        tree.nodes = tree.splitter.apply(tree.nodes, decisions)
        if self._cuts is not None:
            cuts = np.union1d(self._cuts, refined_cuts)
            self._cuts = cuts[tree.nodes["state"][tree.splitter.node_of(cuts)] == OPEN]
        self._parents, self._bequest = request.ids, Tally.merged(reusable_tallies)
        self._bytes_per_node = sum(n_bytes) / len(request.ids)
        aggregated_ids = np.delete(request.ids, request.derived)
        self._rows_per_weight = sum(n_rows) / tree.sizes(aggregated_ids).sum()

    def _rows_are_cheaper(self, ids: np.ndarray) -> bool:
        """Estimate from the last pass whether rows take fewer bytes than all remaining histograms."""
        tree = self.tree
        setting = self.tree.splitter.setting
        remaining_depth = (setting.max_depth or np.inf) - tree.nodes["depth"][ids]
        n_histograms = np.minimum(
            2.0 ** remaining_depth.clip(max=64) - 1, tree.sizes(ids)
        ).sum()
        value_bytes = 8 if setting.is_exact else 4
        value_bytes = tree.bins.code_type.itemsize if setting.is_binned else value_bytes
        row_bytes = _ROW_OVERHEAD_BYTES + value_bytes * len(tree.splitter.features)
        n_rows = self._rows_per_weight * tree.sizes(ids).sum()
        return n_rows * row_bytes < n_histograms * self._bytes_per_node
