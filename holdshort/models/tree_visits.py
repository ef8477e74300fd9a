"""Route blocks of training rows through a tree and aggregate per-node split histograms.

State that depends only on the tree is computed once per task. Candidate feature slots are
aggregated one at a time so that the working arrays stay in the CPU cache.
"""

from collections.abc import Iterator
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np

from holdshort.models.base import training_bit
from holdshort.models.draws import bootstrap_weights
from holdshort.models.tree_bins import Bins, as_values
from holdshort.models.tree_frontier import SplitRequest, Tree
from holdshort.models.tree_nodes import LEAF, SPLIT, Router, Rows, route
from holdshort.models.tree_tallies import (
    DenseTallyAccumulator,
    Tally,
    SparseTallyAccumulator,
    downcast_counts,
)

_TRANSPOSE_CHUNK_ROWS = 512
# When at least this fraction of rows is needed, filtering costs more than processing them all.
_NEAR_FULL_FRACTION = 0.8


def _transpose_in_chunks(x: np.ndarray) -> np.ndarray:
    """Return a feature-major copy of `x`, transposed in chunks that fit the CPU cache."""
    columns = np.empty(x.shape[::-1], x.dtype)
    for start in range(0, len(x), _TRANSPOSE_CHUNK_ROWS):
        chunk = slice(start, start + _TRANSPOSE_CHUNK_ROWS)
        columns[:, chunk] = x[chunk].T
    return columns


def _find_rows_above_min(column: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the index of a minimum value and the indices of all greater values."""
    min_idx = column.argmin()
    return min_idx, np.flatnonzero(column > column[min_idx])


class TrainingBlock:
    """A block of deduplicated training rows with lazily computed, cached representations.

    `columns`, `codes` and `cells` are feature-major. A cell is encoded as `2 * bin + label`.
    """

    def __init__(self, x: np.ndarray, *vectors: np.ndarray):
        label, fold_bitmask, copies, row_seeds = vectors

        @cache
        def get_values(exact: bool) -> np.ndarray:
            return x if exact == (x.dtype == float) else as_values(x, exact)

        def encode_cells(bins: Bins, exact: bool) -> np.ndarray:
            encoded = np.multiply(
                codes(bins, exact), 2, dtype=np.min_scalar_type(2 * bins.width)
            )
            encoded += label.astype(encoded.dtype)
            return encoded

        draw_weights = partial(bootstrap_weights, copies, row_seeds)
        self.label = label
        self.copies = copies
        self.values = get_values
        self.cells = cache(encode_cells)
        self.columns = columns = cache(
            lambda exact: _transpose_in_chunks(get_values(exact))
        )
        self.above_lowest = cache(
            lambda feature: _find_rows_above_min(columns(True)[feature])
        )
        self.codes = codes = cache(lambda bins, exact: bins.encode(columns(exact).T).T)
        self.trains = cache(lambda fold: fold_bitmask & training_bit(fold) != 0)
        self.draws = cache(lambda seed: downcast_counts(draw_weights(np.array([seed]))))
        self.lines = np.arange(len(label))


class RoutedRows(NamedTuple):
    """Selected rows of a block: `line` is the row index and `place` is the target node index."""

    line: np.ndarray
    place: np.ndarray

    def of(self, column: np.ndarray) -> np.ndarray:
        """Select these rows from a column of the block."""
        return (
            column
            if len(column) == len(self.line)
            else column.take(self.line, mode="wrap")
        )


class PrunedTraversal:
    """Routes rows to the target nodes in `node_ids`, excluding those in the `skipped` slice.

    Branches without a target node are pruned, so their rows are not routed any further.
    """

    def __init__(self, tree: Tree, node_ids: np.ndarray, skipped: slice = slice(0)):
        self._tree = tree
        self._node_ids = node_ids
        self._exact = tree.splitter.setting.is_exact
        nodes = tree.nodes
        node_to_target = np.full(len(tree.nodes), -1)
        node_to_target[node_ids], node_to_target[node_ids[skipped]] = (
            np.arange(len(node_ids)),
            -1,
        )

        parent = np.zeros(len(nodes), int)
        is_ancestor = np.zeros(len(nodes), bool)
        splits = np.flatnonzero(nodes["state"] == SPLIT)
        current_ids = np.flatnonzero(node_to_target >= 0)
        parent[nodes["left"][splits]] = parent[nodes["left"][splits] + 1] = splits
        while len(current_ids := np.unique(parent[current_ids[current_ids > 0]])):
            is_ancestor[current_ids] = True
        keep_mask = np.append(True, is_ancestor[parent[1:]])
        self._paths = nodes[keep_mask]
        leaf_ids = np.flatnonzero(~is_ancestor[keep_mask])
        self._paths["left"] = (np.cumsum(keep_mask) - 1)[self._paths["left"]]
        for name, value in (("state", LEAF), ("threshold", np.inf), ("left", leaf_ids)):
            self._paths[name][leaf_ids] = value
        self._place_of = node_to_target[keep_mask]
        self._leads_on = (is_ancestor | (node_to_target >= 0))[keep_mask]
        self._router = Router(self._paths, self._exact)

    def rows(self, block: TrainingBlock) -> Rows:
        """Return the training rows that reach the target nodes, projected to the tree's features.

        The rows hold bin indices for binned trees and raw feature values otherwise.
        """
        tree, (row_idx, target_idx) = self._tree, self._reached(block)
        columns = block.columns(self._exact)
        if tree.splitter.setting.is_binned:
            columns = block.codes(tree.bins, False)
        values = np.column_stack(
            [columns[f].take(row_idx) for f in tree.splitter.features]
        )
        return Rows(
            target_idx,
            values,
            block.label.take(row_idx),
            self._weights(block).take(row_idx),
        )

    def ranges(self, block: TrainingBlock) -> np.ndarray:
        """Compute `Splitter.ranges` for the rows that reach the target nodes."""
        shape = len(self._features), len(self._node_ids) + 1
        mins, maxs = (
            np.full(shape, fill_value, np.float32) for fill_value in (np.inf, -np.inf)
        )
        routed = self._all_rows(block) or self._reached(block)
        for slot, values in enumerate(self._by_slot(block.columns(False), routed)):
            np.minimum.at(mins[slot], routed.place, values)
            np.maximum.at(maxs[slot], routed.place, values)
        return np.array([mins.T[:-1].ravel(), -maxs.T[:-1].ravel()])

    @cached_property
    def _features(self) -> np.ndarray:
        """The sampled candidate features, indexed by slot and node."""
        sampled = self._tree.splitter.slot_features(
            self._tree.nodes["seed"][self._node_ids]
        )
        return sampled.reshape(len(self._node_ids), -1).T.copy()

    @cached_property
    def _is_one_feature(self) -> list[bool]:
        return (self._features == self._features[:, :1]).all(axis=1).tolist()

    def _weights(self, block: TrainingBlock) -> np.ndarray:
        if self._tree.splitter.setting.bootstrap:
            return block.draws(int(self._tree.nodes["seed"][0]))
        return block.copies

    @cached_property
    def _wants_nearly_all(self) -> bool:
        tree = self._tree
        target_node_ids = self._node_ids[self._place_of[self._place_of >= 0]]
        can_skip_filter = (
            self._router.is_shallow and not tree.splitter.setting.bootstrap
        )
        return can_skip_filter and tree.sizes(
            target_node_ids
        ).sum() >= _NEAR_FULL_FRACTION * tree.sizes(0)

    def _all_rows(self, block: TrainingBlock) -> RoutedRows | None:
        """Route all rows if nearly all are needed. Unneeded rows get the index `len(node_ids)`."""
        if self._exact or not (
            self._wants_nearly_all and block.trains(self._tree.fold).all()
        ):
            return None
        current_ids = self._router.top(block.columns(False))
        current_ids = self._router.onward(block.values(False), current_ids, block.lines)
        node_to_target = self._place_of % (len(self._node_ids) + 1)
        return RoutedRows(block.lines, node_to_target.take(current_ids, mode="wrap"))

    def _reached(self, block: TrainingBlock) -> RoutedRows:
        current_ids = self._router.top(block.columns(self._exact))
        row_mask = block.trains(self._tree.fold)
        if self._tree.splitter.setting.bootstrap:
            row_mask = row_mask & (self._weights(block) > 0)
        if not self._leads_on.all():
            row_mask = row_mask & self._leads_on.take(current_ids, mode="wrap")
        row_idx = np.flatnonzero(row_mask)
        route_rows = (
            self._router.onward
            if self._router.is_shallow
            else partial(route, self._paths)
        )
        current_ids = route_rows(
            block.values(self._exact), current_ids.take(row_idx, mode="wrap"), row_idx
        )
        target_idx = self._place_of.take(current_ids, mode="wrap")
        if target_idx.min(initial=0) < 0:
            matched = np.flatnonzero(target_idx >= 0)
            row_idx = row_idx.take(matched, mode="wrap")
            target_idx = target_idx.take(matched, mode="wrap")
        return RoutedRows(row_idx, target_idx)

    def _by_slot(self, columns: np.ndarray, routed: RoutedRows) -> Iterator[np.ndarray]:
        """For each slot, yield every row's value of the feature sampled by that row's node."""
        for features, is_single_feature in zip(self._features, self._is_one_feature):
            if is_single_feature:
                yield routed.of(columns[features[0]])
            else:
                flat_idx = (features * columns.shape[1]).take(routed.place, mode="wrap")
                flat_idx += routed.line
                yield columns.take(flat_idx, mode="wrap")


class BinAggregator(PrunedTraversal):
    """Accumulates the per-bin histogram and the row count for one split request."""

    def __init__(self, tree: Tree, request: SplitRequest):
        super().__init__(tree, request.ids, request.derived)
        self._request, self.n_rows = request, 0
        self._keys_per_slot = request.keys_per_node // len(self._features)

    def add(self, block: TrainingBlock) -> None:
        routed = self._all_rows(block) or self._reached(block)
        self.n_rows += int(np.count_nonzero(routed.place < len(self._node_ids)))
        self._add(block, routed, routed.of(self._weights(block)).astype(float))

    def total(self) -> Tally:
        return self._sums.total().between(0, self._request.n_keys)

    @cached_property
    def _sums(self) -> DenseTallyAccumulator:
        return DenseTallyAccumulator(self._request.n_keys + self._request.keys_per_node)

    def _add(
        self, block: TrainingBlock, routed: RoutedRows, weights: np.ndarray
    ) -> None:
        node_offsets = routed.place * self._request.keys_per_node
        for slot, cells in enumerate(self._cells(block, routed)):
            self._sums.add(node_offsets + cells, weights, slot * self._keys_per_slot)

    def _cells(self, block: TrainingBlock, routed: RoutedRows) -> Iterator[np.ndarray]:
        return self._by_slot(block.cells(self._tree.bins, self._exact), routed)


class ThresholdAggregator(BinAggregator):
    """Counts numeric values on each side of the randomly sampled thresholds."""

    def _cells(self, block: TrainingBlock, routed: RoutedRows) -> Iterator[np.ndarray]:
        label = routed.of(block.label)
        thresholds_by_slot = self._request.cuts.reshape(len(self._node_ids), -1).T
        for thresholds, values in zip(
            thresholds_by_slot, self._by_slot(block.columns(False), routed)
        ):
            row_thresholds = thresholds.take(routed.place, mode="wrap")
            codes = (values > row_thresholds).view(np.int8)
            if any(self._tree.splitter.n_levels):
                codes = np.where(np.isnan(row_thresholds), values, codes).astype(
                    np.int32
                )
            yield 2 * codes + label


class ExactAggregator(BinAggregator):
    """Aggregates over bins refined by extra cut points, tracking each bin's min and max value.

    Most refined bins are empty, so the histogram is kept sparse. Each slot's key range is sized to
    its own features, which avoids sorting the rows for low-cardinality features.
    """

    def __init__(self, tree: Tree, request: SplitRequest):
        super().__init__(tree, request)
        slot_ids = tree.splitter.slot_names(tree.nodes[request.ids])
        self._names = slot_ids.reshape(len(request.ids), -1).T
        self._first_cut = np.searchsorted(request.cuts.real, self._names)
        self._n_cuts = (
            np.searchsorted(request.cuts.real, self._names, "right") - self._first_cut
        )
        n_bins = np.maximum(
            np.isfinite(tree.bins.cuts).sum(axis=1) + 1, tree.bins.n_levels
        )
        self._spans = 2 * (n_bins[self._features] + self._n_cuts).max(axis=1)
        self._slot_sums = [SparseTallyAccumulator() for _ in self._spans]

    def total(self) -> Tally:
        tallies = []
        for slot, (span, accumulator) in enumerate(zip(self._spans, self._slot_sums)):
            tally = accumulator.total()
            target_idx, cell = np.divmod(tally.keys, span)
            keys = (
                target_idx * self._request.keys_per_node
                + slot * self._keys_per_slot
                + cell
            )
            tallies.append(tally._replace(keys=keys))
        return Tally.merged(tallies)

    def _add(
        self, block: TrainingBlock, routed: RoutedRows, weights: np.ndarray
    ) -> None:
        iter_entries = (
            self._condensed if all(self._is_one_feature) else self._row_by_row
        )
        for slot, (target_idx, cells, values, entry_weights) in enumerate(
            iter_entries(block, routed, weights)
        ):
            keys = target_idx * self._spans[slot] + cells
            if self._n_cuts[slot].any():
                refined_idx = np.flatnonzero((self._n_cuts[slot] > 0).take(target_idx))
                refined_targets = target_idx.take(refined_idx)
                search_keys = self._names[slot].take(
                    refined_targets
                ) + 1j * values.take(refined_idx)
                cut_idx = np.searchsorted(self._request.cuts, search_keys)
                keys[refined_idx] += 2 * (
                    cut_idx - self._first_cut[slot].take(refined_targets)
                )
            self._slot_sums[slot].add(Tally.of(keys, entry_weights, values, values))

    def _row_by_row(
        self, block: TrainingBlock, routed: RoutedRows, weights: np.ndarray
    ) -> Iterator[tuple]:
        """For each slot, yield the rows' target node indices, cells, values and weights."""
        by_slot = zip(
            self._cells(block, routed), self._by_slot(block.columns(True), routed)
        )
        return ((routed.place, cells, values, weights) for cells, values in by_slot)

    def _condensed(
        self, block: TrainingBlock, routed: RoutedRows, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Like `_row_by_row`, but pre-aggregate a sparse feature's zeros by node and label."""
        group_keys = 2 * routed.place + block.label.take(routed.line)
        totals = np.bincount(group_keys, weights)
        block_to_routed = np.full(len(block.label), -1)
        block_to_routed[routed.line] = np.arange(len(routed.line))
        for feature in self._features[:, 0].tolist():
            columns = (
                block.cells(self._tree.bins, True)[feature],
                block.columns(True)[feature],
            )
            min_idx, above_min_idx = block.above_lowest(feature)
            if 2 * len(above_min_idx) >= len(routed.line):
                yield routed.place, *(
                    column.take(routed.line) for column in columns
                ), weights
                continue
            above_min_idx = above_min_idx[block_to_routed[above_min_idx] >= 0]
            routed_idx = block_to_routed[above_min_idx]
            weights_at_min = totals - np.bincount(
                group_keys[routed_idx], weights[routed_idx], len(totals)
            )
            groups_at_min = np.flatnonzero(weights_at_min > 0)
            row_idx = np.append(above_min_idx, np.full(len(groups_at_min), min_idx))
            cells, values = (column.take(row_idx) for column in columns)
            target_idx, label = np.divmod(
                np.append(group_keys[routed_idx], groups_at_min), 2
            )
            yield target_idx, cells // 2 * 2 + label, values, np.append(
                weights[routed_idx], weights_at_min[groups_at_min]
            )


def create_aggregator(tree: Tree, request: SplitRequest) -> BinAggregator:
    """Create an empty aggregator for the tree's split strategy."""
    setting = tree.splitter.setting
    if setting.is_binned:
        return BinAggregator(tree, request)
    return (ExactAggregator if setting.is_exact else ThresholdAggregator)(tree, request)
