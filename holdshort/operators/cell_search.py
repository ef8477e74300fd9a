"""Per-task nearest-neighbor search: match a set of queries against the candidates of one cell.

Besides its coordinates, each query has a Minkowski `_power`, a maximum search `_radius`, and a
`_mask` that must share at least one bit with a candidate's mask.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdshort.operators.blocks import to_list_array, to_matrix, group_indices_by_value
from holdshort.operators.kdtree import KdTree, minkowski

_LEAF_SIZE = 96
_NO_SEARCH_RADIUS = -1.0


def _merged(
    top_k: np.ndarray, distances: np.ndarray, candidate_idx: np.ndarray
) -> np.ndarray:
    """Merge the candidates at `candidate_idx` into each query's `top_k`, with the farthest last."""
    k = top_k.shape[1]
    merged = np.empty((len(top_k), k + len(candidate_idx)), complex)
    merged[:, :k], merged.real[:, k:], merged.imag[:, k:] = (
        top_k,
        distances,
        candidate_idx,
    )
    merged.partition(k - 1, axis=1)
    return merged[:, :k]


@dataclass(frozen=True)
class CellSearch:
    """Adds `neighbors`: the k nearest candidates, each with its distance and `carry` columns."""

    coordinates: Sequence[str]
    carry: Sequence[str]
    k: int
    slack: float
    cells: KdTree

    def at_home(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Search the queries' own cell; list cells that may have closer neighbors in `_beyond`."""
        neighbors, radius = self._search(queries, candidates)
        points = to_matrix(queries[name] for name in self.coordinates)
        query_cells = queries["_cell"].to_numpy()
        powers = queries["_power"].to_numpy()
        probe_queries = [np.empty(0, int)]
        probe_cells = [np.empty(0, int)]
        for p in np.unique(powers):
            search_radius = np.where(
                powers == p, radius / (1 + self.slack), _NO_SEARCH_RADIUS
            )
            for cell, query_idx in self.cells.leaves_within(points, search_radius, p):
                probe_queries.append(query_idx[query_cells[query_idx] != cell])
                probe_cells.append(np.full(len(probe_queries[-1]), cell))
        probe_queries = np.concatenate(probe_queries)
        probe_cells = np.concatenate(probe_cells)
        other_cells = to_list_array(
            np.bincount(probe_queries, minlength=len(points)),
            pa.array(probe_cells[np.argsort(probe_queries)], pa.int32()),
        )
        updated = queries.drop_columns("_radius").append_column(
            "_radius", pa.array(radius)
        )
        return updated.append_column("neighbors", neighbors).append_column(
            "_beyond", other_cells
        )

    def away(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Search a neighboring cell, keeping only queries with a match within their radius."""
        neighbors, _ = self._search(queries, candidates)
        return queries.append_column("neighbors", neighbors).filter(
            np.diff(neighbors.offsets) > 0
        )

    def _search(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's neighbors and k-th distance (or its radius if fewer than k match)."""
        candidates = candidates.sort_by(self.carry[0])
        top_k = self._nearest(queries, candidates)
        is_found = np.isfinite(top_k.real)
        matches = candidates.select(self.carry).take(
            top_k.imag[is_found].astype(np.int64)
        )
        fields = [
            pa.array(top_k.real[is_found]),
            *(c.combine_chunks() for c in matches.columns),
        ]
        neighbors = pa.StructArray.from_arrays(fields, ["distance", *self.carry])
        radius = np.minimum(top_k.real[:, -1], queries["_radius"].to_numpy())
        return to_list_array(is_found.sum(axis=1), neighbors), radius

    def _nearest(self, queries: pa.Table, candidates: pa.Table) -> np.ndarray:
        """Return each query's top k as distance + 1j * index, to sort by distance, then index."""
        top_k = np.full((len(queries), self.k), complex(np.inf))
        if not len(queries) or not len(candidates):
            return top_k
        query_points, candidate_points = (
            to_matrix(t[c] for c in self.coordinates) for t in (queries, candidates)
        )
        query_masks = queries["_mask"].to_numpy()
        candidate_masks = candidates["_mask"].to_numpy()
        all_match = (
            np.bitwise_and.reduce(query_masks) & np.bitwise_and.reduce(candidate_masks)
            != 0
        )
        radius = queries["_radius"].to_numpy().copy()
        search_radius = np.empty(len(queries))
        balls = (
            np.column_stack([query_points, radius])
            if np.isfinite(radius).all()
            else None
        )
        leaf_size = max(_LEAF_SIZE, 4 * self.k)
        tree = KdTree.build(candidate_points, leaf_size, is_sample=False, balls=balls)
        leaf_members = group_indices_by_value(tree.leaf_of(candidate_points))
        query_leaves = tree.leaf_of(query_points)

        def search_leaf(leaf: int, query_idx: np.ndarray, p: float) -> None:
            candidate_idx = leaf_members[leaf]
            if len(candidate_idx) > leaf_size:
                query_idx = query_idx[
                    tree.distances_to(leaf, query_points[query_idx], p)
                    <= radius[query_idx]
                ]
            if not len(query_idx):
                return
            axes = zip(
                query_points[query_idx].T,
                candidate_points.T.take(candidate_idx, axis=1),
            )
            distances = minkowski((a[:, None] - b for a, b in axes), p)
            eligible = distances <= radius[query_idx, None]
            if not all_match:
                eligible &= (
                    query_masks[query_idx, None] & candidate_masks[candidate_idx] != 0
                )
            matched = np.flatnonzero(eligible.any(axis=1))
            query_idx = query_idx[matched]
            distances = np.where(eligible, distances, np.inf)[matched]
            top_k[query_idx] = _merged(top_k[query_idx], distances, candidate_idx)
            radius[query_idx] = np.minimum(radius[query_idx], top_k[query_idx, -1].real)
            search_radius[query_idx] = radius[query_idx] / (1 + self.slack)

        for p, group in group_indices_by_value(queries["_power"].to_numpy()).items():
            search_radius[:] = _NO_SEARCH_RADIUS
            search_radius[group] = radius[group] / (1 + self.slack)
            for leaf, in_leaf_idx in group_indices_by_value(
                query_leaves[group]
            ).items():
                search_leaf(leaf, group[in_leaf_idx], p)
            for leaf, query_idx in tree.leaves_within(query_points, search_radius, p):
                search_leaf(leaf, query_idx[query_leaves[query_idx] != leaf], p)
        return np.sort(top_k, axis=1)
