"""Distance bounds that avoid a full centroid scan when reassigning vectors after an update.

Each vector stores the distance to its assigned centroid and a lower bound on the distance to any
other (Hamerly, 2010). A centroid approaches a point by its full drift only when moving directly
toward it, so clusters in other directions keep tighter lower bounds (Rysavy and Hamerly, 2016).

Bounds are doubles with a rounding tolerance. Ambiguous cases use exact integer distances.
"""

from typing import NamedTuple, Self

import numpy as np

# Relative tolerance, larger than the rounding error of computing an angle from its cosine.
_BOUND_TOLERANCE = 1e-6
_MAX_EXACT_DOUBLE_INT = 2.0**53


def _safe_subtract(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a - b as doubles, avoiding overflow and cancellation for any 64-bit integers."""
    return ((a >> 32) - (b >> 32)) * 2.0**32 + ((a & 0xFFFFFFFF) - (b & 0xFFFFFFFF))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))


def _choose_exact_dtype(*matrices: np.ndarray) -> type:
    """Return float if all squared row distances are exact as doubles, else object (big ints)."""
    max_abs = max(np.abs(matrix, dtype=float).max(initial=0) for matrix in matrices)
    return (
        float
        if 4 * max_abs**2 * matrices[0].shape[1] < _MAX_EXACT_DOUBLE_INT
        else object
    )


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from every vector to every centroid."""
    dtype = _choose_exact_dtype(x, centroids)
    x = x.astype(dtype)
    centroids = centroids.astype(dtype)
    return (
        (x * x).sum(axis=1)[:, None]
        - 2 * x @ centroids.T
        + (centroids * centroids).sum(axis=1)
    )


def paired_squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the exact squared distance between corresponding rows of x and y."""
    dtype = _choose_exact_dtype(x, y)
    return ((x.astype(dtype) - y.astype(dtype)) ** 2).sum(axis=1)


def max_distance_decrease(
    centres: np.ndarray, radii: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """Bound the decrease in distance to any point in each sphere for a `step` from the origin.

    In the plane through the step and the sphere's centre, points with equal distance decrease lie
    on a hyperbola whose foci are the step's endpoints. Its asymptotes bound the decrease by
    drift * cos(angle), where the angle to the step is measured at the step's midpoint. The sphere's
    tangent gives the minimum angle. The decrease is also at most twice the point's projection onto
    the step, measured from the midpoint, which covers spheres that contain the midpoint.
    """
    drift = _l2_norms(step)
    if drift == 0:
        return np.zeros(len(centres))
    offsets = centres - step / 2
    projections = offsets @ step / drift
    distances = _l2_norms(offsets)
    is_outside = distances > radii
    distances = np.where(is_outside, distances, np.inf)
    tangent_angle = np.arccos(np.clip(projections / distances, -1, 1)) - np.arcsin(
        radii / distances
    )
    angle_bound = drift * np.cos(np.where(is_outside, tangent_angle.clip(min=0), 0))
    projection_bound = 2 * (projections + radii)
    return (
        np.minimum(angle_bound, projection_bound).clip(min=0) + _BOUND_TOLERANCE * drift
    )


class CentroidUpdate(NamedTuple):
    """Updated centroids and the per-cluster values needed to maintain distance bounds.

    `loosening` is subtracted from the lower bounds of the cluster's vectors. `clearance` is half
    the distance to the nearest other centroid; vectors within that radius keep their assignment.
    """

    centroids: np.ndarray
    loosening: np.ndarray
    clearance: np.ndarray

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> Self:
        """Compute the update from `old` to `new` centroids, given cluster `radii` around `old`."""
        loosening = np.zeros(len(old))
        clearance = np.full(len(old), np.inf)
        for i, step in enumerate(_safe_subtract(new, old)):
            max_decrease = max_distance_decrease(
                _safe_subtract(old, old[i]), radii, step
            )
            half_distance = (
                _l2_norms(_safe_subtract(new, new[i])) * (1 - _BOUND_TOLERANCE) / 2
            )
            max_decrease[i], half_distance[i] = 0, np.inf
            loosening = np.maximum(loosening, max_decrease)
            clearance = np.minimum(clearance, half_distance)
        return cls(new, loosening, clearance)


class ClusterMembers(NamedTuple):
    """Integer vectors with cluster assignments, bounds, and a full-scan flag for the last step."""

    ids: np.ndarray
    x: np.ndarray
    cluster: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    scanned: np.ndarray

    @classmethod
    def nearest(cls, ids: np.ndarray, x: np.ndarray, centroids: np.ndarray) -> Self:
        """Assign vectors by scanning all centroids, breaking ties by lowest cluster index."""
        sq_distances = squared_distances(x, centroids)
        cluster = sq_distances.argmin(axis=1)
        distances = np.sqrt(sq_distances.astype(float))
        upper = distances[np.arange(len(x)), cluster] * (1 + _BOUND_TOLERANCE)
        distances[np.arange(len(x)), cluster] = np.inf
        lower = distances.min(axis=1) * (1 - _BOUND_TOLERANCE)
        return cls(
            ids, x, cluster.astype(np.int32), upper, lower, np.ones(len(x), bool)
        )

    def after(self, update: CentroidUpdate) -> Self:
        """Reassign vectors after a centroid update, scanning only those whose bounds overlap."""
        cluster = self.cluster.copy()
        assigned_centroids = update.centroids[self.cluster]
        upper = _l2_norms(
            _safe_subtract(self.x.astype(np.int64), assigned_centroids)
        ) * (1 + _BOUND_TOLERANCE)
        lower = self.lower - update.loosening[cluster]
        needs_scan = upper >= np.maximum(lower, update.clearance[cluster])
        reassigned = self.nearest(
            self.ids[needs_scan], self.x[needs_scan], update.centroids
        )
        cluster[needs_scan], upper[needs_scan], lower[needs_scan] = reassigned[2:5]
        return self._replace(
            cluster=cluster, upper=upper, lower=lower, scanned=needs_scan
        )
