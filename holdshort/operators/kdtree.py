"""A median-split k-d tree that partitions a table into Spark groups, and groups into leaves."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np

from holdshort.operators.blocks import group_indices_by_value

_RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


def minkowski(differences: Iterator[np.ndarray], p: float) -> np.ndarray:
    """Compute Minkowski distances from per-axis differences.

    Terms are summed in axis order so that equal inputs produce exactly equal distances.
    """
    if p == 1:
        return reduce(iadd, map(np.abs, differences))
    if p == 2:
        return np.sqrt(reduce(iadd, map(np.square, differences)))
    return sum(np.abs(difference) ** p for difference in differences) ** (1 / p)


@dataclass(frozen=True)
class KdTree:
    """A k-d tree with its nodes stored as parallel arrays.

    A node's children are at indices `left` and `left + 1`. Leaves have `left == 0`.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(
        cls,
        points: np.ndarray,
        leaf_size: int,
        is_sample: bool,
        balls: np.ndarray | None = None,
    ) -> "KdTree":
        """Build a tree by median splits on the highest-variance axis, down to `leaf_size`.

        A node's bounding box fits its points tightly unless `is_sample` is set, in which case it
        covers the whole region defined by the splits. Each row of `balls` is a centre followed by
        a radius. If given, a node that intersects no ball remains a leaf regardless of its size.
        """
        infinite_bound = np.full(points.shape[1], np.inf)
        root = (0, 0.0, 0, -infinite_bound, infinite_bound)
        return cls._split_up([root], deque([(0, points, balls)]), leaf_size, is_sample)

    def refined(self, sample: np.ndarray, leaf_size: int) -> "KdTree":
        """Return a new tree, splitting leaves with over `leaf_size` points of a denser sample."""
        indices_by_leaf = group_indices_by_value(self.leaf_of(sample))
        pending = deque(
            (leaf, sample[indices], None) for leaf, indices in indices_by_leaf.items()
        )
        nodes = list(zip(self.axis, self.cut, self.left, self.low, self.high))
        return self._split_up(nodes, pending, leaf_size, is_sample=True)

    @classmethod
    def _split_up(
        cls, nodes: list, pending: deque, leaf_size: int, is_sample: bool
    ) -> "KdTree":
        while pending:
            node, points, balls = pending.popleft()
            low, high = (
                nodes[node][3:]
                if is_sample
                else (points.min(axis=0), points.max(axis=0))
            )
            should_split = len(points) > leaf_size
            if should_split and balls is not None:
                gaps = np.maximum(low - balls[:, :-1], balls[:, :-1] - high)
                balls = balls[
                    (gaps <= balls[:, -1:] * _RADIUS_TOLERANCE_FACTOR).all(axis=1)
                ]
                should_split = len(balls) > 0
            split = _median_split(points, leaf_size // 4) if should_split else None
            if split is None:
                nodes[node] = (0, 0.0, 0, low, high)
                continue
            axis, threshold = split
            nodes[node] = (axis, threshold, len(nodes), low, high)
            axis_mask = np.arange(len(low)) == axis
            left_mask = points[:, axis] <= threshold
            pending.append((len(nodes), points.compress(left_mask, axis=0), balls))
            pending.append((len(nodes) + 1, points.compress(~left_mask, axis=0), balls))
            nodes.append((0, 0.0, 0, low, np.where(axis_mask, threshold, high)))
            nodes.append((0, 0.0, 0, np.where(axis_mask, threshold, low), high))
        return cls(*map(np.array, zip(*nodes)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point falls into."""
        node = np.zeros(len(points), dtype=np.int64)
        active = np.flatnonzero(self.left[node])
        while len(active):
            parent = node[active]
            node[active] = self.left[parent] + (
                points[active, self.axis[parent]] > self.cut[parent]
            )
            active = active[self.left[node[active]] > 0]
        return node

    def distances_to(self, node: int, points: np.ndarray, p: float) -> np.ndarray:
        """Return the distance from each point to the node's bounding box."""
        gaps = points - np.minimum(np.maximum(points, self.low[node]), self.high[node])
        return minkowski(iter(gaps.T), p)

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray, p: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points within `radius` of its bounding box.

        The caller may shrink `radius` in place during iteration.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            indices = indices[
                self.distances_to(node, points[indices], p) <= radius[indices]
            ]
            if len(indices) and self.left[node]:
                stack += [(self.left[node], indices), (self.left[node] + 1, indices)]
            elif len(indices):
                yield node, indices


def _median_split(points: np.ndarray, min_child_size: int) -> tuple[int, float] | None:
    """Return the highest-variance splittable axis and the threshold nearest its median, or None.

    An axis is skipped if tied values would leave a child empty or smaller than `min_child_size`.
    """
    for axis in np.argsort(-points.std(axis=0)):
        values = np.sort(points[:, axis])
        left_sizes = 1 + np.flatnonzero(values[1:] != values[:-1])
        smaller_child_sizes = np.minimum(left_sizes, len(points) - left_sizes)
        if smaller_child_sizes.max(initial=0) >= max(min_child_size, 1):
            return axis, values[left_sizes[smaller_child_sizes.argmax()] - 1]
    return None
