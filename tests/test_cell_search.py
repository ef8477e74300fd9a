"""Tests that CellSearch indexes only the parts of a cell within its queries' search radius."""

import numpy as np
import pyarrow as pa
import pytest

from holdshort.operators import kdtree
from holdshort.operators.cell_search import CellSearch


@pytest.mark.parametrize("power", [1.0, 2.0])
def test_sparse_cross_cell_queries_find_exact_neighbors_with_few_splits(
    power, monkeypatch
):
    points = np.random.default_rng(0).integers(0, 300, (50_000, 2)).astype(float)
    query_points = np.array([[-2.0, 5.0], [0.0, 9.0], [900.0, 900.0]])
    calls, real_split = [], kdtree._median_split
    monkeypatch.setattr(
        kdtree, "_median_split", lambda *args: calls.append(1) or real_split(*args)
    )

    def table(xy, **constants):
        columns = {name: np.full(len(xy), value) for name, value in constants.items()}
        return pa.table(
            {"id": np.arange(len(xy)), "x": xy[:, 0], "y": xy[:, 1], **columns}
        )

    queries = table(query_points, _mask=1, _power=power, _radius=4.0)
    result = CellSearch(["x", "y"], ["id"], 8, 0.0, None).away(
        queries, table(points, _mask=1)
    )
    assert result["id"].to_pylist() == [0, 1] and len(calls) < 40
    for query, neighbors in zip(query_points, result["neighbors"].to_pylist()):
        distances = np.linalg.norm(points - query, power, axis=1)
        expected = sorted((distances[i], i) for i in np.flatnonzero(distances <= 4))[:8]
        assert [tuple(neighbor.values()) for neighbor in neighbors] == expected


def test_search_continues_when_query_leaf_is_outside_radius():
    x = np.append(np.arange(500.0), 10_000 + np.arange(500.0))
    candidates = pa.table({"id": np.arange(1000), "x": x, "_mask": np.ones(1000, int)})
    queries = pa.table({"x": [500.0], "_mask": [1], "_power": [2.0], "_radius": [2.0]})
    result = CellSearch(["x"], ["id"], 8, 0.0, None).away(queries, candidates)
    assert [[n["id"] for n in row] for row in result["neighbors"].to_pylist()] == [
        [499, 498]
    ]
