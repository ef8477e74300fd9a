"""Tests that a leaf's candidates are considered only for queries whose results they can improve."""

import numpy as np
import pyarrow as pa
import pytest

from holdshort.operators import cell_search


def test_kth_neighbor_tie_is_broken_by_lowest_index():
    top_k = np.array([[1 + 5j, 2 + 7j]])
    merged = cell_search._merged(top_k, np.array([[2, np.inf, 2]]), np.array([3, 4, 9]))
    assert merged.tolist() == [[1 + 5j, 2 + 3j]]


@pytest.mark.parametrize("masks", [(1, 3), (1, 2)])
def test_masks_are_ignored_only_if_all_share_a_bit(masks):
    x = np.arange(300.0)
    points = pa.table({"id": np.arange(300), "x": x, "_mask": np.tile(masks, 150)})
    queries = pa.table(
        {"x": [150.0], "_mask": [1], "_power": [2.0], "_radius": [np.inf]}
    )
    result = cell_search.CellSearch(["x"], ["id"], 2, 0.0, None).away(queries, points)
    expected = [150, 149] if masks == (1, 3) else [150, 148]
    assert [neighbor["id"] for neighbor in result["neighbors"][0].as_py()] == expected
