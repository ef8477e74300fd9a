"""Tests for column-wise traversal of small boosted trees."""

import numpy as np
import pytest

from holdshort.models import boosting_steps
from holdshort.models.boosting_steps import Step


@pytest.mark.parametrize(("dtype", "unit"), [(np.uint8, 1), (np.float32, 0.1)])
def test_columnwise_traversal_matches_rowwise_and_uses_one_byte_per_row(
    dtype, unit, monkeypatch
):
    columns = (np.random.default_rng(0).integers(0, 6, (3, 2000)) * unit).astype(dtype)
    thresholds = np.array([3, 1, np.inf, np.inf, 2, np.inf, np.inf]) * unit
    step = Step(
        np.array([2, 0, 0, 0, 1, 0, 0]),
        thresholds,
        np.array([1, 3, 2, 3, 5, 5, 6]),
        None,
        3,
    )
    columnwise_leaves = step.leaves(columns)
    assert columnwise_leaves.itemsize == 1 and set(columnwise_leaves) == {2, 3, 5, 6}
    monkeypatch.setattr(boosting_steps, "_MAX_NODES_BY_COLUMN", 0)
    assert (step.leaves(columns) == columnwise_leaves).all()
