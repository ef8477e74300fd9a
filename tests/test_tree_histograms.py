"""Tests that cut points for all folds are computed from a single sort per feature and block."""

from functools import reduce
from types import SimpleNamespace

import numpy as np

from holdshort.models import tree_bins
from holdshort.models.base import training_bit


def make_local_blocks(n_blocks, *arrays):
    def map_reduce(map_fn, reduce_fn):
        blocks = zip(*(np.array_split(array, n_blocks) for array in arrays))
        return [
            reduce(reduce_fn, parts)
            for parts in zip(*(map_fn(*block) for block in blocks))
        ]

    return SimpleNamespace(reduce=map_reduce)


def test_folds_share_sorts_and_learn_cuts_from_own_training_rows(monkeypatch):
    rng, n = np.random.default_rng(0), 30_000
    x = np.column_stack([rng.normal(size=n), rng.integers(-9, 9, n)])
    label = rng.integers(0, 2, n)
    weights = rng.integers(1, 4, n)
    fold = np.arange(n) % 3
    x[0, 1] = 99
    arrays = (x, label, 15 - (2 << fold), weights)
    sorts = []
    distinct = tree_bins._distinct
    monkeypatch.setattr(
        tree_bins, "_distinct", lambda values: sorts.append(1) or distinct(values)
    )
    bins = tree_bins.learn_bins(make_local_blocks(4, *arrays), range(3), [0, 0])
    assert len(sorts) == 4 * 2
    for held_out in range(3):
        train_arrays = [
            array[arrays[2] & training_bit(held_out) != 0] for array in arrays
        ]
        expected = tree_bins.learn_bins(
            make_local_blocks(1, *train_arrays), [held_out], [0, 0]
        )
        assert np.array_equal(bins[held_out].cuts, expected[held_out].cuts)
        values, cuts = np.unique(train_arrays[0][:, 1]), bins[held_out].cuts[1]
        assert np.array_equal(cuts[cuts < np.inf], (values[1:] + values[:-1]) / 2)
