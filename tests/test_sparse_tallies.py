"""Tests that exact trees count zeros in indicator features without iterating over them."""

import numpy as np
import pytest

from holdshort.models.base import ALL_ROWS
from holdshort.models.tree_bins import Bins
from holdshort.models.tree_exact import ExactSplitter
from holdshort.models.tree_frontier import SplitRequest, Tree
from holdshort.models.tree_nodes import NO_CUTS, NODE_DTYPE, Rows, Splitter, TreeSetting
from holdshort.models.tree_tallies import EMPTY_TALLY, Tally
from holdshort.models.tree_visits import (
    TrainingBlock,
    ExactAggregator,
    create_aggregator,
)

N_ROWS = 2000
SPLITTER = ExactSplitter(TreeSetting("entropy"), [0] * 12, list(range(12)), [1, 1])


@pytest.fixture
def rows():
    rng = np.random.default_rng(0)
    x = (rng.random((N_ROWS, 12)) < 0.03).astype(float)
    x[:, 3], x[:, 7] = rng.integers(0, 200, N_ROWS), 5
    label = rng.integers(0, 2, N_ROWS, np.int8)
    weight = rng.integers(1, 4, N_ROWS)
    return Rows(np.zeros(N_ROWS, int), x, label, weight)


@pytest.fixture
def root():
    nodes = np.zeros(1, NODE_DTYPE)
    nodes["threshold"] = np.inf
    return nodes


def run_with_entry_count(func):
    """Call `func` and return its result and the number of entries passed to `Tally.of`."""
    sizes, original_of = [], Tally.of
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Tally, "of", lambda *args: sizes.append(len(args[0])) or original_of(*args)
        )
        return func(), sum(sizes)


def test_sparse_subtree_matches_dense_with_under_half_the_entries(
    rows, root, monkeypatch
):
    nodes, n_sparse = run_with_entry_count(lambda: SPLITTER.finish(root, rows, None))
    monkeypatch.setattr(ExactSplitter, "tally", Splitter.tally)
    expected, n_dense = run_with_entry_count(lambda: SPLITTER.finish(root, rows, None))
    assert nodes.tolist() == expected.tolist() and n_sparse < n_dense / 2


def test_sparse_aggregation_matches_dense_with_under_half_the_entries(
    rows, root, monkeypatch
):
    bins = Bins([np.array([0.5, 50.5])] * 12, [0] * 12)
    request = SplitRequest(
        np.array([0]), NO_CUTS, 0, EMPTY_TALLY, SPLITTER.keys_per_node(bins, NO_CUTS)
    )

    def aggregate():
        aggregator = create_aggregator(Tree(ALL_ROWS, 0, SPLITTER, root, bins), request)
        aggregator.add(
            TrainingBlock(
                rows.values, rows.label, np.arange(N_ROWS) % 2, rows.weight, None
            )
        )
        return aggregator.total()

    actual, n_sparse = run_with_entry_count(aggregate)
    monkeypatch.setattr(ExactAggregator, "_condensed", ExactAggregator._row_by_row)
    expected, n_dense = run_with_entry_count(aggregate)
    assert all(map(np.array_equal, actual, expected)) and n_sparse < n_dense / 2
