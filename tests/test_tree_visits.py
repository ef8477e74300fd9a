"""Tests that pruned tree traversal and aggregation match naively routing and counting all rows."""

import numpy as np
import pytest

from holdshort.models import tree_visits
from holdshort.models.base import ALL_ROWS
from holdshort.models.draws import bootstrap_weights
from holdshort.models.tree_bins import Bins
from holdshort.models.tree_frontier import SplitRequest, Tree
from holdshort.models.tree_nodes import (
    NODE_DTYPE,
    SPLIT,
    ExtraTreesSetting,
    ForestSetting,
    Rows,
    Splitter,
    route,
)
from holdshort.models.tree_tallies import EMPTY_TALLY
from holdshort.models.tree_visits import (
    TrainingBlock,
    PrunedTraversal,
    create_aggregator,
)

N_ROWS, N_LEVELS = 4000, [0, 0, 0, 100]
BINS = Bins([np.arange(99) + 0.5] * 4, N_LEVELS)


@pytest.fixture(scope="module")
def arrays():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 100, (N_ROWS, 4)).astype(np.float32)
    labels, is_train = rng.integers(0, 2, (2, N_ROWS), np.int8)
    return (
        x,
        labels,
        is_train,
        rng.integers(1, 400, N_ROWS),
        np.arange(N_ROWS, dtype=np.uint64),
    )


def make_chain_tree(setting):
    """Build a 60-level tree that splits off one value of the first feature at each level."""
    nodes = np.zeros(121, NODE_DTYPE)
    nodes["left"] = nodes["seed"] = np.arange(121)
    nodes["depth"], nodes["threshold"], splits = (
        np.arange(1, 122) // 2,
        np.inf,
        nodes[:120:2],
    )
    splits["state"], splits["threshold"] = SPLIT, np.arange(60) + 0.5
    splits["left"] += 1
    return Tree(
        ALL_ROWS, 0, Splitter(setting, N_LEVELS, [0, 1, 2, 3], [1, 1]), nodes, BINS
    )


@pytest.mark.parametrize("setting", [ForestSetting(), ExtraTreesSetting()])
def test_blockwise_aggregation_matches_counts_over_all_routed_rows(arrays, setting):
    (x, labels, is_train, weights, seeds), tree, thresholds = (
        arrays,
        make_chain_tree(setting),
        None,
    )
    node_ids = tree.open_ids()[::3]
    splitter = tree.splitter
    row_node_ids = route(tree.nodes, x)
    if setting.bootstrap:
        x = BINS.encode(x)
        weights = bootstrap_weights(weights, seeds, tree.nodes["seed"][:1])
    mask = np.isin(row_node_ids, node_ids) & (is_train == 1) & (weights > 0)
    rows = Rows(
        np.searchsorted(node_ids, row_node_ids[mask]),
        x[mask],
        labels[mask],
        weights[mask],
    )
    if setting.random_thresholds:
        ranges = splitter.ranges(tree.nodes[node_ids], rows)
        assert (
            PrunedTraversal(tree, node_ids).ranges(TrainingBlock(*arrays)) == ranges
        ).all()
        thresholds = splitter.draw_within(tree.nodes[node_ids], ranges)
    aggregator = create_aggregator(
        tree,
        SplitRequest(
            node_ids,
            thresholds,
            0,
            EMPTY_TALLY,
            splitter.keys_per_node(BINS, thresholds),
        ),
    )
    for half in (slice(0, None, 2), slice(1, None, 2)):
        aggregator.add(TrainingBlock(*(array[half].copy() for array in arrays)))
    expected = splitter.tally(tree.nodes[node_ids], rows, BINS, thresholds)
    assert aggregator.n_rows == mask.sum() and all(
        map(np.array_equal, aggregator.total(), expected)
    )


def test_traversal_skips_branches_without_target_nodes(arrays, monkeypatch):
    monkeypatch.setattr(tree_visits, "route", None)
    rows = PrunedTraversal(make_chain_tree(ExtraTreesSetting()), np.array([3])).rows(
        TrainingBlock(*arrays)
    )
    x, _, is_train, *_ = arrays
    assert rows.values.tolist() == x[(x[:, 0] == 1) & (is_train == 1)].tolist()
