"""Tests that shallow trees route whole blocks without filtering rows during traversal."""

import numpy as np

from holdshort.models import tree_visits
from holdshort.models.base import ALL_ROWS
from holdshort.models.tree_bins import Bins
from holdshort.models.tree_frontier import SplitRequest, Tree
from holdshort.models.tree_nodes import (
    NODE_DTYPE,
    ExtraTreesSetting,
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


def test_rows_routed_to_unrequested_nodes_are_not_aggregated(monkeypatch):
    rng, n = np.random.default_rng(0), 20_000
    x = rng.random((n, 4), np.float32)
    label = rng.integers(0, 2, n, np.int8)
    splitter = Splitter(ExtraTreesSetting(max_depth=8), [0] * 4, [0, 1, 2, 3], [1, 1])
    bins = Bins([()] * 4, [0] * 4)
    ones = np.ones(n, int)
    nodes = splitter.finish(
        np.zeros(1, NODE_DTYPE), Rows(ones - 1, x, label, ones), bins
    )
    node_ids = np.flatnonzero(nodes["depth"] == 8)
    leaf_ids = route(nodes, x)
    mask = np.isin(leaf_ids, node_ids)
    tree = Tree(ALL_ROWS, 0, splitter, nodes, bins)
    assert 0.8 < mask.mean() < 1
    rows = Rows(
        np.searchsorted(node_ids, leaf_ids[mask]), x[mask], label[mask], ones[mask]
    )

    monkeypatch.setattr(tree_visits, "route", None)
    block = TrainingBlock(x, label, ones, ones, None)
    ranges = splitter.ranges(nodes[node_ids], rows)
    assert np.array_equal(PrunedTraversal(tree, node_ids).ranges(block), ranges)
    cuts = splitter.draw_within(nodes[node_ids], ranges)
    aggregator = create_aggregator(
        tree,
        SplitRequest(
            node_ids, cuts, 0, EMPTY_TALLY, splitter.keys_per_node(bins, cuts)
        ),
    )
    aggregator.add(block)
    expected = splitter.tally(nodes[node_ids], rows, bins, cuts)
    assert aggregator.n_rows == mask.sum() and all(
        map(np.array_equal, aggregator.total(), expected)
    )
