"""Tests that row merging and subtree packing do not change deep trees or their predictions."""

import numpy as np
import pytest

from holdshort.models import tree_scoring
from holdshort.models.tree_bins import Bins
from holdshort.models.tree_frontier import Tree
from holdshort.models.tree_nodes import NODE_DTYPE, ForestSetting, Rows, Splitter, route

N_LEVELS = [0, 0, 8]
BINS = Bins([np.arange(7) + 0.5] * 3, N_LEVELS)
SPLITTER = Splitter(
    ForestSetting(n_trees=3, max_features="all"), N_LEVELS, [2, 0], [1.0, 2.0]
)


@pytest.fixture
def rows():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 8, (5000, 3)).astype(np.uint8)
    labels = (rng.random(len(codes)) < codes.mean(axis=1) / 8).astype(np.int8)
    return Rows(
        np.zeros(len(codes), int), codes, labels, rng.integers(1, 200, 5000, np.uint8)
    )


def build_subtree(rows):
    root = np.zeros(1, NODE_DTYPE)
    root["threshold"] = np.inf
    return SPLITTER.finish(root, rows, BINS)


def test_merges_equivalent_rows_without_changing_the_tree(rows, monkeypatch):
    row_counts, original_tally = [], Splitter.tally

    def tally_spy(splitter, nodes, node_rows, *args):
        row_counts.append(len(node_rows.place))
        return original_tally(splitter, nodes, node_rows, *args)

    monkeypatch.setattr(Splitter, "tally", tally_spy)
    nodes = build_subtree(rows)
    assert max(row_counts) <= 8 * 8 * 2 and len(nodes) > 50
    monkeypatch.setattr(Splitter, "_merged", lambda _, input_rows, bins: input_rows)
    assert build_subtree(rows).tolist() == nodes.tolist()


def test_packing_subtree_group_reduces_size_and_preserves_votes(rows):
    nodes = build_subtree(rows)
    x = rows.values.astype(np.float32)
    packed = tree_scoring._pack_subtree_group(Tree(0, 0, SPLITTER), nodes)
    rules, votes = tree_scoring._unpack_subtree_group(packed)
    assert (votes[route(rules, x)] == SPLITTER.votes(nodes)[route(nodes, x)]).all()
    assert len(packed) < nodes.nbytes / 4
