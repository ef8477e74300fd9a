"""Tests for shuffle optimizations in tree training, which must not change the fitted trees."""

from types import SimpleNamespace

import numpy as np
import pytest

from holdshort.models import tree_growth
from holdshort.models.tree_frontier import Frontier, SplitRequest
from holdshort.models.tree_nodes import ExtraTreesSetting, ForestSetting, TreeSetting
from holdshort.models.tree_tallies import EMPTY_TALLY, Tally, SparseTallyAccumulator
from holdshort.models.trees import Trees
from tests.helpers import records, training_set


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 12, (40_000, 4)).astype(float)
    return training_set(spark, x, rng.logistic(size=len(x)) < (x - 5.5).sum(axis=1) / 4)


@pytest.fixture
def tallied(monkeypatch):
    """Track the total rows aggregated and bytes shuffled across training passes."""
    totals = SimpleNamespace(n_rows=0, n_bytes=0)
    original_enter = Frontier.enter

    def record_metrics(frontier, request, results):
        totals.n_rows += sum(result.n_rows for result in results)
        totals.n_bytes += sum(result.n_bytes for result in results)
        original_enter(frontier, request, results)

    monkeypatch.setattr(Frontier, "enter", record_metrics)
    return totals


def get_partitioned_tree_numbers(trees):
    return {
        tree_no
        for (tree_no,) in records(trees.parts.filter("part >= 0").select("tree_no"))
    }


def test_tally_aggregation_and_row_shuffle_produce_identical_trees(data, monkeypatch):
    settings = [
        ForestSetting(n_trees=2, max_depth=7, min_leaf=3),
        ForestSetting(n_trees=2, max_depth=7, only_features=("x3", "x1")),
        ForestSetting(n_trees=2, max_depth=7, max_features="all"),
        ExtraTreesSetting(n_trees=2, max_depth=7),
    ]
    # Force multiple passes and reducers per tree level to simulate a large forest.
    monkeypatch.setattr(tree_growth, "_MAX_KEYS_PER_PASS", 8000)
    monkeypatch.setattr(tree_growth, "_KEYS_PER_REDUCER", 500)
    nodes = []
    for shuffle_rows in (True, False):
        monkeypatch.setattr(
            Frontier, "_rows_are_cheaper", lambda *_, result=shuffle_rows: result
        )
        trees = Trees.fit(data, settings)
        assert len(get_partitioned_tree_numbers(trees)) == 8 * shuffle_rows
        nodes.append(sorted(records(trees.all_nodes())))
    assert nodes[0] == nodes[1]


def test_larger_sibling_tally_is_derived_by_subtraction(data, tallied, monkeypatch):
    bagging = [ForestSetting(n_trees=2, max_depth=6, max_features="all")]
    monkeypatch.setattr(Frontier, "_rows_are_cheaper", lambda *_: False)
    nodes_with_subtraction = sorted(records(Trees.fit(data, bagging).all_nodes()))
    n_rows, n_bytes = tallied.n_rows, tallied.n_bytes
    monkeypatch.setattr(tree_growth, "broadcast_limit", lambda _: 0)
    assert (
        sorted(records(Trees.fit(data, bagging).all_nodes())) == nodes_with_subtraction
    )
    assert n_rows < 0.6 * (tallied.n_rows - n_rows) and n_bytes < 0.7 * (
        tallied.n_bytes - n_bytes
    )


def test_similar_settings_share_tallies_until_trees_diverge(data, monkeypatch):
    settings = [
        *ForestSetting.grid(
            n_trees=[1], max_depth=[4], min_leaf=(1, 6000), max_bins=(4, 256)
        ),
        *ExtraTreesSetting.grid(n_trees=[1], max_depth=[4], min_leaf=(1, 6000)),
        *TreeSetting.grid(
            criterion=("gini", "entropy"), max_depth=[3], exact=(False, True)
        ),
    ]
    group_sizes = []
    group_identical_requests = tree_growth._twins

    def record_group_sizes(trees, requests):
        groups = group_identical_requests(trees, requests)
        group_sizes.append({len(tree_numbers) for tree_numbers in groups.values()})
        return groups

    def fit_trees():
        trees = Trees.fit(data, settings, [0, 1]).whole
        return {tree_no: tree.nodes.tolist() for tree_no, tree in trees.items()}

    monkeypatch.setattr(tree_growth, "_twins", record_group_sizes)
    nodes_with_sharing = fit_trees()
    assert group_sizes[0] == {2} and 1 in group_sizes[-1]
    monkeypatch.setattr(SplitRequest, "identity", lambda *_: object())
    assert fit_trees() == nodes_with_sharing


def test_rows_are_shuffled_only_when_cheaper_than_tallies(data):
    settings = [ForestSetting(n_trees=2, max_depth=depth) for depth in (5, 14, None)]
    trees = Trees.fit(data, [ExtraTreesSetting(n_trees=2, max_depth=8), *settings])
    assert get_partitioned_tree_numbers(trees) == {4, 5, 6, 7}


def test_tallies_merge_after_serialization_round_trip():
    rng = np.random.default_rng(0)
    accumulator = SparseTallyAccumulator()
    keys = 2**40 + rng.integers(0, 5000, 20_000)
    values = rng.normal(size=20_000)
    for indices in np.array_split(np.arange(20_000), 30):
        tally = Tally.of(
            keys[indices], np.ones(len(indices)), values[indices], values[indices]
        )
        accumulator.add(Tally.unpacked(tally.packed()))
    total, (unique_keys, counts) = accumulator.total(), np.unique(
        keys, return_counts=True
    )
    assert (total.keys == unique_keys).all() and (total.weights == counts).all()
    assert total.low.tolist() == [values[keys == key].min() for key in unique_keys]
    assert total.high.tolist() == [values[keys == key].max() for key in unique_keys]
    assert len(Tally(total.keys, total.weights).packed()) < len(unique_keys)
    assert len(Tally.unpacked(EMPTY_TALLY.packed()).keys) == 0
