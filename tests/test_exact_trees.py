"""Test exact split thresholds against a reference that tries every midpoint at every node."""

from dataclasses import replace

import numpy as np
import pytest

from holdshort.jobs.classification import classify_by_exact_tree
from holdshort.jobs.scoring import DelayModel
from holdshort.models.tree_exact import generate_cuts
from holdshort.models.tree_nodes import ForestSetting, TreeSetting
from holdshort.models.trees import Trees
from holdshort.operators.joins import BROADCAST_LIMIT_SETTING
from holdshort.plans import features_sql, selection_sql
from tests.helpers import (
    to_pandas_by_row_id,
    records,
    run_sql,
    session_setting,
    make_table,
    training_set,
)
from tests.odd_rows import make_flight


def build_reference_nodes(x, y, feature_names, setting):
    """Return (path, depth, feature, threshold, class 0 count, class 1 count) for every node."""
    weights = len(y) / (2 * np.bincount(y)) if setting.balanced else np.ones(2)

    def weighted_impurity(counts):
        weighted_counts = counts * weights
        p = weighted_counts / weighted_counts.sum(axis=1, keepdims=True)
        terms = (
            p * (1 - p)
            if setting.criterion == "gini"
            else -p * np.log2(np.where(p, p, 1))
        )
        return weighted_counts.sum(axis=1) * terms.sum(axis=1)

    nodes, queue = [], [("T", np.arange(len(y)))]
    for path, rows in queue:
        total, candidates = np.bincount(y[rows], minlength=2), []
        if (
            total.all()
            and len(rows) >= setting.min_split
            and len(path) - 1 != setting.max_depth
        ):
            for feature, column in enumerate(x[rows].T):
                values, value_indices = np.unique(column, return_inverse=True)
                left = np.bincount(
                    2 * value_indices + y[rows], minlength=2 * len(values)
                )
                left = left.reshape(-1, 2).cumsum(axis=0)[:-1]
                costs = (weighted_impurity(left) + weighted_impurity(total - left)) / (
                    total @ weights
                )
                for cost, n, midpoint in zip(
                    costs, left.sum(axis=1), (values[:-1] + values[1:]) / 2
                ):
                    if min(n, len(rows) - n) >= setting.min_leaf:
                        candidates.append((cost, feature, midpoint))
        split = None, None
        if candidates:
            min_cost = min(candidates)[0]
            _, feature, midpoint = next(
                c for c in candidates if c[0] <= min_cost + 1e-12
            )
            split = (feature_names[feature], float(midpoint))
            left_mask = x[rows, feature] <= midpoint
            queue += [(f"{path}L", rows[left_mask]), (f"{path}R", rows[~left_mask])]
        nodes.append((path, len(path) - 1, *split, *total.tolist()))
    return sorted(nodes)


def group_nodes_by_tree(trees, level_names=None):
    nodes = records(trees.all_nodes(level_names))
    return [
        sorted(node[1:] for node in nodes if node[0] == i)
        for i in range(len(trees.trees))
    ]


@pytest.fixture(scope="module")
def awkward():
    """Build data with extreme outliers, float32 ties, a negated feature and an often repeated row."""
    rng = np.random.default_rng(3)
    normal = rng.normal(size=1500)
    heavy_tailed = rng.standard_cauchy(1500) ** 21
    near_equal = 1 + rng.integers(0, 500, 1500) * 2.0**-45
    x = np.column_stack([normal, heavy_tailed, near_equal, -normal])
    x[::3] = x[0]
    signal = x[:, 0] + np.sign(x[:, 1]) + (x[:, 2] > 1 + 2.0**-37)
    return x, (rng.logistic(size=1500) < signal).astype(int)


def test_every_split_is_optimal_regardless_of_bin_count(spark, awkward):
    settings = [
        TreeSetting("entropy", max_bins=16),
        TreeSetting("entropy", max_bins=2000),
        TreeSetting("gini", min_split=30, min_leaf=11, balanced=True, max_bins=64),
        TreeSetting("gini", max_depth=2, exact=True, max_bins=4),
    ]
    data = training_set(spark, *awkward)
    for setting, actual in zip(
        settings, group_nodes_by_tree(Trees.fit(data, settings))
    ):
        assert actual == build_reference_nodes(
            *awkward, data.features, setting
        ), setting


@pytest.mark.parametrize("n_crowding", [100, 5000])
def test_isolates_single_positive_adjacent_to_frequent_value(spark, n_crowding):
    x = np.append(np.arange(3000.0), [1507] * n_crowding)[:, None]
    data = training_set(spark, x, x[:, 0] == 1506)
    forest = ForestSetting(n_trees=3, until_pure=True)
    trees = group_nodes_by_tree(
        Trees.fit(data, [TreeSetting(), TreeSetting(until_pure=True), forest])
    )
    for nodes in trees:
        assert all(
            0 in counts for _, _, feature, _, *counts in nodes if feature is None
        )
    assert {node[3] for node in trees[0]} == {None, 1505.5, 1506.5} and trees[
        1
    ] == trees[0]


def test_fully_grown_forest_is_independent_of_bin_count_and_broadcast_limit(
    spark, awkward
):
    x, y = (array[np.arange(1500) % 3 > 0] for array in awkward)
    forest = ForestSetting(n_trees=2, until_pure=True, bootstrap=False)
    data = training_set(spark, x, y)
    model = Trees.fit(
        data, [replace(forest, max_bins=32), replace(forest, max_bins=4096)]
    )
    trees = group_nodes_by_tree(model)
    assert trees[:2] == trees[2:] and trees[0] != trees[1]
    with session_setting(spark, BROADCAST_LIMIT_SETTING, "20000"):
        scored_pdf = to_pandas_by_row_id(
            model.predict(data.real_rows.selectExpr("* EXCEPT (fold)", "-1 fold"))
        )
    assert model.whole is None and (scored_pdf["score"] == scored_pdf["label"]).all()


def test_allows_zero_gain_splits_and_lists_categories_as_one_hot_features(spark):
    x = np.array([(a, b) for a in range(3) for b in range(6)], float)
    y = x.sum(axis=1).astype(int) % 2
    data = replace(training_set(spark, x, y), n_levels={"x0": 4})
    (actual,) = group_nodes_by_tree(
        Trees.fit(data, [TreeSetting()]), {"x0": ["a", "b", "c"]}
    )
    x_one_hot = np.column_stack([x[:, :1] == range(3), x[:, 1]])
    assert actual == build_reference_nodes(
        x_one_hot, y, ["a", "b", "c", "x1"], TreeSetting()
    )


def test_binned_trees_respect_max_bins(spark, awkward):
    data = training_set(spark, awkward[0][:, :1], awkward[1])
    settings = [TreeSetting(exact=False, max_bins=n) for n in (2, 9, 300)]
    for setting, nodes in zip(settings, group_nodes_by_tree(Trees.fit(data, settings))):
        assert (
            setting.max_bins / 3
            <= len({node[3] for node in nodes} - {None})
            < setting.max_bins
        )
    with pytest.raises(ValueError):
        TreeSetting(max_bins=1)


def test_generate_cuts_subdivides_any_double_range_within_bounds():
    max_double = np.finfo(float).max
    low, high = np.array(
        [[-max_double, 1, -3, 0], [max_double, np.nextafter(1, 2), -2, 1e-320]]
    )
    cuts = generate_cuts(low, high, np.full(4, 8)).reshape(4, 8)
    assert (cuts[:, 0] == low).all() and (cuts[:, -1] <= high).all()
    assert (cuts[:, 1:] >= cuts[:, :-1]).all() and len(set(cuts[0])) == len(
        set(cuts[2])
    ) == 8


def test_exact_tree_job_matches_reference_tree(spark, flights, data_dir, tmp_path):
    output = classify_by_exact_tree(spark, flights, str(tmp_path))
    selected = run_sql(selection_sql.SELECT_BY_F_TEST, data_dir).sort_by(
        "feature_index"
    )
    names = selected["feature"].to_pylist()
    entries = run_sql(features_sql.ONE_HOT_FEATURES, data_dir)
    matrix = entries.to_pandas().pivot(
        index="row_id", columns="feature", values="value"
    )
    x = matrix[names].fillna(0)
    y = to_pandas_by_row_id(flights)["is_delayed"][x.index].astype(int)
    expected = build_reference_nodes(
        x.to_numpy(), y.to_numpy(), names, TreeSetting("entropy")
    )
    assert sorted(records(output.read("exact_tree/nodes"))) == expected

    scores = to_pandas_by_row_id(
        DelayModel.load(spark, str(tmp_path)).score(flights, "row_id")
    )["score"]
    np.testing.assert_allclose(
        scores[x.index], y.groupby([x[n] for n in names]).transform("mean")
    )
    assert 0.5 < output.read("exact_tree/metrics").first().accuracy < 0.7
    assert {"load_report/columns", "selected_features", "exact_tree/roc_curve"} <= set(
        output.tables
    )


@pytest.mark.parametrize("n_flights", [0, 3])
def test_exact_tree_job_handles_empty_or_single_class_input(spark, tmp_path, n_flights):
    flights_df = make_table(
        spark, "flights", [make_flight(row_id=i, duration=i) for i in range(n_flights)]
    )
    nodes_df = classify_by_exact_tree(spark, flights_df, str(tmp_path)).read(
        "exact_tree/nodes"
    )
    assert records(nodes_df) == ([("T", 0, None, None, 3, 0)] if n_flights else [])
