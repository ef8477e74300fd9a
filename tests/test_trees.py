from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.models.base import TrainingSet
from holdshort.models.draws import bootstrap_weights
from holdshort.models.tree_nodes import (
    SPLIT,
    ExtraTreesSetting,
    ForestSetting,
    TreeSetting,
)
from holdshort.models.trees import Trees
from holdshort.operators.joins import BROADCAST_LIMIT_SETTING
from holdshort.plans.training import tree_node_table
from holdshort.sources.versions import VersionedFolder
from tests.helpers import (
    assert_rows,
    to_pandas_by_row_id,
    records,
    session_setting,
    training_set,
)


def compute_reference_tree_scores(x, y, setting, weights, depth=0):
    """Return each training row's score from a greedy tree grown by exhaustive split search."""

    def weighted_impurity(labels):
        weighted_counts = np.bincount(labels, minlength=2) * weights
        p = weighted_counts[weighted_counts > 0] / weighted_counts.sum()
        return weighted_counts.sum() * (
            1 - p @ p if setting.criterion == "gini" else -p @ np.log2(p)
        )

    split_masks = [column <= value for column in x.T for value in np.unique(column)]
    split_masks = [
        mask
        for mask in split_masks
        if setting.min_leaf <= mask.sum() <= len(y) - setting.min_leaf
    ]
    scores = np.full(len(y), weights[1] * y.sum() / weights[y].sum())
    if split_masks and len(y) >= setting.min_split and depth != setting.max_depth:
        left = min(
            split_masks,
            key=lambda mask: weighted_impurity(y[mask]) + weighted_impurity(y[~mask]),
        )
        if (
            weighted_impurity(y[left]) + weighted_impurity(y[~left])
            < weighted_impurity(y) - 1e-9
        ):
            for mask in (left, ~left):
                scores[mask] = compute_reference_tree_scores(
                    x[mask], y[mask], setting, weights, depth + 1
                )
    return scores


@pytest.fixture(scope="module")
def noisy():
    """Generate low-cardinality features and noisy labels that depend on the first two features.

    A third of the rows have identical feature values.
    """
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 9, (3000, 3)), np.ones(3000)])
    x[::3] = [4, 4, 4, 1]
    return x, (rng.logistic(size=3000) < x[:, 0] / 2 - (x[:, 1] % 3) - 1.5).astype(int)


@pytest.fixture(scope="module")
def data(spark, noisy):
    return training_set(spark, *noisy)


def test_tree_scores_match_exhaustive_greedy_reference(data, noisy):
    settings = [
        TreeSetting("gini", max_depth=4),
        TreeSetting("entropy", min_split=90, min_leaf=25),
        TreeSetting("gini", max_depth=40, min_split=120, balanced=True),
    ]
    models = Trees.fit(data, settings, folds=[2])
    predictions = to_pandas_by_row_id(
        models.predict(data.real_rows.withColumn("fold", F.lit(2)))
    )
    train_mask = (to_pandas_by_row_id(data.rows)["fold"] != 2).to_numpy()
    x, y = (array[train_mask] for array in noisy)
    for setting_no, setting in enumerate(settings):
        weights = len(y) / (2 * np.bincount(y)) if setting.balanced else np.ones(2)
        actual = predictions[predictions["setting_no"] == setting_no]["score"][
            train_mask
        ]
        np.testing.assert_allclose(
            actual, compute_reference_tree_scores(x, y, setting, weights)
        )


def test_category_indices_match_one_hot_encoding_fitted_on_training_fold(
    spark, data, noisy
):
    x, y = noisy[0][:, :2].copy(), noisy[1]
    held_out = (to_pandas_by_row_id(data.rows)["fold"] == 0).to_numpy()
    x[held_out & (np.arange(len(y)) % 2 == 0), 1] = 9
    seen_levels = np.unique(x[~held_out, 1])
    one_hot_data = training_set(
        spark, np.column_stack([x[:, 0], x[:, 1:] == seen_levels]), y
    )
    indexed_data = replace(training_set(spark, x, y), n_levels={"x1": 10})

    def fit_and_score(dataset):
        tree = Trees.fit(dataset, [TreeSetting(max_depth=4)], folds=[0])
        return to_pandas_by_row_id(tree.predict_with(dataset.real_rows, fold=0))[
            "score"
        ]

    np.testing.assert_allclose(fit_and_score(indexed_data), fit_and_score(one_hot_data))


def test_scores_are_unchanged_when_forest_exceeds_broadcast_limit(
    spark, data, tmp_path
):
    settings = [ForestSetting(n_trees=4), ExtraTreesSetting(n_trees=3, max_depth=9)]
    in_memory_model = Trees.fit(data, settings, [0, 1])
    df = data.real_rows.where("fold < 2")
    expected = records(
        in_memory_model.predict(df).select("row_id", "setting_no", "score")
    )

    repartitioned_data = replace(data, rows=data.rows.repartition(5))
    folder = VersionedFolder(spark, tmp_path)
    # This broadcast limit forces both training and scoring to process the trees in several batches.
    with session_setting(spark, BROADCAST_LIMIT_SETTING, "20000"):
        with folder.publish() as version:
            Trees.fit(repartitioned_data, settings, [0, 1]).save(version, "forest")
        loaded_model = Trees.load(folder.latest(), "forest")
        assert in_memory_model.whole is not None and loaded_model.whole is None
        assert_rows(
            loaded_model.predict(df).select("row_id", "setting_no", "score"), expected
        )
    np.testing.assert_allclose(
        loaded_model.importances(), in_memory_model.importances()
    )

    importances = in_memory_model.importances()[:, 0]
    assert (
        importances.sum() == pytest.approx(1)
        and importances[0] > importances[2] > importances[3] == 0
    )


def test_random_thresholds_are_uniform_over_feature_range_for_skewed_data(spark):
    x = np.random.default_rng(0).uniform(size=(2000, 1)) ** 4
    skewed_data = training_set(spark, x, x[:, 0] > 0.1)
    stumps = Trees.fit(
        skewed_data, [ExtraTreesSetting(n_trees=200, max_depth=1)]
    ).whole.values()
    thresholds = [tree.nodes["threshold"][0] for tree in stumps]
    assert np.quantile(thresholds, [0.25, 0.5, 0.75]) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.1
    )


def test_random_thresholds_stay_uniform_in_nodes_narrower_than_any_bin(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(8000, 1))
    y = rng.integers(0, 2, 8000)
    forest = Trees.fit(
        training_set(spark, x, y), [ExtraTreesSetting(n_trees=3, max_depth=14)]
    )
    normalized_thresholds = []
    for tree in forest.whole.values():
        queue = [(0, x[:, 0])]
        for node_id, values in queue:
            node = tree.nodes[node_id]
            if node["state"] == SPLIT:
                right = values.astype(np.float32) > node["threshold"]
                queue += [
                    (node["left"], values[~right]),
                    (node["left"] + 1, values[right]),
                ]
                if np.ptp(values) < 1 / 1000:
                    normalized_thresholds.append(
                        (node["threshold"] - values.min()) / np.ptp(values)
                    )
    assert len(normalized_thresholds) > 300
    assert np.quantile(normalized_thresholds, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.06
    )


@pytest.mark.parametrize("remainder", [1, 2, 3])
def test_root_split_isolates_rare_delayed_flights(spark, tmp_path, remainder):
    spark.range(400_000).selectExpr(
        "id AS row_id",
        "1D AS flight",
        "300D + id % 7 * 60 AS dep_time",
        f"int(id % 20000 = {remainder}) AS is_delayed",
        "100D + 800 * is_delayed AS duration",
        *(f"'X' AS {name}" for name in ("airline", "airport_from", "airport_to")),
        "1 AS day_of_week",
    ).write.parquet(f"{tmp_path}/flights.parquet")
    children_df = tree_node_table(spark, str(tmp_path)).where("depth = 1")
    assert_rows(children_df.select("n_on_time", "n_delayed"), [(399_980, 0), (0, 20)])


def test_importances_include_rare_indicator_and_tail_features(spark):
    df = spark.range(100_000).selectExpr(
        "id",
        "double(id % 20000 = 7) AS rare",
        "1 / (id + 1) AS tail",
        "id < 37 OR rare = 1 AS y",
    )
    data = TrainingSet.whole(df, ["rare", "tail"], "id", "y")
    tree = Trees.fit(data, [TreeSetting(max_depth=2)])
    assert tree.importances()[:, 0] == pytest.approx([4 / 41, 37 / 41], abs=0.001)


def test_fully_grown_tree_fits_distinct_rows_exactly(spark):
    x = np.array([(a, b, 0) for a in range(400) for b in range(2)], float)
    y = (np.random.default_rng(0).integers(0, 2, 400).repeat(2) + x[:, 1]).astype(
        int
    ) % 2
    data = replace(training_set(spark, x, y), n_levels={"x1": 2})
    tree = Trees.fit(data, [TreeSetting(max_features="sqrt", until_pure=True)])
    assert (to_pandas_by_row_id(tree.predict_with(data.real_rows))["score"] == y).all()


@pytest.mark.parametrize("copies", [1, 31, 1000])
def test_bootstrap_weights_are_poisson_and_differ_between_trees(copies):
    counts_and_seeds = np.full(200_000, copies), np.arange(200_000, dtype=np.uint64)
    first, second = (
        bootstrap_weights(*counts_and_seeds, np.array([seed], np.uint64))
        for seed in (1, 2)
    )
    assert [first.mean(), first.var()] == pytest.approx([copies, copies], rel=0.02)
    assert (first == 0).mean() == pytest.approx(np.exp(-copies), abs=0.02)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01
