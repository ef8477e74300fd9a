"""Tests for model training queries, using held-out rows or a reference computation."""

import numpy as np
import pytest

from holdshort.features.engineered import CORE_FEATURES
from holdshort.plans import (
    features_sql,
    training,
    training_sql,
)
from tests.helpers import (
    auc,
    to_pandas_by_row_id,
    compute_naive_bayes_scores,
    records,
    run_sql,
)
from tests.odd_rows import FIRST_EDGE_CASE_ID

HOLDOUT_QUERIES = [
    training.boosted_trees_holdout,
    training.extra_trees_holdout,
    training.kernel_svm_holdout,
]
QUERIES = [
    *HOLDOUT_QUERIES,
    training.random_forest_scoring,
    training.tree_random_search,
    training.smote_balance,
    training.linear_svm_fit,
    training.tree_node_table,
    training.stratified_folds,
]
FEATURES = list(CORE_FEATURES)


@pytest.fixture(scope="module")
def core(data_dir):
    return to_pandas_by_row_id(run_sql(features_sql.CORE_FEATURES, data_dir))


def assert_useful_predictions(predictions, folds, eval_folds=range(5)):
    assert predictions[["is_delayed", "fold"]].equals(folds)
    output_col, threshold = (
        ("margin", 0) if "margin" in predictions else ("score", 0.5 + 1e-9)
    )
    assert (predictions["prediction"] == (predictions[output_col] > threshold)).all()
    # Exclude the edge-case rows: the injected duplicates of one service have unpredictable labels.
    eval_rows = predictions[predictions["fold"].isin(eval_folds)].loc[
        : FIRST_EDGE_CASE_ID - 1
    ]
    assert 0.6 < auc(eval_rows["is_delayed"], eval_rows[output_col]) < 0.9


@pytest.mark.parametrize("query", HOLDOUT_QUERIES)
def test_holdout_predictions_rank_delays_and_match_for_duplicates(
    query, result_of, core
):
    predictions = to_pandas_by_row_id(result_of(query))
    assert_useful_predictions(
        predictions, to_pandas_by_row_id(result_of(training.stratified_folds)), [0]
    )
    outputs_by_features = predictions.iloc[:, 2].groupby(
        [core[name] for name in FEATURES]
    )
    assert outputs_by_features.nunique().max() == 1


def test_extra_trees_mean_score_equals_training_delay_rate(result_of):
    train_rows = to_pandas_by_row_id(result_of(training.extra_trees_holdout)).query(
        "fold > 0"
    )
    assert train_rows["score"].mean() == pytest.approx(train_rows["is_delayed"].mean())


def assert_naive_bayes_scores(predictions, x, smoothing):
    for fold, held_out in predictions.groupby("fold"):
        y_train = predictions["is_delayed"][predictions["fold"] != fold]
        expected = compute_naive_bayes_scores(
            x.loc[y_train.index], y_train, x.loc[held_out.index], smoothing
        )
        np.testing.assert_allclose(held_out["score"], expected, atol=1e-9)


def load_dense_matrix(sql, data_dir):
    entries = run_sql(sql, data_dir).to_pandas()
    return entries.pivot(index="row_id", columns="feature", values="value").fillna(0)


def test_root_split_gain_is_near_optimal(result_of, core):
    def compute_gain(n_left, n_delayed_left):
        excess_delays = n_delayed_left - n_left * core["is_delayed"].mean()
        return excess_delays**2 / (n_left * (len(core) - n_left))

    counts = [
        core.groupby(name)["is_delayed"].agg(["size", "sum"]) for name in FEATURES
    ]
    best_gain = max(
        compute_gain(*by_value.cumsum().to_numpy()[:-1].T).max() for by_value in counts
    )
    *_, n_on_time, n_delayed, _ = sorted(records(result_of(training.tree_node_table)))[
        1
    ]
    assert compute_gain(n_on_time + n_delayed, n_delayed) >= 0.9 * best_gain


def test_saved_forest_scores_correlate_with_naive_bayes(result_of, data_dir):
    forest_scores = result_of(training.random_forest_scoring).sort_by("schedule_id")
    bayes_scores = run_sql(training_sql.GAUSSIAN_NB_SCORES, data_dir).sort_by(
        "schedule_id"
    )
    assert forest_scores["schedule_id"].equals(bayes_scores["schedule_id"])
    assert 0.5 < np.corrcoef(forest_scores["score"], bayes_scores["score"])[0, 1] < 0.99


def test_tree_node_counts_match_routed_rows(result_of, core):
    rows_by_node = {1: core}
    for node_id, depth, feature, threshold, *counts, gini in sorted(
        records(result_of(training.tree_node_table))
    ):
        rows = rows_by_node.pop(node_id)
        rate = rows["is_delayed"].mean()
        assert counts == np.bincount(rows["is_delayed"], minlength=2).tolist()
        assert (depth, gini) == pytest.approx(
            (node_id.bit_length() - 1, 2 * rate * (1 - rate))
        )
        if feature is not None:
            rows_by_node[2 * node_id] = rows[rows[feature] <= threshold]
            rows_by_node[2 * node_id + 1] = rows[rows[feature] > threshold]
    assert depth == 3 and not rows_by_node


def test_linear_svm_objective_matches_returned_weights(result_of, core):
    fit = result_of(training.linear_svm_fit).to_pandas().set_index("term")
    weights = fit["weight"][FEATURES]
    sign = 2 * core["is_delayed"] - 1
    hinge_loss = (
        (1 - sign * (core[FEATURES] @ weights + fit["weight"]["intercept"]))
        .clip(lower=0)
        .sum()
    )
    assert list(fit["objective"]) == pytest.approx(
        [weights @ weights / 2 + hinge_loss] * 9
    )
    assert hinge_loss < 0.9 * 2 * core["is_delayed"].sum()


def test_random_search_train_f1_exceeds_validation_f1(result_of):
    trials = result_of(training.tree_random_search).to_pandas()
    assert sorted(trials["trial_no"]) == [1, 2, 3, 4, 5]
    assert trials["mean_f1"].between(0.5, 0.85).all()
    assert (trials["mean_train_f1"] > trials["mean_f1"]).all()
    assert list(trials[trials["is_best"]]["mean_f1"]) == [trials["mean_f1"].max()]


def test_smote_interpolates_between_minority_neighbors(result_of, core):
    synthetic = result_of(training.smote_balance).to_pandas()
    minority = core.query("is_delayed == 1")[FEATURES]
    assert sorted(synthetic["synthetic_no"]) == list(
        range(1, len(core) - 2 * len(minority) + 1)
    )
    base, neighbor = (
        minority.loc[synthetic[id_col]].to_numpy()
        for id_col in ("base_id", "neighbor_id")
    )
    np.testing.assert_allclose(
        synthetic[FEATURES], base + synthetic[["gap"]].to_numpy() * (neighbor - base)
    )
    kth_distance = np.sort(
        np.linalg.norm(base[:, None] - minority.to_numpy(), axis=2), axis=1
    )[:, 5]
    assert (np.linalg.norm(base - neighbor, axis=1) <= kth_distance + 1e-9).all()
    assert (synthetic["base_id"] != synthetic["neighbor_id"]).all()
