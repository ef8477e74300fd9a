"""Tests that boosted trees match a recursive reference and are independent of partitioning."""

from dataclasses import replace

import numpy as np
import pytest

from holdshort.models import boosting
from holdshort.models.base import ALL_ROWS
from holdshort.models.boosting import BOOSTING_GRID, BoostedTrees, BoostingParams
from holdshort.models.boosting_steps import TreeSample
from holdshort.models.search import _batches
from holdshort.operators.blocks import Blocks
from tests.helpers import to_pandas_by_row_id, training_set


def make_noisy_rows(n_rows):
    """Generate three low-cardinality features and noisy labels; a third of rows share features."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 40, (n_rows, 3)).astype(float)
    x[::3] = x[0]
    log_odds = np.sin(x[:, 0] / 5) * 2 + (x[:, 1] > 25) * (x[:, 2] - 20) / 8
    return x, (rng.random(n_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)


def compute_reference_boosting_scores(x, y, params):
    """Return predicted probabilities from boosted trees built with exhaustive split search."""

    def score_node(rows):
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + params.penalty) / 2

    def grow_tree(rows, depth):
        best_gain, best_split = params.min_gain, None
        for column in x[rows].T if depth < params.max_depth else []:
            for threshold in np.unique(column)[:-1]:
                split = rows[column <= threshold], rows[column > threshold]
                gain = sum(map(score_node, split)) - score_node(rows)
                min_hessian_sum = min(hessian[child_rows].sum() for child_rows in split)
                if (
                    gain > best_gain + 1e-9
                    and min_hessian_sum >= params.min_child_weight
                ):
                    best_gain, best_split = gain, split
        for child_rows in best_split or []:
            grow_tree(child_rows, depth + 1)
        if best_split is None:
            newton_step = -gradient[rows].sum() / (hessian[rows].sum() + params.penalty)
            log_odds[rows] += params.rate * newton_step

    log_odds = np.full(len(y), np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    for _ in range(params.n_trees):
        p = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = p - y, p * (1 - p)
        grow_tree(np.arange(len(y)), 0)
    return 1 / (1 + np.exp(-log_odds))


def trees_of(booster):
    return [[np.asarray(field).tolist() for field in step] for step in booster.steps]


@pytest.fixture(scope="module")
def data(spark):
    return training_set(spark, *make_noisy_rows(900))


@pytest.fixture
def passes(monkeypatch):
    """Record the histogram requests made in each pass over the data."""
    recorded_passes, original_sums = [], Blocks.sums

    def spy_sums(blocks, terms, **options):
        if not options:
            recorded_passes.append([term.__self__ for term in terms])
        return original_sums(blocks, terms, **options)

    monkeypatch.setattr(Blocks, "sums", spy_sums)
    return recorded_passes


def test_scores_match_reference_booster(data, passes):
    param_grid = [
        BoostingParams(n_trees=8, rate=0.3),
        BoostingParams(n_trees=3, rate=0.3),
        BoostingParams(n_trees=4, rate=1.0, max_depth=2, penalty=20.0),
        BoostingParams(n_trees=7, rate=0.5, min_child_weight=12.0, min_gain=2.0),
    ]
    models = BoostedTrees.fit(data, param_grid, [ALL_ROWS, 0])
    features_df = data.real_rows.selectExpr(
        "row_id", *data.features, f"{ALL_ROWS} AS fold"
    )
    predictions = models.predict(features_df).toPandas().sort_values("row_id")
    for setting_no, params in enumerate(param_grid):
        scores = predictions["score"][predictions["setting_no"] == setting_no]
        np.testing.assert_allclose(
            scores,
            compute_reference_boosting_scores(*make_noisy_rows(900), params),
            atol=1e-5,
        )

    # All fits share one pass per tree level. The 3-tree model reuses the 8-tree fit, and only one
    # node per sibling pair needs a histogram.
    assert len(passes) == 8 * 3 and len(passes[0]) == 2 * 3
    assert [len(requests[0].nodes) for requests in passes[:3]] == [1, 1, 2]
    assert max(len(requests[0].pending) for requests in passes) < 7


def test_trees_are_independent_of_partitioning_and_param_batching(
    data, monkeypatch, passes
):
    base_params = BoostingParams(n_trees=2, rate=0.5)
    subsample_params = replace(base_params, row_share=0.6, feature_share=0.7)
    separate_fits = [
        BoostedTrees.fit(data, [params]).boosters[ALL_ROWS][0]
        for params in (base_params, subsample_params)
    ]
    assert trees_of(separate_fits[0]) != trees_of(separate_fits[1])
    assert all(
        len(set(step.feature[np.isfinite(step.cut)])) <= 2
        for step in separate_fits[1].steps
    )

    passes.clear()
    limits = {"_LEAST_ROWS_PER_TASK": 1, "_ROWS_PER_BLOCK": 70, "_MAX_TALLY_BYTES": 1}
    for name, value in {**limits, "_RENEWAL_COST": 1}.items():
        monkeypatch.setattr(boosting, name, value)
    repartitioned_data = replace(data, rows=data.rows.repartition(7))
    batched_fits = BoostedTrees.fit(
        repartitioned_data, [base_params, subsample_params]
    ).boosters[ALL_ROWS]
    assert list(map(trees_of, batched_fits)) == list(map(trees_of, separate_fits))
    assert {len(request.nodes) for (request,) in passes} == {1}


def test_evicted_blocks_are_recomputed_with_same_log_odds(spark, data, monkeypatch):
    monkeypatch.setattr(boosting, "_RENEWAL_COST", 1)
    params = BoostingParams(n_trees=4, rate=0.5, max_depth=1, row_share=0.8)
    (baseline,) = BoostedTrees.fit(data, [params]).boosters[ALL_ROWS]
    original_sums = Blocks.sums

    def clear_cache_and_sum(blocks, terms, **options):
        spark.catalog.clearCache()
        return original_sums(blocks, terms, **options)

    monkeypatch.setattr(Blocks, "sums", clear_cache_and_sum)
    (recomputed,) = BoostedTrees.fit(data, [params]).boosters[ALL_ROWS]
    assert trees_of(recomputed) == trees_of(baseline)


def test_each_tree_subsamples_training_rows_independently():
    train_mask = np.tile([1, 2], 20_000)
    row_id = np.arange(40_000)
    first, second = (
        TreeSample(1, seed, 0.8, np.arange(1)).holds(train_mask, row_id)
        for seed in (5, 6)
    )
    assert not first[1::2].any()
    assert first[::2].mean() == pytest.approx(0.8, abs=0.01)
    assert (first & second)[::2].mean() == pytest.approx(0.64, abs=0.015)


def test_single_class_with_constant_features_scores_below_one(spark):
    data = training_set(spark, np.ones((30, 2)), np.ones(30, int))
    models = BoostedTrees.fit(data, [BoostingParams(n_trees=2, rate=500.0)])
    scores = to_pandas_by_row_id(models.predict_with(data.real_rows))["score"]
    assert scores.nunique() == 1 and 0.99 < scores.max() < 1


def test_full_grid_needs_one_fit_per_three_param_sets():
    n_fits = sum(
        len(set(boosting._get_max_tree_settings(batch)))
        for batch in _batches(BOOSTING_GRID)
    )
    assert 3 * n_fits == len(set(BOOSTING_GRID)) == 108


@pytest.mark.parametrize("wrong", [{"n_trees": 0}, {"penalty": 0}, {"row_share": 1.5}])
def test_rejects_invalid_params(wrong):
    with pytest.raises(ValueError):
        BoostingParams(**wrong)
