"""Model quality tests that need a larger sample, run on the medium dataset of 30,000 flights."""

import numpy as np
import pytest

from holdshort.features.engineered import CORE_FEATURES
from holdshort.plans import features_sql, training
from tests.helpers import (
    auc,
    to_pandas_by_row_id,
    get_data_dir,
    compute_naive_bayes_scores,
    run_sql,
)

QUERIES = [
    training.boosted_trees_holdout,
    training.calibrated_svm_scoring,
    training.smote_cross_validation,
]


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.01")


def test_boosted_trees_outperform_delay_rate_baseline(result_of):
    predictions = to_pandas_by_row_id(result_of(training.boosted_trees_holdout))
    held_out = predictions.query("fold == 0")
    base_rate = predictions.query("fold > 0").is_delayed.mean()

    def log_loss(score):
        return -np.log(np.where(held_out.is_delayed, score, 1 - score)).mean()

    assert log_loss(held_out.score) < log_loss(base_rate)
    assert 0.65 < auc(held_out.is_delayed, held_out.score) < 0.9


def test_smote_increases_predicted_delays(result_of, data_dir):
    balanced = to_pandas_by_row_id(result_of(training.smote_cross_validation))
    x = to_pandas_by_row_id(run_sql(features_sql.CORE_FEATURES, data_dir))[
        list(CORE_FEATURES)
    ]
    n_baseline_positives = sum(
        (
            compute_naive_bayes_scores(
                x[~is_held_out], balanced.is_delayed, x[is_held_out], 1e-9
            )
            > 0.5
        ).sum()
        for is_held_out in (balanced.fold == fold for fold in range(5))
    )
    assert balanced.prediction.sum() > n_baseline_positives
    assert 0.65 < auc(balanced.is_delayed, balanced.score) < 0.9


def test_svm_calibration_fits_held_out_margins_and_scores_schedule(result_of, data_dir):
    rows = result_of(training.calibrated_svm_scoring).to_pandas()
    log_odds = rows.slope * rows.margin + rows.intercept
    np.testing.assert_allclose(rows.score, 1 / (1 + np.exp(-log_odds)))
    history, scheduled = (group for _, group in rows.groupby("source"))
    assert len(scheduled) == len(run_sql("FROM scheduled_flights", data_dir))
    assert (
        scheduled.fold.isna().all() and rows.slope.nunique() == 1 and rows.slope[0] > 0
    )
    assert 0.65 < auc(history.is_delayed, history.margin) < 0.9
    residual = history.score - history.is_delayed
    assert [residual.mean(), (residual * history.margin).mean()] == pytest.approx(
        [0, 0], abs=1e-3
    )
