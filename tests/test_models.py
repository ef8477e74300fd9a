from dataclasses import replace

import numpy as np
import pytest

from holdshort.models.base import ALL_ROWS
from holdshort.models.naive_bayes import NAIVE_BAYES_GRID, NaiveBayes, Smoothing
from holdshort.models.search import Search, TooFewRows, sample_settings
from holdshort.models.svm import SupportVectorMachines, SvmSetting
from holdshort.models.trees import TREE_GRID
from holdshort.sources.versions import VersionedFolder
from tests.helpers import (
    auc,
    to_pandas_by_row_id,
    records,
    make_concentric_rings,
    training_set,
)


@pytest.fixture(scope="module")
def ring_data(spark):
    return training_set(spark, *make_concentric_rings(600))


def test_calibration_gives_low_confidence_for_overfitted_svm(spark):
    rng = np.random.default_rng(0)
    data = training_set(spark, rng.normal(size=(100, 8)), rng.integers(0, 2, 100))
    model = SupportVectorMachines.fit(data, [SvmSetting("radial", 10.0, 0.3)])
    predictions = to_pandas_by_row_id(
        model.calibrated(data, 0).predict_with(data.real_rows)
    )
    assert (predictions["prediction"] == predictions["label"]).mean() > 0.95
    assert (predictions["score"] - 0.5).abs().mean() < 0.25


def test_linear_margins_are_computed_without_python_udf(ring_data, capsys):
    model = SupportVectorMachines.fit(ring_data, [SvmSetting("linear", gamma=None)])
    predictions_df = model.predict_with(ring_data.real_rows)
    expected = model.machines[ALL_ROWS][0].margins(make_concentric_rings(600)[0])
    np.testing.assert_allclose(
        to_pandas_by_row_id(predictions_df)["margin"], expected, atol=1e-12
    )
    predictions_df.explain()
    assert "Python" not in capsys.readouterr().out


def compute_dual_bound(kernel: np.ndarray, y: np.ndarray, cost: float) -> float:
    """Return a lower bound on the SVM objective using pairwise ascent (SMO) on the dual."""
    sign = 2.0 * y - 1
    lower = np.minimum(0, cost * sign)
    upper = np.maximum(0, cost * sign)
    beta, gradient = np.zeros(len(y)), sign.copy()
    for _ in range(100_000):
        i = np.where(beta < upper, gradient, -np.inf).argmax()
        j = np.where(beta > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            break
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = (gradient[i] - gradient[j]) / curvature
        step = min(step, upper[i] - beta[i], beta[j] - lower[j])
        beta[[i, j]] += [step, -step]
        gradient -= step * (kernel[i] - kernel[j])
    return sign @ beta - beta @ kernel @ beta / 2


@pytest.mark.parametrize("class_gap", [0, 1, 7])
def test_svm_objectives_are_within_one_percent_of_optimum(spark, class_gap):
    rng = np.random.default_rng(0)
    y = (np.arange(90) % 3 == 1).astype(int)
    x = rng.normal(size=(90, 2)) + class_gap * y[:, None]
    x[::3] = x[0]
    squared_distances = ((x[:, None] - x) ** 2).sum(axis=2)
    kernels = {
        SvmSetting("linear", 10.0, None): x @ x.T,
        SvmSetting("radial", 1.0, "scale"): np.exp(-squared_distances / (2 * x.var())),
        SvmSetting("cubic", 0.1, "auto"): (x @ x.T / 2) ** 3,
    }
    settings = [*kernels, SvmSetting("sigmoid", 1.0, 0.1)]
    models = SupportVectorMachines.fit(training_set(spark, x, y), settings).machines[
        ALL_ROWS
    ]
    for (setting, kernel), model in zip(kernels.items(), models):
        bound = compute_dual_bound(kernel, y, setting.cost)
        assert bound * (1 - 1e-6) <= model.objective <= bound * 1.01
    linear = models[0]
    hinge_loss = np.maximum(0, 1 - (2 * y - 1) * linear.margins(x)).sum()
    assert linear.objective == pytest.approx(
        linear.weights @ linear.weights / 2 + 10 * hinge_loss
    )
    assert np.isfinite(models[-1].margins(x)).all()


def test_naive_bayes_scores_extreme_outliers_and_requires_both_classes(spark):
    data = training_set(
        spark, np.array([[0.0], [2.0], [10.0], [12.0]]), np.array([0, 0, 1, 1])
    )
    test_df = spark.sql("SELECT explode(array(-1e4, 6, 1e4)) AS x0")
    scores_df = (
        NaiveBayes.fit(data, [Smoothing()]).predict_with(test_df).select("score")
    )
    assert [score for (score,) in records(scores_df)] == pytest.approx([0, 0.5, 1])
    single_class_data = replace(data, rows=data.rows.where("label = 1"))
    unscored_df = (
        NaiveBayes.fit(single_class_data, [Smoothing()])
        .predict_with(test_df)
        .drop("x0")
    )
    assert records(unscored_df) == [(None, None)] * 3


def test_resumed_search_skips_completed_trials(spark, ring_data, tmp_path):
    fitted_settings = []

    class NaiveBayesSpy(NaiveBayes):
        @classmethod
        def fit(cls, data, settings, folds):
            fitted_settings.extend(settings)
            return super().fit(data, settings, folds)

    store = VersionedFolder(spark, tmp_path)
    interrupted = Search(NaiveBayesSpy, ring_data, NAIVE_BAYES_GRID[:2], store)
    resumed = Search(NaiveBayesSpy, ring_data, NAIVE_BAYES_GRID, store)
    assert (
        fitted_settings == NAIVE_BAYES_GRID and resumed.trials[:2] == interrupted.trials
    )
    assert resumed.best is resumed.trials[0]
    assert resumed.held_out_predictions().count() == 600

    fitted_settings.clear()
    changed_data = replace(ring_data, rows=ring_data.rows.where("row_id > 0"))
    Search(NaiveBayesSpy, changed_data, NAIVE_BAYES_GRID[:1], store)
    assert fitted_settings == NAIVE_BAYES_GRID[:1]


def test_search_requires_both_classes_in_every_fold(ring_data):
    few_positives = replace(
        ring_data, rows=ring_data.rows.where("label = 0 OR row_id < 8")
    )
    with pytest.raises(TooFewRows):
        Search(NaiveBayes, few_positives, NAIVE_BAYES_GRID)


def test_sampled_settings_are_unique_and_prefix_stable():
    settings = sample_settings(TREE_GRID, 100)
    assert len(set(settings)) == 100 and settings[:5] == sample_settings(TREE_GRID, 5)
