import numpy as np
import pytest

from holdshort.cluster import create_local_df
from holdshort.operators.calibration import fit_platt_calibration
from holdshort.operators.folds import shuffled_folds
from holdshort.operators.metrics import Evaluation, approx_auc, with_quality
from holdshort.plans import evaluation, evaluation_sql, training
from tests.helpers import assert_rows, auc, to_pandas_by_row_id, records, run_sql

QUERIES = [
    evaluation.approx_roc_auc,
    evaluation.platt_calibration,
    training.stratified_folds,
]
SCORES_SCHEMA = "model string, label int, score double"


def test_computes_metrics_from_known_confusion_matrix(spark):
    counts = [(232088, 67030, 115159, 125105), (5, 0, 0, 0)]
    metrics_df = with_quality(
        create_local_df(spark, counts, "tn long, fp long, fn long, tp long")
    )
    typical, one_class = (row[4:] for row in records(metrics_df))
    expected = (0.6622, 0.6684, 0.6511, 0.7759, 0.5207, 0.7181, 0.5787, 0.6560)
    assert typical == pytest.approx(expected, abs=5e-5)
    assert one_class == (1, 1, 0, 1, 0, 1, 0, 1)


def test_auc_counts_ties_as_half_and_single_class_has_no_roc_curve(spark):
    rows = [
        ("m", 1, 0.9),
        ("m", 1, 0.5),
        ("m", 0, 0.5),
        ("m", 0, 0.1),
        ("lone", 1, 0.3),
    ]
    result = Evaluation(
        create_local_df(spark, rows, SCORES_SCHEMA).selectExpr("*", "1 prediction"),
        ["model"],
    )
    assert_rows(result.report().select("model", "auc"), [("m", 0.875), ("lone", None)])
    assert_rows(
        result.roc_curve().drop("model"),
        [
            (0, None, 0.0, 0.0),
            (1, 0.9, 0.0, 0.5),
            (2, 0.5, 0.5, 1.0),
            (3, 0.1, 1.0, 1.0),
        ],
    )


def test_roc_curve_drops_collinear_points_across_partitions(spark, many_partitions):
    scores_df = spark.range(400).selectExpr(
        "'m' AS model",
        "double(id) AS score",
        "int(id >= 130) AS label",
        "0 AS prediction",
    )
    curve_df = (
        Evaluation(scores_df, ["model"]).roc_curve().select("point_no", "threshold")
    )
    assert_rows(curve_df, [(0, None), (1, 399.0), (2, 130.0), (3, 0.0)])


def test_approx_auc_stays_within_error_bound_at_any_score_scale(spark):
    rng = np.random.default_rng(0)
    labels = (rng.uniform(size=30_000) < 0.05).astype(int)
    signal = rng.normal(labels)
    scales = {
        "margin": np.sinh(9 * signal),
        "tied": signal.round(),
        "narrow": 0.5 + signal * 1e-12,
    }
    rows = [
        (name, *pair) for name, scores in scales.items() for pair in zip(labels, scores)
    ]
    estimates = records(
        approx_auc(create_local_df(spark, rows, SCORES_SCHEMA), ["model"])
    )
    assert len(estimates) == 3
    for name, n, n_positive, estimate in estimates:
        assert (n, n_positive) == (len(labels), labels.sum())
        assert estimate == pytest.approx(auc(labels, scales[name]), abs=0.005)


def test_approx_auc_of_forecasts_is_close_to_exact_auc(result_of, data_dir):
    sql = f"SELECT model_name, n, fn + tp, auc FROM ({evaluation_sql.MODEL_REPORT})"
    estimates = sorted(records(result_of(evaluation.approx_roc_auc)))
    for estimate, expected in zip(
        estimates, sorted(records(run_sql(sql, data_dir))), strict=True
    ):
        assert estimate == pytest.approx(expected, abs=0.005)


def assert_is_platt_fit(labels, scores, n, slope, intercept, loss):
    labels = np.array(labels)
    scores = np.array(scores)
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n - n_positive + 2)
    )
    z = slope * scores + intercept
    residuals = 1 / (1 + np.exp(-z)) - targets
    standardised = (scores - scores.mean()) / scores.std()
    assert n == len(labels)
    assert [residuals.mean(), (residuals * standardised).mean()] == pytest.approx(
        [0, 0], abs=1e-8
    )
    assert loss == pytest.approx((np.logaddexp(0, z) - targets * z).mean(), abs=1e-8)


def test_platt_calibration_of_forecasts_is_optimal(result_of, data_dir):
    sql = "FROM delay_forecasts JOIN flights USING (row_id) WHERE isfinite(score)"
    groups = (
        run_sql(f"{sql} AND is_delayed IN (0, 1)", data_dir)
        .to_pandas()
        .groupby("model_name")
    )
    fits = {
        name: fit for name, *fit in records(result_of(evaluation.platt_calibration))
    }
    can_calibrate = groups[["is_delayed", "score"]].nunique().min(axis=1) > 1
    assert set(fits) == set(can_calibrate[can_calibrate].index)
    for name, fit in fits.items():
        model_pdf = groups.get_group(name)
        assert_is_platt_fit(model_pdf["is_delayed"], model_pdf["score"], *fit)


def test_platt_calibration_handles_separable_shifted_and_outlier_scores(spark):
    groups = {
        "separable": ([0] * 50 + [1] * 2, [*range(50), 60, 61]),
        "shifted": ([0, 1, 0, 1, 1], [1e6 - i for i in range(5)]),
        "outlier": ([0, 1, 0, 1, 1], [0, 1, 2, 3, 500]),
    }
    rows = [
        (name, y, float(s)) for name, group in groups.items() for y, s in zip(*group)
    ]
    rows += [("one score", 0, 1.0), ("one score", 1, 1.0), ("one label", 1, 1.0)]
    fits = records(
        fit_platt_calibration(create_local_df(spark, rows, SCORES_SCHEMA), ["model"])
    )
    assert {name for name, *_ in fits} == set(groups)
    for name, *fit in fits:
        assert_is_platt_fit(*groups[name], *fit)


def test_folds_are_balanced_shuffled_and_independent_of_partitioning(
    result_of, flights
):
    folds_pdf = to_pandas_by_row_id(result_of(training.stratified_folds))
    for _, label_folds in folds_pdf.groupby("is_delayed")["fold"]:
        sizes = label_folds.value_counts()
        assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
        assert 0.14 < (label_folds.diff() == 0).mean() < 0.26
    repartitioned_df = flights.where("is_delayed IN (0, 1)").repartition(7, "airline")
    recomputed_df, _ = shuffled_folds(repartitioned_df, "row_id", "is_delayed")
    assert to_pandas_by_row_id(recomputed_df)["fold"].equals(folds_pdf["fold"])
