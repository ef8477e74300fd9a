"""Tests for training a single neural network whose weights are independent of partitioning."""

from dataclasses import replace

import numpy as np
import pytest

from holdshort.features.engineered import CORE_FEATURES
from holdshort.models import network
from holdshort.models.base import ALL_ROWS
from holdshort.models.descent import LBFGSOptimizer
from holdshort.models.network import (
    Inputs,
    NetworkArchitecture,
    NetworkFit,
    NetworkSetting,
    NeuralNetworks,
)
from holdshort.plans import features_sql, training
from tests.helpers import (
    to_pandas_by_row_id,
    get_data_dir,
    make_concentric_rings,
    run_sql,
    training_set,
)


def test_weights_are_identical_across_partition_counts(spark, monkeypatch):
    x, y = make_concentric_rings(6400)
    # Training must also handle a feature with a large offset and a constant feature.
    data = training_set(
        spark, np.column_stack([x * [1e-2, 1] + [0, 1e6], np.ones(len(y))]), y
    )
    monkeypatch.setattr(network, "_ROWS_PER_BLOCK", 100)
    weights = []
    for n_partitions in (1, 8, 64):
        monkeypatch.setattr(network, "task_count", lambda *_, n=n_partitions: n)
        repartitioned = replace(data, rows=data.rows.repartition(n_partitions))
        model = NeuralNetworks.fit(
            repartitioned, [NetworkSetting((12,), "relu", max_passes=8)]
        )
        weights.append(model.weights[ALL_ROWS][0].tolist())
    assert weights[0] == weights[1] == weights[2]
    assert (
        to_pandas_by_row_id(model.predict_with(data.real_rows))["prediction"] == y
    ).mean() > 0.95


@pytest.mark.parametrize("activation", ["tanh", "relu"])
def test_gradient_matches_finite_differences_of_regularized_loss_on_raw_features(
    activation,
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(9, 3))
    y = rng.integers(0, 2, 9)
    net = NetworkArchitecture(
        NetworkSetting((4, 3), activation, penalty=0.3), n_inputs=3
    )
    inputs = Inputs(1, 9, rng.normal(size=3), rng.normal(size=(3, 3)))
    fit = NetworkFit(net, inputs)

    def loss(params):
        fit.descent.point = params
        log_odds = net.outputs(fit.weights(), x)[-1].ravel()
        squared_norm = sum(
            (layer[:-1] ** 2).sum() for layer in net.layers(fit.weights())
        )
        return (np.logaddexp(0, log_odds) - y * log_odds).sum() + 0.3 * squared_norm / 2

    weights = net.initial_weights()
    numerical_grad = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    actual = net.log_loss(weights, *inputs.of(x, y, np.ones(9, int)))
    actual += net.penalty(weights, inputs.whitening)
    np.testing.assert_allclose(actual, [loss(weights), *numerical_grad], atol=1e-7)


@pytest.mark.parametrize(
    ("max_passes", "losses"), [(1000, [0.7, 0.8, 0.6, 0.6, 0.7]), (3, [0.7, 0.65, 0.6])]
)
def test_training_respects_patience_and_max_passes(max_passes, losses):
    setting = NetworkSetting((2,), penalty=0, patience=2, max_passes=max_passes)
    fit = NetworkFit(
        NetworkArchitecture(setting, 1), Inputs(1, 1, np.zeros(1), np.eye(1))
    )
    for loss in losses:
        assert not fit.is_done
        fit.advance(np.array([loss, *fit.descent.trial]))
    assert fit.is_done and fit.descent.value == 0.6


def test_lbfgs_minimizes_rosenbrock_function():
    optimizer = LBFGSOptimizer(np.array([-1.2, 1.0]))
    for _ in range(100):
        a, b = optimizer.trial
        gradient = np.array([2 * (a - 1) - 400 * a * (b - a * a), 200 * (b - a * a)])
        optimizer.report((1 - a) ** 2 + 100 * (b - a * a) ** 2, gradient)
    assert optimizer.point == pytest.approx([1, 1], abs=1e-6)


def test_returned_weights_outperform_logistic_regression(spark):
    data_dir = get_data_dir("sf0.01")
    table = to_pandas_by_row_id(run_sql(features_sql.CORE_FEATURES, data_dir))
    x = np.column_stack([np.ones(len(table)), table[list(CORE_FEATURES)]])
    y = table["is_delayed"]
    weights = training.neural_network_fit(spark, data_dir).toPandas()
    w_hidden, w_output = (
        layer.pivot(index="from_unit", columns="to_unit", values="weight").to_numpy()
        for _, layer in weights.groupby("layer")
    )
    coefs = np.zeros(9)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ coefs))
        coefs -= np.linalg.solve(x.T * p * (1 - p) @ x, x.T @ (p - y))

    def log_loss(log_odds):
        return (np.logaddexp(0, log_odds) - y * log_odds).mean()

    assert len(weights) == 501
    assert (
        log_loss(np.tanh(x @ w_hidden) @ w_output[1:, 0] + w_output[0])
        < log_loss(x @ coefs) - 0.01
    )
