"""Tests that SVM gradient and Hessian sums match those of explicitly whitened features."""

import numpy as np
import pytest

from holdshort.models.base import ALL_ROWS
from holdshort.models.svm import _NewtonFit, _Kernel


@pytest.mark.parametrize(
    ("name", "n_features", "whitens_sums"),
    [
        ("radial", 8, True),
        ("radial", 2, False),
        ("cubic", 8, True),
        ("linear", 8, True),
    ],
)
def test_whitening_follows_aggregation_unless_it_loses_precision(
    name, n_features, whitens_sums
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, n_features))
    weights = rng.integers(1, 4, 500)
    label, train_mask = rng.integers(0, 2, (2, 500))
    kernel = _Kernel(name, 0.125, x[:60])
    fit = _NewtonFit(kernel, 2.0, ALL_ROWS)
    fit.step = np.linspace(-1, 1, fit.size) / 10
    assert fit.whitens_sums == whitens_sums

    design = np.column_stack(
        [kernel.values(x) @ fit.whitening - fit.centre, np.ones(500)]
    )
    sign = 2 * label - 1
    cost = 2 * weights * train_mask
    loss_slope = 1 / (1 + np.exp(sign * (design @ fit.step) - 1))
    hessian = design.T * cost * (loss_slope * (1 - loss_slope) + 1e-9) @ design
    expected = np.append(-(cost * loss_slope * sign) @ design, hessian)
    np.testing.assert_allclose(
        fit.sums(x, label, train_mask, weights)[3:], expected, atol=1e-7
    )
