"""Tests for grouped SVM fits that share kernel evaluations for common landmarks."""

import numpy as np
import pytest

from holdshort.models.base import ALL_ROWS, training_bit
from holdshort.models.svm import (
    _build_block,
    _NewtonFit,
    _group_fits_by_kernel,
    _Kernel,
    _build_point_key,
)
from tests.helpers import training_set

FOLDS = range(ALL_ROWS, 5)
KINDS = np.array(
    [(label, 63 - training_bit(fold)) for label in (0, 1) for fold in range(5)]
)


@pytest.mark.parametrize("name", ["radial", "cubic", "sigmoid"])
def test_grouped_fits_share_kernel_values_and_match_independent_fits(name):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 8))
    fold = np.arange(600) % 5
    label = x[:, 0] + rng.normal(size=600) > 0
    counts = np.eye(len(KINDS))[5 * label + fold] * rng.integers(1, 4, (600, 1))
    blocks = [
        _build_block(KINDS, x[mask], counts[mask]) for mask in (fold == 0, fold > 0)
    ]
    independent_fits, grouped_fits = (
        [_NewtonFit(_Kernel(name, 0.05, x[fold != f][:20]), 1.0, f) for f in FOLDS]
        for _ in range(2)
    )
    (group,) = _group_fits_by_kernel(grouped_fits)
    assert len(group.kernel.landmarks) == 25

    for fit in [*independent_fits, group]:
        while not fit.is_done:
            fit.advance(sum(fit.sums(*block) for block in blocks))
    for expected, actual in zip(independent_fits, grouped_fits):
        np.testing.assert_allclose(
            actual.machine.margins(x), expected.machine.margins(x), atol=1e-8
        )


def test_fits_with_different_kernels_or_landmarks_are_not_grouped():
    x = np.random.default_rng(0).normal(size=(40, 3))
    configs = [
        ("radial", 0.1),
        ("radial", 0.2),
        ("cubic", 0.1),
        ("linear", None),
        ("linear", None),
    ]
    kernels = [
        *(_Kernel(*config, x[:20]) for config in configs),
        _Kernel("radial", 0.1, x[20:]),
    ]
    fits = [_NewtonFit(kernel, 1.0, ALL_ROWS) for kernel in kernels]
    assert _group_fits_by_kernel(fits) == fits


def test_sort_key_groups_points_by_held_out_fold(spark):
    data = training_set(spark, np.arange(200.0)[:, None], np.arange(200) % 2)
    df, label_mask_pairs = data.training_points(FOLDS)
    counts = (
        df.orderBy(_build_point_key(df, label_mask_pairs))
        .toPandas()
        .iloc[:, 1:]
        .to_numpy()
    )
    train_masks = counts @ np.array(label_mask_pairs)[:, 1]
    assert np.count_nonzero(np.diff(train_masks)) == 4
