"""Tests for fitting SVMs on rows with duplicate feature vectors."""

import numpy as np
import pytest

from holdshort.models.base import ALL_ROWS
from holdshort.models.svm import SupportVectorMachines, SvmSetting
from tests.helpers import to_pandas_by_row_id, training_set


def test_deduplicated_points_preserve_counts_by_label_and_fold(spark):
    rng = np.random.default_rng(0)
    x = np.tile(rng.normal(size=(20, 4)), (20, 1))
    y = (x[:, 0] + rng.normal(0, 2, len(x)) > 0).astype(int)
    x = np.vstack([x, np.tile(x[0], (2000, 1))])
    y = np.append(y, np.ones(2000, int))
    data = training_set(spark, x, y)
    folds = [ALL_ROWS, 2]
    points_df, label_mask_pairs = data.training_points(folds)
    counts = points_df.toPandas().iloc[:, -len(label_mask_pairs) :].to_numpy()
    assert counts.shape == (20, 4) and counts.sum() == len(y)

    fitted = SupportVectorMachines.fit(data, [SvmSetting("linear", gamma=None)], folds)
    row_folds = to_pandas_by_row_id(data.rows)["fold"].to_numpy()
    for fold, (model,) in fitted.machines.items():
        hinge_loss = np.maximum(0, 1 - (2 * y - 1) * model.margins(x))[
            row_folds != fold
        ].sum()
        assert model.objective == pytest.approx(
            model.weights @ model.weights / 2 + hinge_loss
        )
