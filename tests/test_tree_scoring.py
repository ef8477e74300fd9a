"""Tests for scoring with trees that are too large to broadcast."""

from dataclasses import replace

import numpy as np
import pytest

from holdshort.models.base import Models
from holdshort.models.tree_nodes import ExtraTreesSetting, ForestSetting, TreeSetting
from holdshort.models.trees import Trees
from holdshort.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_rows, records, session_setting, training_set


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 9, (1500, 3)) / 10
    return training_set(spark, x, rng.random(len(x)) < x.mean(axis=1))


def test_single_trees_compute_training_counts_without_scoring(data, monkeypatch):
    settings = [
        TreeSetting("entropy"),
        TreeSetting(max_depth=20, min_leaf=2, max_features="sqrt", balanced=True),
        TreeSetting(min_split=10_000),
        ExtraTreesSetting(n_trees=1),
    ]
    trees = Trees.fit(data, settings, data.folds)
    expected = records(Models.training_counts(trees, data))
    monkeypatch.setattr(Trees, "predict", None)
    assert_rows(trees.training_counts(data), expected)


def test_shuffle_scoring_with_feature_subset_matches_broadcast_scoring(spark, data):
    settings = [ForestSetting(n_trees=2, only_features=("x2", "x0")), TreeSetting()]
    trees = Trees.fit(data, settings, data.folds)
    broadcast_predictions = records(replace(trees).predict(data.real_rows))
    with session_setting(spark, BROADCAST_LIMIT_SETTING, "100000"):
        assert trees.whole is None
        assert_rows(trees.predict(data.real_rows), broadcast_predictions)
