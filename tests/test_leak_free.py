"""Tests that search and cross-validation fit preprocessing per fold to avoid label leakage."""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdshort.features.engineered import FeatureGroups
from holdshort.jobs import scoring
from holdshort.models.search import Search
from holdshort.operators.target_encoding import smoothing_weight
from holdshort.plans import features_sql
from tests.helpers import to_pandas_by_row_id, run_sql


@pytest.fixture(scope="module")
def with_and_without_flips(flights):
    """Return the flights assigned to fixed folds, and a copy with the fold 0 labels flipped."""
    folded_df = flights.where("is_delayed IN (0, 1)").selectExpr(
        "*", "int(pmod(row_id, 5)) AS fold"
    )
    flipped_label = F.expr("IF(fold = 0, 1 - is_delayed, is_delayed)")
    return folded_df, folded_df.withColumn("is_delayed", flipped_label)


def assert_only_other_folds_change(before, after):
    is_unchanged = pd.Series(
        np.isclose(before["score"], after["score"], atol=1e-9), before.index
    )
    assert is_unchanged.groupby(before["fold"]).all().tolist() == [True] + [False] * 4


def test_refitted_cross_validation_does_not_leak_held_out_labels(
    with_and_without_flips, monkeypatch
):
    monkeypatch.setattr(scoring, "shuffled_folds", lambda df, *_: (df, None))
    validate = partial(scoring.cross_validate_refitted, name="naive_bayes")
    assert_only_other_folds_change(
        *(to_pandas_by_row_id(validate(df)) for df in with_and_without_flips)
    )


def test_smoothing_weight_adjusts_for_sparse_and_dense_features():
    weights = [
        smoothing_weight(20_000, n_distinct, Fraction(1, 1000))
        for n_distinct in (5, 100, 5000)
    ]
    assert (
        weights == [20, 20, 1000]
        and smoothing_weight(20_000, 5, Fraction(1, 10)) == 100
    )


def prepare_fold_split(fold, data_dir, output_dir):
    """Return train and held-out (features, labels), fitting SQL preprocessing on train rows only."""
    output_dir.mkdir()
    for name, operator in (("flights", "!="), ("held_out", "=")):
        fold_filter = f"QUALIFY {features_sql.ORDERED_FOLD} {operator} {fold}"
        rows = run_sql(
            f"FROM flights WHERE is_delayed IN (0, 1) {fold_filter}", data_dir
        )
        pq.write_table(rows, output_dir / f"{name}.parquet")
    splits = []
    for name in ("flights", "held_out"):
        rows = to_pandas_by_row_id(
            run_sql(features_sql.build_table_features_sql(name), str(output_dir))
        )
        splits.append(
            pd.get_dummies(rows, columns=FeatureGroups().categorical, dtype=float)
        )
    train_sds = splits[0].drop(columns="is_delayed").std(ddof=0).loc[lambda sd: sd > 0]
    return [
        (x.reindex(columns=train_sds.index, fill_value=0) / train_sds, x["is_delayed"])
        for x in splits
    ]
