import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdshort.operators import selection
from holdshort.operators.layout import FeatureLayout
from tests.helpers import records


@pytest.fixture(scope="module")
def planted():
    """Return synthetic data whose label depends on `strong`, `weak` and one level of `code`."""
    rng, n = np.random.default_rng(0), 2000
    pdf = pd.DataFrame(
        {
            "row_id": range(n),
            "strong": rng.normal(50, 10, n),
            "weak": rng.normal(size=n),
            "noise": rng.normal(size=n),
            "constant": 0.1,
            "code": rng.choice(["", "A", "a", "hot", "x.y"], n),
            "day": rng.choice([2, 10], n),
        }
    )
    log_odds = (pdf["strong"] - 50) / 5 - pdf["weak"] / 2 + 2.5 * (pdf["code"] == "hot")
    return pdf.assign(y=(rng.logistic(size=n) < log_odds).astype(int))


@pytest.fixture(scope="module")
def rows(spark, planted):
    return spark.createDataFrame(pa.Table.from_pandas(planted))


@pytest.fixture(scope="module")
def layout(rows):
    return FeatureLayout.fit(
        rows, ["strong", "weak", "noise", "constant"], ["code", "day"], "y"
    )


@pytest.fixture(scope="module")
def dense(planted):
    features_pdf = planted.drop(columns=["row_id", "y"])
    return pd.get_dummies(features_pdf, columns=["code", "day"], dtype=float)


def test_layout_order_and_scaling_match_dense_matrix(layout, dense):
    features = layout.model_features()
    assert [feature.name for feature in features] == list(dense)
    expected = dense.std(ddof=0).round(12).replace(0, 1)
    assert [feature.divisor for feature in features] == pytest.approx(list(expected))


def test_f_test_ties_complementary_indicators_and_excludes_constants(layout):
    ranked_df = selection.select_top_features(
        selection.f_test_scores(layout), "f_value", 20
    )
    ranking = [
        feature for _, feature in sorted(records(ranked_df.select("rank", "feature")))
    ]
    assert ranking[:2] == ["strong", "code_hot"] and "constant" not in ranking
    assert ranking.index("day_10") == ranking.index("day_2") + 1


def test_importance_selection_uses_mean_or_median_threshold():
    importances = {"a": 0.1, "b": 0.3, "c": 0.0, "d": 0.5, "e": 0.1}
    assert selection.select_by_importance(importances, 3) == ["b", "d"]
    assert selection.select_by_importance(importances, 1) == ["d"]
    assert selection.select_by_importance(importances, None) == ["a", "b", "d", "e"]


def test_overlap_counts_shared_features(spark):
    overlap_df = selection.selection_overlap(
        spark, {"tree": ["b", "a"], "rfe": ["c", "b"]}
    )
    assert records(overlap_df) == [("rfe", "tree", "b,c", "a,b", 1)]
