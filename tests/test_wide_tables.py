"""Tests for PCA on tables with hundreds of features, checked against a dense NumPy reference."""

import numpy as np
import pandas as pd
import pytest
from holdshort.jobs.components import decompose_flights, run_table_pca
from holdshort.operators import wide_pca
from holdshort.operators.wide_pca import SparseMatrix, WideComponents
from holdshort.plans import features_sql
from tests.helpers import to_pandas_by_row_id, records, run_sql


def load_dense_matrix(sql, data_dir):
    entries = run_sql(sql, data_dir).to_pandas()
    return entries.pivot(
        index=entries.columns[0], columns="feature", values="value"
    ).fillna(0)


@pytest.fixture(scope="module")
def one_hot(data_dir):
    return load_dense_matrix(features_sql.ONE_HOT_FEATURES, data_dir)


def test_pca_on_one_hot_features_matches_numpy(
    spark, flights, one_hot, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide_pca, "_CELLS_PER_BAND", 50_000)
    run = decompose_flights(spark, flights, str(tmp_path))
    feature_names = one_hot.columns

    def read_matrix(table_name):
        entries = run.read(table_name).toArrow().to_pandas()
        return (
            entries.set_index(list(entries.columns[:2]))
            .squeeze()
            .unstack()[feature_names]
        )

    correlation = np.corrcoef(one_hot.to_numpy().T)
    assert len(feature_names) ** 2 > 50_000
    np.testing.assert_allclose(
        read_matrix("correlations").loc[feature_names], correlation, atol=1e-12
    )
    components = run.read("components").orderBy("component").toPandas()
    variances = components.sd.to_numpy() ** 2
    loadings = read_matrix("loadings").to_numpy()
    np.testing.assert_allclose(
        variances, np.linalg.eigvalsh(correlation)[::-1], atol=1e-9
    )
    np.testing.assert_allclose(
        components.cumulative_share, variances.cumsum() / len(feature_names)
    )
    np.testing.assert_allclose(
        loadings.T * variances @ loadings, correlation, atol=1e-9
    )
    scores = to_pandas_by_row_id(run.read("scores"))
    standardised = ((one_hot - one_hot.mean()) / one_hot.std()).to_numpy()
    np.testing.assert_allclose(
        scores[["pc1", "pc2"]], standardised @ loadings[:2].T, atol=1e-9
    )
    assert (
        set(scores.delay_status) == {"Delayed", "On Time"}
        and (variances[-4:] == 0).all()
    )


def test_pca_handles_dotted_column_names_and_extreme_scales_and_offsets(
    spark, monkeypatch
):
    monkeypatch.setattr(wide_pca, "_CELLS_PER_BAND", 8000)
    x = np.random.default_rng(0).normal(size=(300, 120)).cumsum(axis=1)
    pdf = pd.DataFrame(
        x * np.logspace(-200, 200, 120), columns=[f"x.{i}" for i in range(120)]
    )
    pdf["x.0"], pdf["constant"] = 1e9 + x[:, 0], 0.1
    pdf.loc[0, "x.5"] = np.inf
    pca = WideComponents(SparseMatrix.of_columns(spark.createDataFrame(pdf), list(pdf)))
    assert pca.names == list(pdf)[:-1] and pca.scores().count() == 299
    np.testing.assert_allclose(pca.correlation, np.corrcoef(x[1:].T), atol=1e-7)


@pytest.mark.parametrize(("n_rows", "n_components"), [(0, 0), (1, 0), (3, 1)])
def test_pca_handles_tiny_tables_and_constant_columns(
    spark, tmp_path, n_rows, n_components
):
    df = spark.range(n_rows).selectExpr("id", "id AS x", "7 AS y")
    run = run_table_pca(df, str(tmp_path), ["x", "y"])
    assert [run.read(name).count() for name in ("components", "loadings")] == [
        n_components
    ] * 2
    expected = [(i, pytest.approx(i - 1), None) for i in range(3 * n_components)]
    assert sorted(records(run.read("scores"))) == expected
