import math

import numpy as np
import pytest

from holdshort.cluster import create_local_df
from holdshort.operators.embedding import neighbor_embedding
from holdshort.operators.pca import compute_class_ellipses
from holdshort.plans.profile_sql import FINITE_FLIGHTS
from holdshort.sources.tables import NUMERIC_COLUMNS
from tests.helpers import to_pandas_by_row_id, records, run_sql

COLUMNS = list(NUMERIC_COLUMNS)


@pytest.fixture(scope="module")
def points(data_dir):
    return to_pandas_by_row_id(run_sql(FINITE_FLIGHTS, data_dir))[COLUMNS].dropna()


@pytest.fixture(scope="module")
def standardised(points):
    return ((points - points.mean()) / points.std()).to_numpy()


def test_single_point_class_has_centroid_but_no_ellipse(spark):
    df = create_local_df(
        spark, [("a", 1.0, 2.0), (None, 0.0, 0.0)], "g string, x double, y double"
    )
    assert records(compute_class_ellipses(df, "g", "x", "y")) == [
        ("a", 1, 1.0, 2.0, *[None] * 6)
    ]


def compute_neighbor_recall(original: np.ndarray, embedding: np.ndarray) -> float:
    """Return the mean fraction of each point's 15 nearest neighbors preserved in the embedding."""
    original_neighbors, embedded_neighbors = (
        np.linalg.norm(x[:, None] - x, axis=2).argsort(axis=1)[:, 1:16]
        for x in (original, embedding)
    )
    return np.mean(
        [
            len(set(a) & set(b)) / 15
            for a, b in zip(original_neighbors, embedded_neighbors)
        ]
    )


def test_embedding_preserves_neighbors_better_than_linear_projection(spark):
    x = np.random.default_rng(0).uniform(size=(1500, 3)) * [3, 2, 1]
    df = create_local_df(
        spark, zip(range(len(x)), *x.T), "row_id long, a double, b double, c double"
    )
    embedding = to_pandas_by_row_id(neighbor_embedding(df, ["a", "b", "c"], "row_id"))[
        ["x", "y"]
    ].to_numpy()
    assert (
        compute_neighbor_recall(x, embedding)
        > compute_neighbor_recall(x, x[:, :2]) + 0.15
    )
