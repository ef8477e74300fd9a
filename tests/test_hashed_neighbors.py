"""Test random-projection nearest-neighbour search against brute force in NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors

from holdshort.cli import main
from holdshort.cluster import create_local_df
from holdshort.sources.files import list_names
from holdshort.sources.versions import VersionedFolder
from tests.helpers import assert_rows, records

SCHEMA = "id long, vector array<double>"


def table(spark, vectors):
    return create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)


def make_skewed_vectors(n, seed):
    """Generate 200-D vectors from 8 latent factors, far from zero, a third tightly clustered."""
    factors = np.random.default_rng(seed).normal(size=(n, 8))
    factors[: n // 3] = 1 + factors[: n // 3] / 1000
    return 1e4 + factors @ np.random.default_rng(0).normal(size=(8, 200))


def test_similar_command_accepts_dense_and_sparse_ml_vectors(spark, tmp_path):
    rows = [("a", Vectors.dense(0, 0, 12)), ("b", Vectors.sparse(3, {0: 3, 1: 4}))]
    spark.createDataFrame(rows, ["name", "x"]).write.parquet(f"{tmp_path}/rows")
    options = "--id", "name", "--vector", "x", "--dimensions", "3"
    main(["similar", f"{tmp_path}/rows", f"{tmp_path}/out", *options])
    output = VersionedFolder(spark, tmp_path / "out").latest()
    expected = [
        ("a", 1, "a", 0.0),
        ("a", 2, "b", 13.0),
        ("b", 1, "b", 0.0),
        ("b", 2, "a", 13.0),
    ]
    assert_rows(output.read("neighbors"), expected)
    assert records(output.read("recall")) == [(1, 2, 1.0, 0.0)]
