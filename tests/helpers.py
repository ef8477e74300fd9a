"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdshort.cluster import create_local_df
from holdshort.models.base import TrainingSet
from holdshort.sources import files
from holdshort.sources.deliveries import HEADER
from holdshort.sources.tables import SCHEMAS


def get_data_dir(scale: str) -> str:
    """Return the flight data directory for a scale factor, such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def records(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as plain tuples."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow.columns)))


def _sort_key(record: Sequence) -> tuple:
    non_floats = [repr(value) for value in record if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5e}" for value in record if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10) or (a != a and b != b)
    return a == b


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = sorted(records(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.column_names
    assert_rows(actual, records(expected))


def get_scan_metrics(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of files and rows its scan reads before row filtering."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return [metrics.apply(name).value() for name in ("numFiles", "numOutputRows")]


def auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels == 1].mean() - (labels.sum() + 1) / 2) / (labels == 0).sum()


def compute_naive_bayes_scores(
    train: pd.DataFrame, labels: pd.Series, test: pd.DataFrame, smoothing: float
) -> pd.Series:
    """Compute the probability of label 1 with a reference Gaussian naive Bayes implementation."""
    log_weights = []
    for _, group in train.groupby(labels):
        variance = group.var(ddof=0) + smoothing * train.var(ddof=0).max()
        terms = (test - group.mean()) ** 2 / variance + np.log(variance)
        log_weights.append(np.log(len(group)) - terms.sum(axis=1) / 2)
    return np.exp(log_weights[1] - np.logaddexp(*log_weights))


def weighted_f1(labels: pd.Series, predictions: pd.Series) -> float:
    """Compute the mean of the per-class F1 scores, weighted by support."""
    class_masks = [(labels == label, predictions == label) for label in (0, 1)]
    return sum(
        a.mean() * 2 * (a & b).sum() / (a.sum() + b.sum()) for a, b in class_masks
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Override a Spark config value for the duration of the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def training_set(spark: SparkSession, x: np.ndarray, y: np.ndarray) -> TrainingSet:
    """Build a five-fold training set with features x0, x1, ... and zero-based row IDs."""
    features = {f"x{i}": column for i, column in enumerate(x.T)}
    table = pa.table({"row_id": np.arange(len(y)), "y": y.astype(np.int32), **features})
    return TrainingSet.of(spark.createDataFrame(table), list(features), "row_id", "y")


def make_concentric_rings(n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate two concentric rings that are not linearly separable."""
    rng = np.random.default_rng(0)
    y = np.arange(n_samples) % 2
    angle = rng.uniform(0, 2 * np.pi, n_samples)
    radius = 1 + y + rng.normal(0, 0.1, n_samples)
    return np.column_stack([radius * np.cos(angle), radius * np.sin(angle)]), y


def to_pandas_by_row_id(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a table to pandas, indexed and sorted by row_id."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return arrow.to_pandas().set_index("row_id").sort_index()


def make_table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a flight table from dicts keyed by column name; omitted columns are null."""
    columns = [column.split()[0] for column in SCHEMAS[name].split(",")]
    return create_local_df(
        spark, [[row.get(c) for c in columns] for row in rows], SCHEMAS[name]
    )


def write_delivery(path: Path, lines: Iterable[str], line_end: str = "\n") -> None:
    """Write a CSV file with the standard header and the given raw lines."""
    path.write_bytes("".join(line + line_end for line in [HEADER, *lines]).encode())


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(folder_name: str, after: bool = False):
    """Simulate a crash just before, or just after, a version is committed to `folder_name`."""
    create_text = files.create_text

    def create_text_or_crash(spark: SparkSession, path: str, text: str) -> None:
        is_target = f"/{folder_name}/_versions/" in path
        if after or not is_target:
            create_text(spark, path, text)
        if is_target:
            raise Stopped

    with patch.object(files, "create_text", create_text_or_crash):
        yield
