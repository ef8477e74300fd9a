"""Correlations and PCA for hundreds or thousands of dense or sparse features.

One aggregate per feature pair would overload the query planner. Instead, each task computes a
partial band (a block of rows) of the Gram matrix, and a shuffle sums the non-zero cells. The cost
of a sparse row is quadratic only in its number of stored entries. Only the d x d result is
collected and decomposed on the driver.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.functions.scalars import quoted
from holdshort.operators.blocks import to_list_array

# At the default limit, the correlation matrix takes 512 MiB of driver memory.
MAX_FEATURES_SETTING = "spark.holdshort.maxCorrelatedFeatures"
DEFAULT_MAX_FEATURES = 8192

_CELLS_PER_BAND = 2**23
_VALUES_PER_CHUNK = 2**21
# Approximate per-cell speedup of dense matrix multiplication over summing individual products.
_DENSE_SPEEDUP_FACTOR = 100
_ZERO_VARIANCE_TOLERANCE = 1e-9


class SparseMatrix(NamedTuple):
    """Sparse rows storing finite `_values` at distinct `_indices` into `names`; the rest are 0."""

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of_columns(cls, rows: DataFrame, columns: Sequence[str]) -> "SparseMatrix":
        """Build a matrix from `columns`, dropping rows where any of them is null or non-finite."""
        values = f"array({', '.join(f'double({quoted(name)})' for name in columns)}) AS _values"
        other_columns = map(quoted, rows.drop(*columns).columns)
        assembled = rows.selectExpr(
            *other_columns, f"sequence(0, {len(columns) - 1}) AS _indices", values
        )
        return cls(
            assembled.filter("forall(_values, x -> abs(x) < double('inf'))"),
            list(columns),
        )


class _Rescaling(NamedTuple):
    """Per-feature shift and scale that keep sums of products numerically stable.

    Only features stored in every row can be centred without densifying the matrix.
    """

    shift: np.ndarray
    scale: np.ndarray

    def entries(self, indices: pa.Array, values: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the stored entries in COO format: (row, feature, rescaled value) arrays."""
        row = np.repeat(
            np.arange(len(indices)), pc.list_value_length(indices).to_numpy()
        )
        feature = indices.flatten().to_numpy()
        value = values.flatten().to_numpy()
        return row, feature, (value - self.shift[feature]) / self.scale[feature]


def _add_dense(gram: np.ndarray, band: range, row, feature, value) -> None:
    x = np.zeros((row.max(initial=0) + 1, gram.shape[1]))
    x[row, feature] = value
    gram += x[:, band.start : band.stop].T @ x


def _add_sparse(gram: np.ndarray, band: range, row, feature, value) -> None:
    in_band = np.flatnonzero((feature >= band.start) & (feature < band.stop))
    start, end = (
        np.searchsorted(row, row[in_band], side) for side in ("left", "right")
    )
    left = np.repeat(in_band, end - start)
    right = np.arange(len(left)) + np.repeat(end - np.cumsum(end - start), end - start)
    flat_indices = (feature[left] - band.start) * gram.shape[1] + feature[right]
    np.add.at(gram.ravel(), flat_indices, value[left] * value[right])


def _compute_gram_band(
    rows: DataFrame, rescaling: _Rescaling, band: range
) -> np.ndarray:
    """Compute the rows in `band` of the Gram matrix's upper triangle, including the diagonal."""
    d = len(rescaling.shift)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(band), d))
        for batch in batches:
            max_nnz = pc.max(pc.list_value_length(batch["_indices"])).as_py()
            is_dense = _DENSE_SPEEDUP_FACTOR * max_nnz**2 > d**2
            add_fn, values_per_row = (
                (_add_dense, d) if is_dense else (_add_sparse, max_nnz**2 + 1)
            )
            chunk_size = max(1, _VALUES_PER_CHUNK // values_per_row)
            for start in range(0, len(batch), chunk_size):
                add_fn(
                    gram,
                    band,
                    *rescaling.entries(*batch.slice(start, chunk_size).columns),
                )
        flat_indices = np.flatnonzero(np.triu(gram, band.start))
        yield pa.record_batch(
            {"cell": flat_indices, "total": gram.ravel()[flat_indices]}
        )

    partial_sums = rows.select("_indices", "_values").mapInArrow(
        compute_partial_gram, "cell long, total double"
    )
    flat_indices, totals = map(
        np.asarray, partial_sums.groupBy("cell").sum("total").toArrow().columns
    )
    return np.bincount(flat_indices, totals, len(band) * d).reshape(-1, d)


class WideComponents:
    """PCA of the standardised non-constant features, with components in descending variance order.

    Each component's sign is chosen so that its largest-magnitude loading is positive. If all
    features are constant, there are no components and every output table is empty.
    """

    def __init__(self, matrix: SparseMatrix):
        self._rows = matrix.rows
        self._spark = matrix.rows.sparkSession
        d = len(matrix.names)
        if d > int(
            self._spark.conf.get(MAX_FEATURES_SETTING, str(DEFAULT_MAX_FEATURES))
        ):
            raise ValueError(f"Raise {MAX_FEATURES_SETTING} to correlate {d} features.")
        n_rows = max(self._rows.count(), 1)
        n_stored, mean, mins, maxs = self._listed_moments(d)
        is_dense = n_stored == n_rows
        mins, maxs = np.where(
            is_dense, [mins, maxs], [mins.clip(max=0), maxs.clip(min=0)]
        )
        self._varies = mins < maxs
        self._rescaling = _Rescaling(
            mean * is_dense, np.where(self._varies, maxs - mins, 1)
        )
        self._means = (mean * n_stored / n_rows * ~is_dense / self._rescaling.scale)[
            self._varies
        ]
        self.names = [
            name for name, varies in zip(matrix.names, self._varies) if varies
        ]

        gram = np.zeros((d, d))
        band_size = max(1, _CELLS_PER_BAND // max(d, 1))
        for start in range(0, d if self.names else 0, band_size):
            band = range(start, min(start + band_size, d))
            gram[start : band.stop] = _compute_gram_band(
                self._rows, self._rescaling, band
            )
        gram = (gram + np.triu(gram, 1).T)[np.ix_(self._varies, self._varies)]
        covariance = gram / n_rows - np.outer(self._means, self._means)
        sds = np.sqrt(np.diag(covariance))
        self._sample_sds = sds * np.sqrt(n_rows / max(n_rows - 1, 1))
        self.correlation = (covariance / np.outer(sds, sds)).clip(-1, 1)

        eigenvalues, eigenvectors = np.linalg.eigh(self.correlation)
        self.variances = np.where(
            eigenvalues < _ZERO_VARIANCE_TOLERANCE, 0, eigenvalues
        )[::-1]
        self.axes = eigenvectors.T[::-1].copy()
        for axis in self.axes:
            axis *= np.sign(axis[np.abs(axis).round(12).argmax()])

    def components(self) -> DataFrame:
        """Return each component's standard deviation, variance ratio and cumulative ratio."""
        ratios = self.variances / max(len(self.names), 1)
        return create_local_df(
            self._spark,
            zip(
                range(1, len(ratios) + 1),
                np.sqrt(self.variances),
                ratios,
                np.cumsum(ratios),
            ),
            "component int, sd double, variance_share double, cumulative_share double",
        )

    def correlations(self) -> DataFrame:
        """Return the Pearson correlation of every ordered pair of features."""
        pairs = self._by_feature(self.names, "string", self.correlation)
        return pairs.toDF("feature_a", "feature_b", "correlation")

    def loadings(self) -> DataFrame:
        """Return the loading of each feature on each component."""
        component_ids = range(1, len(self.names) + 1)
        return self._by_feature(component_ids, "int", self.axes).toDF(
            "component", "feature", "loading"
        )

    def scores(self, n_components: int = 2) -> DataFrame:
        """Project rows onto the top components as pc1, pc2, ..., keeping non-feature columns.

        Scores are null for components that do not exist.
        """
        scaled_axes = self.axes[:n_components] / self._sample_sds
        weights = np.zeros((len(scaled_axes), len(self._varies)))
        rescaling = self._rescaling
        weights[:, self._varies], offset = scaled_axes, scaled_axes @ self._means

        @F.arrow_udf("array<double>")
        def project(indices: pa.Array, values: pa.Array) -> pa.Array:
            row, feature, value = rescaling.entries(indices, values)
            sums = [
                np.bincount(row, value * axis[feature], len(indices))
                for axis in weights
            ]
            return to_list_array(
                np.full(len(indices), len(sums)), (np.transpose(sums) - offset).ravel()
            )

        rows = self._rows.filter(F.lit(bool(self.names)))
        return rows.withColumn("_scores", project("_indices", "_values")).selectExpr(
            "* EXCEPT (_indices, _values, _scores)",
            *(f"get(_scores, {i}) AS pc{i + 1}" for i in range(n_components)),
        )

    def _listed_moments(self, d: int) -> np.ndarray:
        """Compute the count, mean, minimum and maximum of each feature's stored values."""
        entries = self._rows.selectExpr(
            "inline(arrays_zip(_indices, _values)) AS (feature, x)"
        )
        stats_df = entries.groupBy("feature").agg(
            F.count("x"), F.avg("x"), F.min("x"), F.max("x")
        )
        feature, *columns = map(np.asarray, stats_df.toArrow().columns)
        stats = np.zeros((4, d))
        stats[:, feature] = columns
        return stats

    def _by_feature(
        self, labels: Sequence, label_type: str, matrix: np.ndarray
    ) -> DataFrame:
        """Unpivot a matrix with one column per feature into (label, feature, value) rows."""
        rows = create_local_df(
            self._spark, zip(labels, matrix), f"label {label_type}, x array<double>"
        )
        names = create_local_df(
            self._spark, enumerate(self.names), "place int, feature string"
        )
        cells = rows.selectExpr("label", "posexplode(x) AS (place, value)")
        return cells.join(names, "place").select("label", "feature", "value")
