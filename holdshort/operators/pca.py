"""Principal component analysis (PCA) of standardised columns.

One aggregation yields the correlation matrix; only that d x d matrix is decomposed on the driver.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.functions.scalars import is_finite, quoted, sql_double


class PrincipalComponents:
    """PCA of the rows where all `columns` are finite, ordered by descending explained variance.

    Each component's sign is chosen so that its largest-magnitude loading is positive. If any
    column is constant there are no components, and all outputs are empty.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows = rows.filter(is_finite(*columns))
        self._columns = list(columns)
        d = len(columns)
        moments = self._rows.agg(
            *[F.avg(column) for column in columns],
            *[F.covar_samp(a, b) for a, b in combinations_with_replacement(columns, 2)],
        ).first()
        moments = np.array(moments, dtype=float)
        covariance = np.zeros((d, d))
        covariance[np.triu_indices(d)] = moments[d:]
        self._means = moments[:d]
        self._sds = np.sqrt(np.diag(covariance))

        self._exist = bool((self._sds > 0).all())
        correlation = (
            covariance / np.outer(self._sds, self._sds) if self._exist else np.eye(d)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(correlation, UPLO="U")
        self._variances = eigenvalues[::-1].clip(min=0)
        loadings = eigenvectors.T[::-1]
        max_abs_idx = np.abs(loadings).round(12).argmax(axis=1)
        self._loadings = (
            loadings * np.sign(loadings[np.arange(d), max_abs_idx])[:, None]
        )

    def components(self) -> DataFrame:
        """Return the explained variance, loading and contribution per component and column."""
        sds = np.sqrt(self._variances)
        var_ratios = self._variances / len(self._columns)
        records = [
            (i + 1, column, sds[i], var_ratios[i], var_ratios[: i + 1].sum(), loading)
            for i, loadings in enumerate(self._loadings)
            for column, loading in zip(self._columns, loadings)
        ]
        return create_local_df(
            self._rows.sparkSession,
            records if self._exist else [],
            "component int, column_name string, sd double, variance_share double,"
            " cumulative_share double, loading double",
        ).selectExpr(
            "*", "loading * sd AS coordinate", "100 * loading * loading AS contribution"
        )

    def scores(self) -> DataFrame:
        """Project the rows onto the components, adding score columns pc1, pc2, etc."""
        z_score_exprs = [
            f"({quoted(column)} - {sql_double(mean)}) / {sql_double(sd)}"
            for column, mean, sd in zip(self._columns, self._means, self._sds)
        ]
        projection_exprs = [
            " + ".join(
                f"{z} * {sql_double(w)}" for z, w in zip(z_score_exprs, loadings)
            )
            + f" AS pc{component}"
            for component, loadings in enumerate(self._loadings, start=1)
        ]
        return self._rows.filter(F.lit(self._exist)).selectExpr("*", *projection_exprs)


def compute_class_ellipses(
    rows: DataFrame, group_column: str, x: str, y: str, coverage: float = 0.95
) -> DataFrame:
    """Compute the centroid, covariance and bivariate normal ellipse of (x, y) for each group.

    `angle` is the direction of the major axis, measured from x towards y, in (-pi/2, pi/2].
    """
    var_x = quoted(f"var_{x}")
    var_y = quoted(f"var_{y}")
    # Twice the quantile of F(2, n - 1), which has a closed form.
    radius_squared = (
        f"(n - 1) * expm1(try_divide(-2 * log1p(-{sql_double(coverage)}), n - 1))"
    )
    half_trace = f"({var_x} + {var_y}) / 2"
    half_eigengap = f"hypot(({var_x} - {var_y}) / 2, covariance)"
    return (
        rows.dropna(subset=group_column)
        .groupBy(group_column)
        .agg(
            F.count("*").alias("n"),
            *[F.avg(axis).alias(f"mean_{axis}") for axis in (x, y)],
            *[F.var_samp(axis).alias(f"var_{axis}") for axis in (x, y)],
            F.covar_samp(x, y).alias("covariance"),
        )
        .selectExpr(
            "*",
            f"sqrt({radius_squared} * ({half_trace} + {half_eigengap})) AS semi_major",
            f"sqrt({radius_squared} * greatest({half_trace} - {half_eigengap}, 0)) AS semi_minor",
            f"atan2(2 * covariance, {var_x} - {var_y}) / 2 AS angle",
        )
    )
