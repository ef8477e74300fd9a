"""Descriptive statistics and distribution plot data for numeric columns."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df, task_count
from holdshort.functions.probability import (
    flush_to_zero,
    normal_density,
    normal_quantile,
)
from holdshort.functions.scalars import quoted, sql_double
from holdshort.operators.ordering import OrderedGroups
from holdshort.operators.quantiles import (
    QUARTILES,
    Distributions,
    unpivot_finite_values,
)

MIN_DENSITY = 1e-12

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_BELOW_FENCE = "value < q1 - 1.5D * (q3 - q1)"
_ABOVE_FENCE = "value > q3 + 1.5D * (q3 - q1)"


class NumericProfile:
    """Statistics for numeric columns, derived from value counts computed in a single scan.

    Null and non-finite values are excluded per column. Undefined statistics are null.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], label: str):
        self._rows = rows
        self._columns = list(columns)
        self._spark = rows.sparkSession
        self._counts = checkpoint(
            unpivot_finite_values(rows, columns, keep=[label])
            .groupBy("column_name", "value")
            .agg(
                F.expr("count(*) AS n"),
                F.expr(f"count_if({quoted(label)} = 0) AS n_negative"),
                F.expr(f"count_if({quoted(label)} = 1) AS n_positive"),
            )
        )
        self._distributions = dists = Distributions(self._counts)
        quartiles = dists.quantiles(QUARTILES)
        self._landmarks = create_local_df(
            self._spark,
            [
                (
                    (c, dists.count(c), dists.mean(c), *dists.bounds(c), *quartiles[c])
                    if c in dists
                    else (c, 0, *[None] * 6)
                )
                for c in columns
            ],
            "column_name string, total bigint, mean double, low double, high double,"
            " q1 double, median double, q3 double",
        )

    def summary(self) -> DataFrame:
        """Return summary statistics, using sample variance and Pearson (non-excess) kurtosis."""
        return self._per_column(
            "max_by(value, struct(n, -value)) AS mode",
            "sum(n * abs(value - mean)) AS absolute_deviations",
            *[f"sum(n * pow(value - mean, {k})) / sum(n) AS m{k}" for k in (2, 3, 4)],
        ).selectExpr(
            "column_name",
            "total AS n",
            "mean",
            "median",
            "mode",
            "high - low AS value_range",
            "q3 - q1 AS iqr",
            "try_divide(m2 * total, total - 1) AS variance",
            "sqrt(variance) AS sd",
            "try_divide(absolute_deviations, total) AS mean_abs_dev",
            "try_divide(sd, mean) AS cv",
            "try_divide(m3, pow(m2, 1.5D)) AS skewness",
            "try_divide(m4, m2 * m2) AS kurtosis",
        )

    def boxplot(self) -> DataFrame:
        """Return quartiles, whiskers and outlier counts, using Tukey's 1.5 IQR fences."""
        inlier_filter = f"FILTER (WHERE NOT ({_BELOW_FENCE} OR {_ABOVE_FENCE}))"
        return self._per_column(
            f"min(value) {inlier_filter} AS whisker_low",
            f"max(value) {inlier_filter} AS whisker_high",
            f"sum(n) FILTER (WHERE {_BELOW_FENCE}) AS below",
            f"sum(n) FILTER (WHERE {_ABOVE_FENCE}) AS above",
        ).selectExpr(
            "column_name",
            "total AS n",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "nvl(below, 0) AS n_below",
            "nvl(above, 0) AS n_above",
        )

    def outliers(self, id_column: str) -> DataFrame:
        """Return every value outside the boxplot fences, with its row ID."""
        values_df = unpivot_finite_values(self._rows, self._columns, keep=[id_column])
        outliers_df = self._with_landmarks(values_df).filter(
            f"{_BELOW_FENCE} OR {_ABOVE_FENCE}"
        )
        return outliers_df.select(id_column, "column_name", "value")

    def histogram(self, n_bins: int = 30) -> DataFrame:
        """Return per-class counts in equal-width bins from min to max, including empty bins.

        A value on an inner edge falls in the upper bin. A constant column has a single bin.
        """
        edge_records = []
        for column in filter(self._distributions.__contains__, self._columns):
            low, high = self._distributions.bounds(column)
            inner_edges = [
                low + i * (high - low) / n_bins for i in range(1, n_bins) if low < high
            ]
            edge_records.append((column, [low, *inner_edges, high]))
        edges_df = create_local_df(
            self._spark, edge_records, "column_name string, edges array<double>"
        )

        bin_sql = (
            "least(size(filter(edges, edge -> edge <= value)), size(edges) - 1) AS bin"
        )
        bin_counts_df = (
            self._counts.join(F.broadcast(edges_df), "column_name")
            .groupBy("column_name", F.expr(bin_sql))
            .agg(
                *[F.sum(name).alias(name) for name in ("n_negative", "n_positive", "n")]
            )
        )
        bins_df = self._with_landmarks(edges_df).selectExpr(
            "*", "explode(sequence(1, size(edges) - 1)) AS bin"
        )
        return bins_df.join(bin_counts_df, ["column_name", "bin"], "left").selectExpr(
            "column_name",
            "bin",
            "edges[bin - 1] AS lower_edge",
            "edges[bin] AS upper_edge",
            "nvl(n_negative, 0) AS n_negative",
            "nvl(n_positive, 0) AS n_positive",
            "nvl(n, 0) AS n_all",
            f"try_divide(n_all, (high - low) / {n_bins} * total) AS density",
        )

    def density_curves(self, n_points: int = 512) -> DataFrame:
        """Return a Gaussian KDE with Silverman's bandwidth, alongside the fitted normal density.

        Each distinct value contributes to the grid points within the kernel cutoff, and these terms
        are aggregated map-side. Columns with fewer than two distinct values are omitted.
        """
        last_idx = n_points - 1
        params_df = (
            self._per_column("sum(n * pow(value - mean, 2)) AS squares")
            .filter("low < high")
            .selectExpr(
                "column_name",
                "total",
                "mean",
                "low",
                "high - low AS span",
                "sqrt(squares / (total - 1)) AS sd",
                "0.9D * IF(q3 > q1, least(sd, (q3 - q1) / 1.34D), sd) * pow(total, -0.2D)"
                " AS bandwidth",
            )
        )
        params_df = F.broadcast(checkpoint(params_df))
        x = f"low + point_no * span / {last_idx}"
        cutoff = f"{_KERNEL_CUTOFF} * bandwidth"
        first_point = (
            f"int(floor(greatest((value - {cutoff} - low) / span, 0) * {last_idx}))"
        )
        last_point = (
            f"int(ceil(least((value + {cutoff} - low) / span, 1) * {last_idx}))"
        )
        kernel_sums_df = (
            self._counts.repartition(task_count(self._spark), "value")
            .join(params_df, "column_name")
            .selectExpr(
                "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
            )
            .groupBy("column_name", "point_no")
            .agg(
                F.expr(
                    f"sum(n * {normal_density(x, 'value', 'bandwidth')}) AS kernel_sum"
                )
            )
        )
        grid_df = params_df.selectExpr(
            "*", f"explode(sequence(0, {last_idx})) AS point_no"
        )
        return grid_df.join(
            kernel_sums_df, ["column_name", "point_no"], "left"
        ).selectExpr(
            "column_name",
            "point_no",
            f"{x} AS x",
            "bandwidth",
            f"{flush_to_zero('nvl(kernel_sum, 0) / total', MIN_DENSITY)} AS kernel_density",
            f"{flush_to_zero(normal_density(x, 'mean', 'sd'), MIN_DENSITY)} AS normal_density",
        )

    def qq_points(self) -> DataFrame:
        """Return each distinct value with the normal quantiles of its first and last rank.

        The Q-Q reference line passes through the quartiles; normally distributed data lies on it.
        """

        def rank_to_z_score(rank: str) -> str:
            return normal_quantile(
                f"IF(total <= 10, ({rank} - 0.375D) / (total + 0.25D), ({rank} - 0.5D) / total)"
            )

        ordered_groups = OrderedGroups(["column_name"], "value")
        counts_df = ordered_groups.split(
            self._counts.select("column_name", "value", "n")
        )
        ranked_df = ordered_groups.running_totals(counts_df, ["n"]).selectExpr(
            "column_name",
            "value",
            "running_n - n + 1 AS first_rank",
            "running_n AS last_rank",
        )
        return self._with_landmarks(ranked_df).selectExpr(
            *ranked_df.columns,
            f"{rank_to_z_score('first_rank')} AS z_first",
            f"{rank_to_z_score('last_rank')} AS z_last",
            f"(q3 - q1) / {sql_double(2 * NormalDist().inv_cdf(0.75))} AS line_slope",
            "(q1 + q3) / 2 AS line_intercept",
        )

    def _with_landmarks(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self._landmarks), "column_name")

    def _per_column(self, *agg_exprs: str) -> DataFrame:
        """Aggregate each column's value counts and join the result to its precomputed stats."""
        grouped = self._with_landmarks(self._counts).groupBy("column_name")
        return self._landmarks.join(
            grouped.agg(*map(F.expr, agg_exprs)), "column_name", "left"
        )
