"""Exact quantiles without sorting a column or collecting its values.

Spark's `percentile` buffers every distinct value in one task. This module builds a bounded-size
histogram instead, then iteratively refines only the buckets that contain a target rank. Columns
of minutes or small integers need only the first pass.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.functions.scalars import finite

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# Buckets per factor of e in the initial histogram, and sub-buckets per bucket when refining.
_RESOLUTION = 4096
# Magnitudes are capped at e^20, which limits the initial histogram to 164,000 buckets per column.
_INITIAL_BUCKET_SQL = (
    f"floor(signum(value) * least(log1p(abs(value)), 20) * {_RESOLUTION})"
)


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one (column_name, value, n = 1) row per finite value, retaining `keep` columns."""
    cleaned_df = df.select(*keep, *[finite(column).alias(column) for column in columns])
    unpivoted_df = cleaned_df.unpivot(list(keep), list(columns), "column_name", "value")
    return unpivoted_df.where("value IS NOT NULL").selectExpr("*", "1L AS n")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one (column_name, value, n) row per distinct finite value in each column."""
    return (
        unpivot_finite_values(df, columns)
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
    )


class Distributions:
    """Exact order statistics for the columns in a (column_name, value, n) DataFrame.

    Columns with no values are omitted and have no statistics; check membership with `in`.
    """

    def __init__(self, values: DataFrame):
        self._values = values
        self._bars = _collect_histograms(
            values.withColumn("bar", F.expr(_INITIAL_BUCKET_SQL))
        )

    def __contains__(self, column: str) -> bool:
        return column in self._bars

    def count(self, column: str) -> int:
        """Return the number of values in the column."""
        return int(self._bars[column]["n"].sum())

    def bounds(self, column: str) -> tuple[float, float]:
        """Return the column's minimum and maximum."""
        buckets = self._bars[column]
        return float(buckets["low"].iat[0]), float(buckets["high"].iat[-1])

    def mean(self, column: str) -> float:
        """Return the column's mean, with no rounding error if the column is constant."""
        return self.mean_between(column, -math.inf, math.inf)

    def mean_between(self, column: str, low: float, high: float) -> float | None:
        """Return the mean of the values in [low, high). Call `cut_at` with both bounds first."""
        buckets = self._bars[column]
        start, end = np.searchsorted(buckets["low"].to_numpy(), [low, high])
        if start >= end:
            return None
        mean = (
            buckets["total"].to_numpy()[start:end].sum()
            / buckets["n"].to_numpy()[start:end].sum()
        )
        return float(
            np.clip(mean, buckets["low"].iat[start], buckets["high"].iat[end - 1])
        )

    def quantiles(self, probabilities: Sequence[Fraction]) -> dict[str, list[float]]:
        """Return each column's quantiles, linearly interpolated at sorted position (n - 1) * p."""
        positions_by_column = {
            column: [(self.count(column) - 1) * Fraction(p) for p in probabilities]
            for column in self._bars
        }
        ranks = {
            column: [
                round_fn(pos)
                for pos in positions
                for round_fn in (math.floor, math.ceil)
            ]
            for column, positions in positions_by_column.items()
        }
        while self._refine(
            {column: self._bars_at(column, ranks[column]) for column in ranks}
        ):
            pass
        return {
            column: [self._value_at(column, pos) for pos in positions]
            for column, positions in positions_by_column.items()
        }

    def cut_at(self, edges: Mapping[str, Iterable[float]]) -> None:
        """Refine the histograms until no bucket has values on both sides of an edge."""

        def find_buckets_to_split(column: str) -> pd.DataFrame:
            buckets = self._bars[column]
            splits = sorted(edges[column])
            low_idx = np.searchsorted(splits, buckets["low"], side="right")
            return buckets[
                low_idx < np.searchsorted(splits, buckets["high"], side="right")
            ]

        while self._refine({column: find_buckets_to_split(column) for column in edges}):
            pass

    def _bars_at(self, column: str, ranks: Sequence[int]) -> pd.DataFrame:
        buckets = self._bars[column]
        return buckets.iloc[np.searchsorted(buckets["n"].cumsum(), ranks, side="right")]

    def _value_at(self, column: str, position: Fraction) -> float:
        lower, upper = self._bars_at(
            column, [math.floor(position), math.ceil(position)]
        )["low"]
        return lower + float(position % 1) * (upper - lower)

    def _refine(self, target_buckets: Mapping[str, pd.DataFrame]) -> bool:
        """Split target buckets with multiple distinct values and return whether any were split."""
        splittable = {
            column: buckets[buckets["low"] < buckets["high"]].drop_duplicates("low")
            for column, buckets in target_buckets.items()
            if len(buckets)
        }
        ranges = [
            (column, low, high)
            for column, buckets in splittable.items()
            for low, high in zip(buckets["low"], buckets["high"])
        ]
        if not ranges:
            return False
        schema = "column_name string, span_low double, span_high double"
        ranges_df = create_local_df(self._values.sparkSession, ranges, schema)
        sub_bucket_sql = (
            f"floor((value - span_low) / (span_high - span_low) * {_RESOLUTION})"
        )
        # Each range lies in one initial bucket, so a semi join on its ID cheaply prunes most rows.
        bucket_ids_df = ranges_df.selectExpr("span_low AS value").selectExpr(
            f"{_INITIAL_BUCKET_SQL} AS _bar"
        )
        refined = _collect_histograms(
            self._values.join(
                F.broadcast(bucket_ids_df),
                F.expr(f"{_INITIAL_BUCKET_SQL} = _bar"),
                "semi",
            )
            .join(F.broadcast(ranges_df), "column_name")
            .where("value BETWEEN span_low AND span_high")
            .withColumn("bar", F.expr(f"struct(span_low, {sub_bucket_sql})"))
        )
        for column, buckets in refined.items():
            merged = pd.concat(
                [self._bars[column].drop(splittable[column].index), buckets]
            )
            self._bars[column] = merged.sort_values("low", ignore_index=True)
        return bool(refined)


def _collect_histograms(values: DataFrame) -> dict[str, pd.DataFrame]:
    buckets_df = values.groupBy("column_name", "bar").agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(n) AS n"),
        F.expr("sum(n * value) AS total"),
    )
    buckets_pdf = buckets_df.drop("bar").toArrow().to_pandas()
    return {
        column: buckets.drop(columns="column_name").sort_values(
            "low", ignore_index=True
        )
        for column, buckets in buckets_pdf.groupby("column_name")
    }


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Return the interpolated quantiles of each column that has finite values."""
    return Distributions(unpivot_finite_values(df, columns)).quantiles(probabilities)
