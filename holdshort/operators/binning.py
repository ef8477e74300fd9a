"""Discretise numeric columns into labelled bins."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.functions.scalars import bin_index
from holdshort.operators.quantiles import Distributions, value_counts

MAX_KMEANS_STEPS = 100


@dataclass(frozen=True)
class Binning:
    """Labelled bins for one column. Missing values are not assigned a bin.

    `edges` has one more entry than `labels`. Only the inner edges determine the bin, so
    out-of-range values fall into the first or last bin.
    """

    column: str
    labels: Sequence[str]
    edges: Sequence[float]
    on_edge_goes_up: bool = True
    centres: Sequence[float] = ()

    @classmethod
    def fixed(
        cls, column: str, labels: Sequence[str], upper_limits: Sequence[float]
    ) -> "Binning":
        """Create bins with the given inclusive upper limits; the last bin is unbounded."""
        return cls(
            column, labels, (-math.inf, *upper_limits, math.inf), on_edge_goes_up=False
        )

    def label(self) -> Column:
        """Return the bin label for each value."""
        return self._pick(self.labels, "string")

    def described(self) -> Column:
        """Return a struct of the bin's 1-based number, label, edges and, for k-means, centre."""
        return F.struct(
            self._pick(range(1, len(self.labels) + 1), "int").alias("bin"),
            self.label().alias("bin_label"),
            self._pick(self.edges[:-1], "double").alias("lower_edge"),
            self._pick(self.edges[1:], "double").alias("upper_edge"),
            self._pick(self.centres, "double").alias("centre"),
        )

    def _pick(self, bin_values: Sequence, data_type: str) -> Column:
        if not self.edges or not bin_values:
            return F.lit(None).cast(data_type)
        index = bin_index(self.column, self.edges[1:-1], self.on_edge_goes_up)
        return F.get(F.lit(list(bin_values)), index)


class BinLearner:
    """Fits any number of binnings from value counts computed in a single scan."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._distributions = Distributions(checkpoint(value_counts(rows, columns)))

    def equal_width(self, column: str, labels: Sequence[str]) -> Binning:
        """Fit equal-width bins between the column's minimum and maximum."""
        if column not in self._distributions:
            return Binning(column, labels, ())
        low, high = self._distributions.bounds(column)
        k = len(labels)
        return Binning(
            column, labels, [*(low + i * (high - low) / k for i in range(k)), high]
        )

    def equal_frequency(self, column: str, labels: Sequence[str]) -> Binning:
        """Fit bins at exact quantiles. Tied values share a bin, so some bins may be empty."""
        k = len(labels)
        edges = self._distributions.quantiles([Fraction(i, k) for i in range(k + 1)])
        return Binning(column, labels, edges.get(column, ()))

    def kmeans(self, specs: Sequence[tuple[str, Sequence[str]]]) -> list[Binning]:
        """Fit one k-means binning per (column, labels), initialised from quantiles for determinism.

        Lloyd iterations are exact. Bin means are computed from the histograms, so another Spark
        job runs only when an edge moves into a histogram bucket with multiple distinct values.
        """
        centres = [
            self._starting_centres(column, len(labels)) for column, labels in specs
        ]
        for _ in range(MAX_KMEANS_STEPS):
            cut_points = defaultdict(list)
            for (column, _), current in zip(specs, centres):
                if current:
                    cut_points[column] += _compute_edges_from_centres(current)
            self._distributions.cut_at(cut_points)
            new_centres = [
                self._lloyd_step(c, current) for (c, _), current in zip(specs, centres)
            ]
            if new_centres == centres:
                break
            centres = new_centres
        return [
            Binning(
                column,
                labels,
                _compute_edges_from_centres(final) if final else (),
                centres=final,
            )
            for (column, labels), final in zip(specs, centres)
        ]

    def _starting_centres(self, column: str, k: int) -> list[float]:
        probabilities = [Fraction(2 * i + 1, 2 * k) for i in range(k)]
        return self._distributions.quantiles(probabilities).get(column, [])

    def _lloyd_step(self, column: str, centres: list[float]) -> list[float]:
        new_centres = []
        for centre, (low, high) in zip(
            centres, pairwise(_compute_edges_from_centres(centres))
        ):
            mean = self._distributions.mean_between(column, low, high)
            new_centres.append(centre if mean is None else mean)
        return sorted(new_centres)


def _compute_edges_from_centres(centres: Sequence[float]) -> list[float]:
    return [-math.inf, *((a + b) / 2 for a, b in pairwise(centres)), math.inf]
