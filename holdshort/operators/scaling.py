"""Standardising and scaling numeric columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import finite

# Round divisors to 12 significant digits. Later digits depend on summation order and would make
# tie-breaking between neighbours or splits non-deterministic across runs.
DIVISOR_FORMAT = "%.11e"


class ColumnStats(NamedTuple):
    """A column's mean and standard deviations; each is None if there are too few values."""

    mean: float | None
    sample_sd: float | None
    population_sd: float | None

    def zscore(self, column: str, population: bool = False) -> Column:
        """Return the z-score, or null for a missing value or a constant column."""
        sd = self.population_sd if population else self.sample_sd
        return (finite(column) - self.mean) / sd if sd else F.lit(None).cast("double")

    @property
    def unit_variance_divisor(self) -> float:
        """The divisor that scales to unit population variance, or 1 for a constant column."""
        return float(DIVISOR_FORMAT % (self.population_sd or 1))


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the mean and standard deviations of each column's finite values in a single scan."""
    values = map(finite, columns)
    stats_df = df.agg(
        *[F.struct(F.avg(v), F.stddev_samp(v), F.stddev_pop(v)) for v in values]
    )
    return {
        column: ColumnStats(*stats) for column, stats in zip(columns, stats_df.first())
    }
