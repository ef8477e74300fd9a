"""Median and mode imputation of missing values."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, NumericType

from holdshort.cluster import run_concurrently
from holdshort.functions.scalars import finite
from holdshort.operators.categories import unpivot_categories
from holdshort.operators.quantiles import exact_quantiles

FillValues = Mapping[str, float | int | str | None]


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each non-empty string column, breaking ties by the smallest value."""
    counts_df = (
        unpivot_categories(df, columns).groupBy("column_name", "category").count()
    )
    modes_df = counts_df.groupBy("column_name").agg(
        F.expr("min(struct(-count, category)).category")
    )
    return dict(modes_df.collect())


def learn_fill_values(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the median of each numeric column and the mode of each string column (None if empty).

    The median of an integer column is rounded down to preserve the column's type.
    """
    types = {column: df.schema[column].dataType for column in columns}
    numeric_cols = [
        column for column in columns if isinstance(types[column], NumericType)
    ]
    string_cols = [column for column in columns if column not in numeric_cols]
    medians, modes = run_concurrently(
        df.sparkSession,
        [
            lambda: (
                exact_quantiles(df, numeric_cols, [Fraction(1, 2)])
                if numeric_cols
                else {}
            ),
            lambda: compute_modes(df, string_cols) if string_cols else {},
        ],
    )
    fill_values = dict.fromkeys(columns) | modes
    for column, (median,) in medians.items():
        fill_values[column] = (
            math.floor(median) if isinstance(types[column], IntegralType) else median
        )
    return fill_values


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace null, NaN and infinite values with their column's fill value."""
    imputed_cols = {}
    for column, fill_value in fill_values.items():
        data_type = df.schema[column].dataType
        value = finite(column) if isinstance(data_type, FractionalType) else column
        imputed_cols[column] = F.coalesce(value, F.lit(fill_value))
    return df.withColumns(imputed_cols)
