"""Basic table profiling: column summaries, class balance and row samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import DEFAULT_SEED, finite, is_binary, seeded_hash
from holdshort.operators.ordering import top


def table_overview(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its data type and exact missing and distinct counts.

    NaN and infinite values count as missing.
    """
    return _summarize_columns(df, columns, count_distinct=True)


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `table_overview` without the distinct counts, which avoids shuffling the rows."""
    return _summarize_columns(df, columns, count_distinct=False)


def _summarize_columns(
    df: DataFrame, columns: Sequence[str], count_distinct: bool
) -> DataFrame:
    dtypes = dict(df.dtypes)

    def build_summary(ordinal: int, column: str) -> Column:
        value = (
            finite(column) if dtypes[column] in ("double", "float") else F.col(column)
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(ordinal).alias("column_no"),
            F.lit(dtypes[column]).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_missing"),
            *([F.count_distinct(value).alias("n_distinct")] if count_distinct else []),
        )

    summaries = F.array(
        *[build_summary(i, column) for i, column in enumerate(columns, start=1)]
    )
    return df.agg(summaries.alias("columns")).select(F.inline("columns"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Count rows per label, adding the proportion and balanced class weight for labels 0 and 1."""
    counts_df = df.dropna(subset=label).groupBy(label).agg(F.count("*").alias("n"))
    binary_df = counts_df.filter(is_binary(label)).selectExpr(
        "*",
        "n / sum(n) OVER () AS share",
        "sum(n) OVER () / (count(*) OVER () * n) AS balanced_weight",
    )
    return binary_df.unionByName(
        counts_df.filter(~is_binary(label)), allowMissingColumns=True
    )


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows in the given order."""
    return df.orderBy(*order).limit(n)


def sample_rows(
    df: DataFrame, id_column: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, numbered by `sample_no`.

    The sample depends only on the IDs and the seed, not on row order or partitioning.
    """
    hashed_df = df.withColumn("_draw", seeded_hash("sample", seed, id_column))
    sample_df = top(hashed_df, ["_draw", id_column], size)
    return sample_df.select(F.col("rank").alias("sample_no"), *df.columns)
