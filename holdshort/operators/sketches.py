"""Single-pass approximations with bounded error, for tables too costly to aggregate exactly."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.scalars import finite

# 2^15 registers give a standard error of about 0.6%.
HLL_LOG2_REGISTERS = 15


def approx_distinct_counts(
    df: DataFrame, subjects: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return the row count and HyperLogLog distinct count for each named group of columns.

    Rows with a null in any of a group's columns are excluded from that group's counts.
    """

    def build_agg(subject: str, columns: Sequence[Column]) -> Column:
        all_non_null = reduce(and_, [column.isNotNull() for column in columns])
        sketch = F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), HLL_LOG2_REGISTERS
        )
        return F.struct(
            F.lit(subject).alias("subject"),
            F.count_if(all_non_null).alias("n"),
            F.hll_sketch_estimate(sketch).alias("n_distinct"),
        )

    estimates = F.array(
        *[build_agg(subject, columns) for subject, columns in subjects.items()]
    )
    return df.agg(estimates.alias("estimates")).select(F.inline("estimates"))


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column, to within `rank_error` * n ranks."""
    probabilities = F.expr(f"array({', '.join(f'{p} / 100' for p in range(1, 100))})")
    # Reserve half of the error budget for merging partial sketches.
    accuracy = round(2 / rank_error)
    sketches = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(finite(column)).alias("n"),
            F.percentile_approx(finite(column), probabilities, accuracy).alias(
                "percentiles"
            ),
        )
        for column in columns
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .selectExpr("column_name", "n", "posexplode(percentiles) AS (place, value)")
        .selectExpr("column_name", "place + 1 AS percentile", "n", "value")
    )
