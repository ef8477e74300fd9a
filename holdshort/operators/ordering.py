"""Row numbers and running totals over groups of any size.

A window function processes each group in a single task, which does not scale to all the rows of a
label or all the scores of a model. This module range-partitions the data by sort key, processes
each partition independently, and propagates totals using one summary row per partition.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.functions.scalars import quoted, recode

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and the row count of each group."""

    rows: DataFrame
    sizes: Counter


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    within: str | None = None,
    sort_prefix: Column | None = None,
) -> NumberedRows:
    """Add a zero-based row number, `position`. The `order` keys must uniquely order distinct rows.

    Numbering restarts for each value of `within`, a non-null, low-cardinality integer column such
    as a label. Spark's fast prefix sort needs a selective leading key, which a label is not. Pass
    `sort_prefix` to prepend one: a number that is non-decreasing in the order of the other keys.
    """
    sort_keys = [key for key in (sort_prefix, within, *order) if key is not None]
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("position", F.monotonically_increasing_id())
    )
    partition_sql = f"int(shiftright(position, {_ROW_INDEX_BITS}))"
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group, n in (
        sorted_df.groupBy(F.expr(partition_sql), within or F.lit(None))
        .count()
        .collect()
    ):
        partition_sizes[partition_id] += n
        group_sizes[group] += n

    offsets = accumulate(
        (partition_sizes[i] for i in range(max(partition_sizes, default=0))), initial=0
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    position = F.expr(
        f"array({offsets_sql})[{partition_sql}] + position % {2**_ROW_INDEX_BITS}"
    )
    if within and group_sizes:
        groups = sorted(group_sizes)
        group_offsets = accumulate((group_sizes[group] for group in groups), initial=0)
        position -= recode(within, dict(zip(groups, group_offsets)))
    return NumberedRows(sorted_df.withColumn("position", position), group_sizes)


class OrderedGroups:
    """Window calculations over non-null `groups`, sorted ascending by a key unique per group."""

    def __init__(self, groups: Sequence[str], order: str):
        self.groups, self.order = list(groups), order
        self._range_keys = [*groups, "_range"]
        self._whole_group = f"PARTITION BY {', '.join(map(quoted, groups))}"
        self._across_ranges = f"{self._whole_group} ORDER BY _range"
        self._inside_range = f"{self._whole_group}, _range ORDER BY {quoted(order)}"

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the partition ID required by `running_totals`.

        Range bounds are randomly sampled, so the result is checkpointed to prevent recomputation.
        """
        partitioned_df = df.repartitionByRange(*self.groups, self.order)
        return checkpoint(partitioned_df.withColumn("_range", F.spark_partition_id()))

    def running_totals(
        self, df: DataFrame, measures: Sequence[str], with_next: str | None = None
    ) -> DataFrame:
        """Add running_<measure> (inclusive cumulative sum) and total_<measure> (group total).

        If `with_next` names a column, also add next_<column>, its value in the group's next row.
        """
        across_ranges = self._across_ranges
        within_range = self._inside_range
        agg_exprs = []
        cross_range_exprs = []
        output_exprs = {}
        for m in measures:
            agg_exprs.append(f"sum({m}) AS {m}")
            cross_range_exprs.append(
                f"sum({m}) OVER ({across_ranges}) - {m} AS running_{m}"
            )
            cross_range_exprs.append(
                f"sum({m}) OVER ({self._whole_group}) AS total_{m}"
            )
            output_exprs[f"running_{m}"] = (
                f"running_{m} + sum({m}) OVER ({within_range})"
            )
        if with_next:
            name = f"next_{with_next}"
            agg_exprs.append(f"min_by({with_next}, {quoted(self.order)}) AS _first")
            cross_range_exprs.append(f"lead(_first) OVER ({across_ranges}) AS {name}")
            output_exprs[name] = f"nvl(lead({with_next}) OVER ({within_range}), {name})"

        range_totals_df = df.groupBy(*self._range_keys).agg(*map(F.expr, agg_exprs))
        offsets_df = range_totals_df.selectExpr(
            *map(quoted, self._range_keys), *cross_range_exprs
        )
        joined_df = df.join(offsets_df, self._range_keys)
        return joined_df.withColumns(
            {name: F.expr(sql) for name, sql in output_exprs.items()}
        )


def top_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a one-based `rank`.

    Spark pushes limits of up to 1,000 below the shuffle, so large groups are not shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def top(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows overall, with a one-based `rank`."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
