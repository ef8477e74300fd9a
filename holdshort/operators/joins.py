"""Many-to-one joins that handle data skew from hot keys."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from holdshort.cluster import checkpoint, create_local_df
from holdshort.functions.scalars import quoted

BROADCAST_LIMIT_SETTING = "spark.holdshort.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_SAMPLE_ROWS_PER_PARTITION = 1000
_MIN_ROWS_PER_SALT = 100


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes for the session of `df`."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> dict[int, int]:
    """Return the number of salt buckets for each hot key, indexed by key hash.

    A key is hot if it would fill half a shuffle partition, so there are at most twice as many hot
    keys as partitions. Counts are estimated from about 1,000 rows per partition. Sampling affects
    how balanced a join is, but never its result.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = df.count() if n_rows is None else n_rows
    rows_per_salt = max(n_rows / (2 * n_partitions), _MIN_ROWS_PER_SALT)
    if n_rows <= rows_per_salt:
        return {}
    fraction = min(1.0, _SAMPLE_ROWS_PER_PARTITION * n_partitions / n_rows)
    key_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_keys = key_counts.filter(F.col("count") > rows_per_salt * fraction).collect()
    return {
        key_hash: math.ceil(n / fraction / rows_per_salt) for key_hash, n in hot_keys
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Shuffle-join `df` to `lookup_df`, salting each hot key in proportion to its row count.

    The salt is derived from the `spread_by` column, or from the partition ID if none is given.
    Only hot keys are salted, and only their rows in `lookup_df` are replicated. Pass `hot` to
    reuse a result of `find_hot_keys`.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(keys), how)
    salt_counts = F.broadcast(
        create_local_df(df.sparkSession, hot.items(), "_key bigint, _n_salts int")
    )

    def with_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        key_hash = F.xxhash64(
            *(side[key].cast(df.schema[key].dataType) for key in keys)
        )
        joined_df = side.join(salt_counts, key_hash == F.col("_key"), "left")
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_key", "_n_salts")

    salt_source = f"hash({quoted(spread_by)})" if spread_by else "spark_partition_id()"
    salted_df = with_salt(df, f"pmod({salt_source}, nvl(_n_salts, 1))")
    replicated_df = with_salt(lookup_df, "explode(sequence(0, nvl(_n_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def build_row_size_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates the in-memory size of a row of `df` in bytes."""

    def build_size_sql(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            field_sizes = [
                build_size_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                for f in data_type
            ]
            return " + ".join(["16L", *field_sizes])
        if isinstance(data_type, ArrayType):
            element_size = build_size_sql("element", data_type.elementType)
            return f"nvl(aggregate({expr}, 24L, (total, element) -> total + {element_size}), 8)"
        if isinstance(data_type, (StringType, BinaryType, MapType)):
            return f"16L + nvl(octet_length(string({expr})), 0)"
        return "8L"

    return " + ".join(
        ["16L", *(build_size_sql(quoted(f.name), f.dataType) for f in df.schema)]
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a size estimate that decides whether joins broadcast it."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Checkpoint `table` and estimate its size."""
        return cls.of_stored(checkpoint(table))

    @classmethod
    def of_stored(cls, table: DataFrame) -> "Lookup":
        """Wrap a table that is already cheap to re-read and estimate its size."""
        return cls(
            table, table.selectExpr(f"sum({build_row_size_sql(table)})").first()[0] or 0
        )

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter or projection, keeping the original size estimate as an upper bound."""
        return Lookup(transform(self.table), self.n_bytes)

    def hinted(self, subset_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a subset of the table if the full table is small enough."""
        return (
            F.broadcast(subset_df)
            if self.n_bytes <= broadcast_limit(subset_df)
            else subset_df
        )

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: str | None = None,
        how: str = "left",
    ) -> DataFrame:
        """Join the table to `df`, using a broadcast join if it fits and a salted join otherwise."""
        if self.n_bytes <= broadcast_limit(df):
            return df.join(F.broadcast(self.table), list(keys), how)
        return salted_join(df, self.table, keys, spread_by, how)
