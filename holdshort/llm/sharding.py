"""Deterministically shuffle a corpus into shards with balanced row counts.

Rows are numbered in key order, and a seeded permutation maps each row number to its shuffled
position. The permutation is computed rather than stored, so a reader needs only the seed and the
row count to locate a row or find which row occupies a slot.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, task_count
from holdshort.functions.scalars import DEFAULT_SEED, quoted
from holdshort.models.draws import splitmix64
from holdshort.operators.joins import Lookup
from holdshort.operators.ordering import OrderedGroups, add_row_numbers

# Four rounds give good mixing for wide halves; halves of only a few bits need more.
_FEISTEL_ROUNDS = 12


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection of 0 .. size - 1 (Black and Rogaway, 2002).

    A Feistel network permutes the integers below the next power of four. Results of `size` or more
    are re-encrypted until in range (cycle walking), which takes under four iterations on average.
    """

    size: int
    seed: int = DEFAULT_SEED

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._encipher)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._decipher)

    def column(self, indices: Column) -> Column:
        """Apply `forward` to a column of longs."""

        @F.arrow_udf("bigint")
        def permute(values: pa.Array) -> pa.Array:
            return pa.array(self.forward(values.to_numpy()))

        return permute(indices)

    @property
    def _half_bits(self) -> int:
        return max(1, math.ceil((self.size - 1).bit_length() / 2))

    def _noise(self, half: np.ndarray, round_no: int) -> np.ndarray:
        round_key = splitmix64(np.array([self.seed]), round_no)
        return splitmix64(round_key, half) >> (64 - self._half_bits)

    def _encipher(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ self._noise(right, round_no)
        return left, right

    def _decipher(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for round_no in reversed(range(_FEISTEL_ROUNDS)):
            left, right = right ^ self._noise(left, round_no), left
        return left, right

    def _walk(self, indices: np.ndarray, cipher: Callable) -> np.ndarray:
        values = np.array(indices, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must lie between 0 and {self.size - 1}.")
        pending = np.arange(len(values))
        while len(pending):
            left, right = cipher(*np.divmod(values[pending], 1 << self._half_bits))
            values[pending] = left << self._half_bits | right
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


@dataclass(frozen=True)
class RoundRobinSharder:
    """Assigns shuffled rows to shards round-robin, so shard row counts differ by at most one.

    Slots are contiguous from 0. The result depends on the rows and the seed, not on input order or
    partitioning. Every row gets its own slot, including duplicates and rows with a null key.
    Existing `shard` and `slot` columns are replaced; all others pass through unchanged, including
    large values and nulls. Empty input produces empty output.

    If there are too many keys to broadcast, the rows are shuffled a second time. Without a `key`,
    the input must be a complete Parquet table, which is numbered by file name and row index. This
    needs only a row count per file and is reproducible on any cluster if the files are unchanged.
    """

    n_shards: int
    key: str | None = "doc_id"
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.n_shards < 1:
            raise ValueError("There must be at least one shard.")

    def locate(
        self, row_numbers: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        positions = FeistelPermutation(n_rows, self.seed).forward(row_numbers)
        return positions % self.n_shards, positions // self.n_shards

    def row_numbers(
        self, shards: np.ndarray, slots: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return the row number for each (shard, slot) pair."""
        positions = np.multiply(slots, self.n_shards) + shards
        return FeistelPermutation(n_rows, self.seed).inverse(positions)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `shard` and `slot` columns to the rows.

        Rows with a unique, non-null key are numbered first, sorting only their keys. The rest
        follow, ordered by key and content hash; exact duplicates are interchangeable and spread out.
        """
        payload = rows.drop("shard", "slot")
        if self.key is None:
            return self._in_shards(self._placed_as_stored(payload))
        packed = payload.selectExpr(f"{quoted(self.key)} AS key", "struct(*) AS row")
        permutation = FeistelPermutation(packed.count(), self.seed)
        unique_keys = (
            packed.groupBy("key")
            .count()
            .filter("count = 1 AND key IS NOT NULL")
            .drop("count")
        )
        numbered_keys, sizes = add_row_numbers(unique_keys, ["key"])
        positions = Lookup.of(
            numbered_keys.select(
                "key", permutation.column(F.col("position")).alias("place")
            )
        )
        with_row_id = packed.withColumn("copy", F.monotonically_increasing_id())
        assigned = self._in_shards(
            positions.attach(with_row_id, ["key"], "copy", "inner")
        )
        if sizes.total() == permutation.size:
            return assigned
        unmatched = positions.attach(with_row_id, ["key"], "copy", "anti")
        hashed = unmatched.withColumn("content", F.sha2(F.to_json("row"), 256))
        numbered_rows, _ = add_row_numbers(hashed, ["key", "content", "copy"])
        shuffled_position = permutation.column(F.col("position") + sizes.total())
        return assigned.union(
            self._in_shards(numbered_rows.withColumn("place", shuffled_position))
        )

    def write(
        self, rows: DataFrame, output_dir: str, rows_per_file: int = 50_000
    ) -> DataFrame:
        """Write the rows to a new Parquet directory partitioned by `shard`, and read them back.

        Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
        """
        spark = rows.sparkSession
        n_rows = rows.count()
        assigned = self.assign(rows)
        files_per_shard = math.ceil(
            task_count(spark, n_rows, rows_per_file) / self.n_shards
        )
        slots_per_file = max(1, math.ceil(n_rows / self.n_shards / files_per_shard))
        partition_id = F.expr(
            f"int(shard * {files_per_shard} + slot DIV {slots_per_file})"
        )
        partitioned = assigned.repartitionById(
            self.n_shards * files_per_shard, partition_id
        )
        ordered = partitioned.sortWithinPartitions("shard", "slot")
        ordered.write.parquet(output_dir, partitionBy="shard", compression="zstd")
        stored = spark.read.schema(assigned.schema).parquet(output_dir)
        return stored.select(*map(quoted, assigned.columns))

    def _placed_as_stored(self, table: DataFrame) -> DataFrame:
        metadata = table.metadataColumn("_metadata")
        packed = table.select(
            metadata["file_path"], metadata["row_index"], F.struct("*")
        )
        packed = packed.toDF("path", "row_index", "row")
        is_complete = F.expr("count(*) = max(row_index) + 1 AS is_whole")
        file_stats = checkpoint(
            packed.groupBy("path").agg(F.count("*").alias("n"), is_complete)
        )
        n_rows, n_partial = file_stats.selectExpr(
            "nvl(sum(n), 0)", "count_if(NOT is_whole)"
        ).first()
        if n_partial:
            raise ValueError(
                "Rows that were filtered or repeated must be sharded by a key."
            )
        order = OrderedGroups(["whole"], "path")
        file_key = "unhex(md5(path)) AS file"
        totals = order.running_totals(
            order.split(file_stats.withColumn("whole", F.lit(0))), ["n"]
        )
        file_offsets = Lookup.of(totals.selectExpr(file_key, "running_n - n AS first"))
        with_offset = file_offsets.attach(
            packed.selectExpr(file_key, "row_index", "row"), ["file"], "row_index"
        )
        shuffled_position = FeistelPermutation(n_rows, self.seed).column(
            F.col("first") + F.col("row_index")
        )
        return with_offset.withColumn("place", shuffled_position)

    def _in_shards(self, with_position: DataFrame) -> DataFrame:
        shard = f"int(place % {self.n_shards}) AS shard"
        slot = f"place DIV {self.n_shards} AS slot"
        return with_position.selectExpr("row.*", shard, slot)
