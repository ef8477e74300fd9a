"""Pack numeric rows into cached matrices for algorithms that scan a table many times.

Converting rows to Arrow costs more than most arithmetic on them. Packing does the conversion once;
each later pass reads prebuilt NumPy blocks and returns only aggregates.
"""

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import held_setting

ArraySpec = Sequence[str | Sequence[str]]

ROWS_PER_TASK = 2_000_000

# Maximum number of partial sums merged by one task or collected to the driver.
_FAN_IN = 32
_COALESCED_BLOCK_BYTES = 32 * 2**20

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A block is one record, so Spark's records-per-batch limit would let a worker load dozens at once.
_BATCH_BYTES = 4 * 2**20


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single binary column value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_bytes(payload: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by `serialize_arrays`."""
    buffer, arrays = io.BytesIO(payload), []
    while buffer.tell() < len(payload):
        arrays.append(np.load(buffer, allow_pickle=False))
    return arrays


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def group_indices_by_value(values: np.ndarray) -> dict:
    """Map each distinct value to the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    groups = np.split(order, 1 + np.flatnonzero(np.diff(values[order]) != 0))
    return {values[indices[0]]: indices for indices in groups if len(indices)}


def _to_binary_batch(*arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"arrays": pa.array([serialize_arrays(*arrays)], pa.binary())}
    )


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the deserialized arrays of each block in a task's input batches."""
    for batch in batches:
        for value in batch["arrays"]:
            yield from_bytes(value.as_py())


def coalesce_blocks(
    blocks: Iterable[Sequence[np.ndarray]], n_bytes: int = _COALESCED_BLOCK_BYTES
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive blocks until their combined size reaches `n_bytes`.

    A task that splits each block across many keys then emits fewer, larger records per key.
    """
    pending, size = [], 0
    for block in blocks:
        pending.append(block)
        size += sum(array.nbytes for array in block)
        if size >= n_bytes:
            merged = list(map(np.concatenate, zip(*pending)))
            pending = []
            size = 0
            yield merged
    if pending:
        yield list(map(np.concatenate, zip(*pending)))


def _sum_per_task(
    blocks_df: DataFrame,
    map_fn: Callable[..., Sequence[np.ndarray]],
    combine_fn: Callable,
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = None
        for arrays in unpacked(batches):
            values = map_fn(*arrays)
            totals = values if totals is None else list(map(combine_fn, totals, values))
        if totals is not None:
            yield _to_binary_batch(*totals)

    return blocks_df.mapInArrow(aggregate_partition, "arrays binary")


class IterativeFit(Protocol):
    """A fit that alternates between summing over all rows and updating its parameters."""

    is_done: bool

    def sums(self, *block: np.ndarray) -> np.ndarray:
        """Compute the partial sums for one block. Runs on an executor."""

    def advance(self, sums: np.ndarray) -> None:
        """Update the parameters from the sums over all blocks."""


@dataclass(frozen=True)
class Blocks:
    """A cached table with one row per block, in `n_parts` partitions."""

    table: DataFrame
    n_parts: int

    def reduce(
        self, map_fn: Callable[..., Sequence[np.ndarray]], combine_fn: Callable = np.add
    ) -> list[np.ndarray]:
        """Tree-reduce each array of `map_fn(*block)` across blocks; return [] if there are none."""
        partial_df = _sum_per_task(self.table, map_fn, combine_fn)
        n_parts = self.n_parts
        while n_parts > _FAN_IN:
            n_parts = math.ceil(n_parts / _FAN_IN)
            parent = F.expr(f"int(spark_partition_id() DIV {_FAN_IN})")
            shuffled_df = partial_df.withColumn("parent", parent).repartitionById(
                n_parts, "parent"
            )
            partial_df = _sum_per_task(shuffled_df, lambda *sums: sums, combine_fn)
        collected = [from_bytes(payload) for (payload,) in partial_df.collect()]
        return [reduce(combine_fn, partials) for partials in zip(*collected)]

    def sums(
        self,
        map_fns: Sequence[Callable[..., np.ndarray]],
        combine_fn: Callable = np.add,
    ) -> list[np.ndarray]:
        """Sum the output of each function in `map_fns` over all blocks."""
        totals = self.reduce(
            lambda *block: [map_fn(*block) for map_fn in map_fns], combine_fn
        )
        if not totals:
            raise ValueError("There are no rows to sum over.")
        return totals

    def sum(self, map_fn: Callable[..., np.ndarray]) -> np.ndarray:
        """Sum `map_fn(*block)` over all blocks."""
        return self.sums([map_fn])[0]

    def converted(
        self, transform_fn: Callable[..., Sequence[np.ndarray]]
    ) -> AbstractContextManager["Blocks"]:
        """Apply `transform_fn` to each block and cache the result until the context exits."""

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for arrays in unpacked(batches):
                yield _to_binary_batch(*transform_fn(*arrays))

        return _cache_blocks(
            self.table.mapInArrow(repack, "arrays binary"), self.n_parts
        )

    def iterate(self, fits: Iterable[IterativeFit]) -> None:
        """Run all fits to completion, sharing each pass over the data among the active ones."""
        active = list(fits)
        while active := [fit for fit in active if not fit.is_done]:
            for fit, sums in zip(active, self.sums([fit.sums for fit in active])):
                fit.advance(sums)


def _get_spec_columns(array_spec: ArraySpec) -> list[str]:
    return [
        name
        for spec in array_spec
        for name in ([spec] if isinstance(spec, str) else spec)
    ]


def _extract_arrays(table: pa.Table, array_spec: ArraySpec) -> list[np.ndarray]:
    return [
        (
            table[spec].to_numpy()
            if isinstance(spec, str)
            else to_matrix(table[name] for name in spec)
        )
        for spec in array_spec
    ]


@contextmanager
def _cache_blocks(packed_df: DataFrame, n_parts: int) -> Iterator[Blocks]:
    # Identical plans share a cache entry, so without the UUID a concurrent fit could unpersist it.
    cached_df = packed_df.withColumn("owner", F.lit(uuid.uuid4().hex)).persist()
    try:
        yield Blocks(cached_df, n_parts)
    finally:
        cached_df.unpersist()


@contextmanager
def _cache_blocks_in_small_batches(
    packed_df: DataFrame, n_parts: int
) -> Iterator[Blocks]:
    # Separate from `_cache_blocks`, which is pickled with `Blocks` and so cannot reference a lock.
    conf_override = held_setting(
        packed_df.sparkSession, BATCH_SIZE_SETTING, str(_BATCH_BYTES)
    )
    with conf_override, _cache_blocks(packed_df, n_parts) as blocks:
        yield blocks


def pack_blocks_by_hash(
    df: DataFrame, array_spec: ArraySpec, hash_key: Column, n_parts: int, n_blocks: int
) -> AbstractContextManager[Blocks]:
    """Pack rows like `pack_blocks`, but assign them to blocks by `hash_key` alone.

    Per-block results are then bitwise identical for any number of partitions.
    """

    def pack_block(table: pa.Table) -> pa.Table:
        return pa.table(
            _to_binary_batch(*_extract_arrays(table.sort_by("_key"), array_spec))
        )

    n_parts = min(n_parts, n_blocks)
    packed_df = (
        df.select(*_get_spec_columns(array_spec), hash_key.alias("_key"))
        .selectExpr(
            "*",
            f"pmod(_key, {n_blocks}) AS _block",
            f"int(_block % {n_parts}) AS _task",
        )
        .repartitionById(n_parts, "_task")
        .groupBy("_task", "_block")
        .applyInArrow(pack_block, "arrays binary")
    )
    return _cache_blocks(packed_df, n_parts)


def pack_blocks(
    df: DataFrame,
    array_spec: ArraySpec,
    hash_key: Column,
    n_parts: int,
    transform_fn: Callable[..., Sequence[np.ndarray]] = lambda *arrays: arrays,
    rows_per_block: int = 100_000,
    in_order: bool = True,
) -> AbstractContextManager[Blocks]:
    """Pack `df` into blocks and cache them until the context exits.

    Each entry of `array_spec` is a column, which becomes a vector, or a list of columns, which
    becomes a matrix. `transform_fn` is applied once per block. Rows are partitioned and sorted by
    `hash_key`, so blocks do not depend on the input partitioning and a lost block is recomputed
    identically. For order-independent aggregates such as count, min and max, `in_order=False`
    keeps the same partitioning but skips the sort.
    """

    def pack_block(table: pa.Table) -> pa.RecordBatch:
        return _to_binary_batch(*transform_fn(*_extract_arrays(table, array_spec)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            while len(table) > rows_per_block:
                yield pack_block(table[:rows_per_block])
                table = table[rows_per_block:]
            pending = table.to_batches()
        if pending:
            yield pack_block(pa.Table.from_batches(pending))

    keyed_df = df.select(*_get_spec_columns(array_spec), hash_key.alias("_key"))
    partitioned_df = keyed_df.repartitionById(
        n_parts, F.expr(f"int(pmod(_key, {n_parts}))")
    )
    if in_order:
        partitioned_df = partitioned_df.sortWithinPartitions("_key")
    return _cache_blocks_in_small_batches(
        partitioned_df.drop("_key").mapInArrow(pack_partition, "arrays binary"), n_parts
    )
