"""Level-wise itemset counting for a few hundred frequent items (Agrawal and Shafer, 1996).

Baskets are packed once into blocks with one bitmap per item and are never shuffled. Each level
broadcasts the previous level's frequent itemsets in size-limited chunks. Every task counts the
candidate extensions in its own blocks, and a shuffle sums the partial counts. Neither duplicate
baskets nor long baskets increase the size of any task.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.operators.blocks import (
    to_list_array,
    coalesce_blocks,
    serialize_arrays,
    unpacked,
)
from holdshort.operators.joins import broadcast_limit

Batches = Iterator[pa.RecordBatch]

_BLOCK_BYTES = 2**20
_PACK_BATCH_BASKETS = 4096
_CANDIDATES_PER_PASS = 2**22
_CANDIDATES_PER_REDUCER = 2**16
# Count candidates in small chunks so that their bitmaps stay in the CPU cache.
_WORDS_PER_CHUNK = 2**17


def count_itemsets_by_level(
    baskets_df: DataFrame,
    names: Sequence[str],
    singletons_df: DataFrame,
    min_count: int,
    max_length: int,
) -> DataFrame:
    """Return (items, n) for all frequent itemsets, given the 1-itemsets. Items index `names`."""
    levels = [singletons_df]
    blocks_df = _build_bitmap_blocks(baskets_df, names)
    for length in range(1, max_length):
        parents_df, prefix = levels[-1], F.expr(f"slice(items, 1, {length - 1})")
        prefix_counts_df = parents_df.groupBy(prefix).count()
        totals_df = prefix_counts_df.selectExpr(
            "sum(count)", "sum(count * (count - 1) DIV 2)"
        )
        n_parents, n_candidates = totals_df.first()
        if not n_candidates:
            break
        # Itemsets with the same prefix go in the same pass; a prefix has at most one per item.
        parents_per_pass = max(broadcast_limit(baskets_df) // (4 * length), len(names))
        n_passes = math.ceil(
            max(n_parents / parents_per_pass, n_candidates / _CANDIDATES_PER_PASS)
        )
        chunks = (
            parents_df.filter(F.pmod(F.hash(prefix), n_passes) == i)
            for i in range(n_passes)
        )
        frequent_dfs = [
            _extend_itemsets(blocks_df, chunk_df, length, min_count)
            for chunk_df in chunks
        ]
        levels.append(reduce(DataFrame.union, frequent_dfs))
    return reduce(DataFrame.union, levels)


def _build_bitmap_blocks(baskets_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Checkpoint bitmap matrices with a row of 64-bit words per item, grouping similar baskets."""
    broadcast_names = baskets_df.sparkSession.sparkContext.broadcast(list(names))

    def encode_baskets(batches: Batches) -> Iterator[list[np.ndarray]]:
        frequent_items = pa.array(broadcast_names.value, pa.string())
        for batch in batches:
            for start in range(0, len(batch), _PACK_BATCH_BASKETS):
                baskets = batch["items"].slice(start, _PACK_BATCH_BASKETS)
                item_idx = (
                    pc.index_in(baskets.flatten(), frequent_items)
                    .fill_null(-1)
                    .to_numpy()
                )
                basket_idx = np.repeat(
                    np.arange(len(baskets)), pc.list_value_length(baskets).to_numpy()
                )
                has_item = np.zeros((len(baskets), len(frequent_items)), bool)
                has_item[basket_idx[item_idx >= 0], item_idx[item_idx >= 0]] = True
                yield [np.packbits(has_item, axis=1)]

    def pack_partition(batches: Batches) -> Batches:
        for (bits,) in coalesce_blocks(encode_baskets(batches), _BLOCK_BYTES):
            sorted_bits = np.pad(
                bits[np.lexsort(bits.T)], ((0, -len(bits) % 64), (0, 0))
            )
            bitmaps = np.ascontiguousarray(
                np.packbits(np.unpackbits(sorted_bits, axis=1).T, axis=1)
            )
            yield pa.record_batch(
                {"arrays": [serialize_arrays(bitmaps.view(np.uint64))]}
            )

    return checkpoint(baskets_df.mapInArrow(pack_partition, "arrays binary"))


def _generate_candidates(parents: np.ndarray) -> np.ndarray:
    """Extend each sorted itemset with the last item of every later itemset sharing its prefix."""
    is_group_end = np.append((parents[1:, :-1] != parents[:-1, :-1]).any(axis=1), True)
    indices = np.arange(len(parents))
    group_ends = np.flatnonzero(is_group_end)
    n_later = group_ends[np.searchsorted(group_ends, indices)] - indices
    parent = np.repeat(indices, n_later)
    sibling = (
        parent
        + 1
        + np.arange(len(parent))
        - np.repeat(np.cumsum(n_later) - n_later, n_later)
    )
    return np.column_stack([parents[parent], parents[sibling, -1]])


def _count(bitmaps: np.ndarray, itemsets: np.ndarray) -> np.ndarray:
    """Count the baskets containing each of the sorted itemsets, matching shared prefixes once."""
    prefix_differs = np.logical_or.accumulate(itemsets[1:] != itemsets[:-1], axis=1)
    prefix_length = np.count_nonzero(~prefix_differs.any(axis=0))
    prefix_bitmap = np.bitwise_and.reduce(bitmaps[itemsets[0, :prefix_length]], axis=0)
    items, suffixes = np.unique(itemsets[:, prefix_length:], return_inverse=True)
    word_idx = np.flatnonzero(prefix_bitmap)
    bitmaps = bitmaps[items].take(word_idx, axis=1)
    matches = prefix_bitmap[None, word_idx]
    prefix_idx = np.zeros(len(itemsets), int)
    for item_idx, prefix_changed in zip(suffixes.T, prefix_differs.T[prefix_length:]):
        is_new_prefix = np.append(True, prefix_changed)
        matches = matches.take(prefix_idx[is_new_prefix], axis=0)
        matches &= bitmaps.take(item_idx[is_new_prefix], axis=0)
        prefix_idx = np.cumsum(is_new_prefix) - 1
    return np.bitwise_count(matches).sum(axis=1, dtype=np.uint32)


def _extend_itemsets(
    blocks_df: DataFrame, parents_df: DataFrame, length: int, min_count: int
) -> DataFrame:
    """Join pairs of parents into itemsets one item longer and checkpoint the frequent ones."""
    flat_items = (
        parents_df.select("items").toArrow()["items"].combine_chunks().flatten()
    )
    matrix = flat_items.to_numpy().reshape(-1, length)
    sorted_parents = matrix[np.lexsort(matrix.T[::-1])].astype(
        np.min_scalar_type(matrix.max(initial=0))
    )
    broadcast_parents = blocks_df.sparkSession.sparkContext.broadcast(sorted_parents)

    def count_candidates(batches: Batches) -> Batches:
        candidates = _generate_candidates(broadcast_parents.value)
        counts = np.zeros(len(candidates), np.int64)
        for (bitmaps,) in unpacked(batches):
            step = max(1, _WORDS_PER_CHUNK // bitmaps.shape[1])
            for start in range(0, len(candidates), step):
                counts[start : start + step] += _count(
                    bitmaps, candidates[start : start + step]
                )
        for start in range(0, len(counts), _CANDIDATES_PER_REDUCER):
            if (chunk := counts[start : start + _CANDIDATES_PER_REDUCER]).any():
                yield pa.record_batch(
                    {"start": [start], "counts": to_list_array([len(chunk)], chunk)}
                )

    def filter_frequent(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
                totals[start] = totals.get(start, 0) + counts.values.to_numpy()
        candidates = _generate_candidates(broadcast_parents.value) if totals else None
        for start, counts in totals.items():
            frequent_idx = np.flatnonzero(counts >= min_count)
            items = candidates[start + frequent_idx].astype(np.int32).ravel()
            lengths = np.full(len(frequent_idx), length + 1)
            yield pa.record_batch(
                {"items": to_list_array(lengths, items), "n": counts[frequent_idx]}
            )

    counts_df = blocks_df.mapInArrow(count_candidates, "start long, counts array<long>")
    frequent_df = counts_df.repartition("start").mapInArrow(
        filter_frequent, "items array<int>, n long"
    )
    return checkpoint(frequent_df)
