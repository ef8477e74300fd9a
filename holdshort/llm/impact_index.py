"""Exact top-k search by inner product over an impact-ordered inverted index.

The index is a table of segments: posting lists keyed by shard, dimension and quantised value.
A query scans a shard's segments by descending impact and adds each segment's score to its vectors.
Unread segments and quantisation error bound each vector's true score. The scan terminates early
once those bounds leave only a few top-k candidates, which are then rescored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df, task_count
from holdshort.llm.batches import sizes_to_offsets, ranges
from holdshort.operators.ordering import top_per_group

# Partial sums cannot overflow int64 while the product of two vectors' norms is below this limit.
_MAX_NORM_PRODUCT = 2.0**60
# Quantisation levels are scaled to this quantile so that outliers do not reduce their resolution.
_TYPICAL_MAGNITUDE_QUANTILE = 0.99
# Fractions of a query's segments after which to check for early termination.
_BOUND_CHECK_FRACTIONS = np.array([0.05, 0.15, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95])
# Rescoring this fraction of a shard is cheaper than continuing the scan.
_RESCORE_FRACTION = 1 / 32
# Ignoring ties, each later batch returns about this factor times k rows per query, at any size.
_SHARD_BATCH_GROWTH_FACTOR = 16
_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantise each component x to floor(scale * x), or null if x is null or not finite."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class ImpactIndex:
    """Index of integer (vec_id, vector) rows as (shard, dimension, level, postings) segments.

    Rows with a null id, vector or component are dropped from both the index and the queries.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and an empty index returns no results. Products that could overflow
    are computed with big integers, and scores are clamped to the int64 range.
    """

    segments: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, n_levels: int = 63, shard_postings: int = 2**19
    ) -> "ImpactIndex":
        """Build an index with `n_levels` impact levels per sign, in shards of bounded size."""
        vectors, n_postings, typical_magnitude = _profile_vectors(vectors)
        n_shards = task_count(vectors.sparkSession, n_postings, shard_postings)
        step_size = max(typical_magnitude / n_levels, 1.0)
        postings = (
            vectors.select(
                "vec_id", F.posexplode_outer("vector").alias("dimension", "value")
            ).fillna(0)
            # Keep the first component even if it is 0, so that every vector is in the index.
            .filter("value != 0 OR dimension = 0")
        )
        magnitude = F.least(F.ceil(F.abs(F.col("value") / step_size)), F.lit(n_levels))
        segments = postings.groupBy(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard"),
            "dimension",
            (F.signum("value") * magnitude).cast("int").alias("level"),
        ).agg(F.collect_list(F.struct("vec_id", "value")).alias("postings"))
        return cls(checkpoint(segments), n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = False,
        block_components: int = 2**20,
    ) -> DataFrame:
        """Return up to `k` top-scoring vectors per query as (query_id, rank, vec_id, score).

        Ties are broken by ascending vec_id. `skip_own` excludes the vector with the query's id.
        Each task searches one shard for one block of queries. Shards are searched in batches of
        increasing size, with the first sized to saturate the cluster. A query's current k-th score
        is its threshold for the next batch, so scans stop earlier and most shards return nothing.
        """
        queries, n_components, _ = _profile_vectors(queries)
        spark = queries.sparkSession
        n_blocks = max(1, math.ceil(n_components / block_components))
        top_k = create_local_df(spark, [], f"{_RESULT_SCHEMA}, rank int")
        for shards in _iter_shard_batches(
            self.n_shards, math.ceil(task_count(spark) / n_blocks)
        ):
            min_scores = top_k.filter(f"rank = {k}").selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            batch_queries = queries.join(min_scores, "vec_id", "left")
            candidates = self._contenders(shards, batch_queries, n_blocks, k + skip_own)
            candidates = (
                candidates.filter("query_id != vec_id") if skip_own else candidates
            )
            merged = candidates.union(top_k.drop("rank"))
            top_k = top_per_group(merged, ["query_id"], [F.desc("score"), "vec_id"], k)
            top_k = checkpoint(top_k) if shards.stop < self.n_shards else top_k
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _contenders(
        self, shards: range, queries: DataFrame, n_blocks: int, k: int
    ) -> DataFrame:
        """Return the top `k` candidates per shard and query that meet the query's minimum score."""
        first_tile = shards.start * n_blocks
        last_tile = shards.stop * n_blocks - 1
        block_first_tile = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) + first_tile
        shard_first_tile = F.col("shard").cast("long") * n_blocks
        # Search is CPU-heavy relative to its input size, so partitions are not coalesced.
        max_tasks = 16 * int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = min(len(shards) * n_blocks, max_tasks)

        def group_by_tile(df: DataFrame, tiles: Column):
            tiled = df.withColumn("tile", F.explode(tiles))
            tiled = tiled.withColumn("task", F.expr(f"int(tile % {n_tasks})"))
            return tiled.repartitionById(n_tasks, "task").groupBy("task", "tile")

        def search_tile(segments: pa.Table, block: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            if len(segments) and len(block):
                shard = Shard(segments)
                query_ids = block["vec_id"].to_pylist()
                min_scores = block["floor"].to_pylist()
                for query_id, min_score, vector in zip(
                    query_ids, min_scores, block["vector"]
                ):
                    ids, scores, _ = shard.best(vector.values.to_numpy(), k, min_score)
                    results.append([np.full_like(ids, query_id), ids, scores])
            return pa.table(
                list(np.hstack(results)), names=["query_id", "vec_id", "score"]
            )

        segments = self.segments.filter(F.col("shard").between(shards[0], shards[-1]))
        segment_groups = group_by_tile(
            segments, F.sequence(shard_first_tile, shard_first_tile + n_blocks - 1)
        )
        query_groups = group_by_tile(
            queries, F.sequence(block_first_tile, F.lit(last_tile), F.lit(n_blocks))
        )
        return segment_groups.cogroup(query_groups).applyInArrow(
            search_tile, _RESULT_SCHEMA
        )


def _iter_shard_batches(n_shards: int, initial_size: int) -> Iterator[range]:
    """Yield all shard ids in consecutive, growing ranges, starting with `initial_size` shards."""
    start, stop = 0, initial_size
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start = stop
        stop = stop * _SHARD_BATCH_GROWTH_FACTOR


def _profile_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the valid, deduplicated vectors, their total component count and typical magnitude."""
    valid_vectors = checkpoint(
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    magnitude_expr = "array_max(transform(vector, x -> abs(double(x))))"
    n_components, typical_magnitude = valid_vectors.selectExpr(
        "sum(greatest(size(vector), 1))",
        f"percentile_approx({magnitude_expr}, {_TYPICAL_MAGNITUDE_QUANTILE})",
    ).first()
    return valid_vectors, n_components or 0, typical_magnitude or 0.0


class Shard:
    """In-memory index over the segments of one shard, local to a task."""

    def __init__(self, segments: pa.Table):
        segments = segments.sort_by("dimension")
        postings = segments["postings"].combine_chunks()
        ids, values = (column.to_numpy() for column in postings.flatten().flatten())
        self._ids, self._rows = np.unique(ids, return_inverse=True)

        self._sizes = postings.value_lengths().to_numpy()
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        self._dimensions = segments["dimension"].to_numpy()
        self._dimension_starts = np.flatnonzero(np.diff(self._dimensions, prepend=-1))
        self._extremes = np.array(
            [ufunc.reduceat(values, self._starts) for ufunc in (np.minimum, np.maximum)]
        )
        self._impacts = (self._extremes // 2).sum(axis=0) + (self._extremes % 2).min(
            axis=0
        )
        self._longest = np.sqrt(
            np.bincount(self._rows, np.square(values, dtype=float)).max()
        )

        row_order = np.argsort(self._rows, kind="stable")
        self._row_offsets = sizes_to_offsets(np.bincount(self._rows))
        self._row_dimensions = np.repeat(self._dimensions, self._sizes)[row_order]
        self._row_values = values[row_order]

    def best(
        self, query: np.ndarray, k: int, min_score: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and exact scores of the top `k` vectors, and the number of postings read.

        Vectors scoring below `min_score` are excluded.
        """
        # Lower scores are clamped to the int64 minimum, so treat that value as no threshold.
        min_score = -math.inf if min_score in (None, _INT64_INFO.min) else min_score
        query = np.pad(query, (0, max(0, self._dimensions[-1] + 1 - len(query))))
        if np.linalg.norm(query) * self._longest >= _MAX_NORM_PRODUCT:
            query = query.astype(object)
        rows, n_read = self._possible_members(query, min(k, len(self._ids)), min_score)
        sizes = self._row_offsets[rows + 1] - self._row_offsets[rows]
        positions = ranges(self._row_offsets[rows], sizes)
        products = self._row_values[positions] * query[self._row_dimensions[positions]]
        scores = np.add.reduceat(products, sizes_to_offsets(sizes)[:-1])
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        # Sort descending by bitwise complement, since negation overflows for the int64 minimum.
        top_indices = np.argsort(~scores, kind="stable")[:k]
        top_indices = top_indices[scores[top_indices] >= min_score]
        return self._ids[rows[top_indices]], scores[top_indices], n_read

    def _possible_members(
        self, query: np.ndarray, k: int, min_score: float
    ) -> tuple[np.ndarray, int]:
        weights = query[self._dimensions]
        segment_scores = weights * self._impacts
        score_bounds = weights * self._extremes
        # Bounds on how far each segment's true contribution is above or below its accumulated one.
        upper_error = score_bounds.max(axis=0)
        lower_error = -score_bounds.min(axis=0)
        scan_order = np.flatnonzero(weights)
        scan_order = scan_order[np.argsort(-np.abs(segment_scores[scan_order]))]

        partial_scores = np.zeros(len(self._ids), query.dtype)
        n_read = 0
        for batch in np.split(
            scan_order, (_BOUND_CHECK_FRACTIONS * len(scan_order)).astype(int)
        ):
            rows = self._rows[ranges(self._starts[batch], self._sizes[batch])]
            np.add.at(
                partial_scores,
                rows,
                np.repeat(segment_scores[batch], self._sizes[batch]),
            )
            n_read += len(rows)
            upper_error[batch] -= segment_scores[batch]
            lower_error[batch] += segment_scores[batch]
            # A vector belongs to at most one segment per dimension.
            max_errors = np.maximum.reduceat(
                [upper_error, lower_error], self._dimension_starts, axis=1
            )
            max_increase, max_decrease = (
                sum(errors[errors > 0].tolist()) for errors in max_errors
            )
            threshold = max(
                int(np.partition(partial_scores, -k)[-k]) - max_decrease, min_score
            )
            candidates = np.flatnonzero(partial_scores >= threshold - max_increase)
            if len(candidates) <= k + _RESCORE_FRACTION * len(partial_scores):
                break
        return candidates, n_read
