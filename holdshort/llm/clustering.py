"""Exact k-means over integer vectors, using distance bounds to skip most centroid scans.

Vectors are serialized into blocks with their bounds and never shuffled. Each iteration checkpoints
the blocks to shared storage, and tasks emit only per-cluster sums and radii. All arithmetic that
determines the result uses integers, so the result is independent of partitioning.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df
from holdshort.llm.drift_bounds import (
    ClusterMembers,
    CentroidUpdate,
    paired_squared_distances,
)
from holdshort.operators.blocks import (
    group_indices_by_value,
    serialize_arrays,
    unpacked,
)
from holdshort.operators.joins import broadcast_limit

Batches = Iterator[pa.RecordBatch]

# Per-block limit on both the number of vector components and the number of centroid distances.
_VALUES_PER_BLOCK = 2**19
_MAX_LONG = 2**63 - 1
_TOTALS_SCHEMA = "cluster int, component int, total decimal(38, 0), n bigint, n_scanned bigint, radius double"


class ClusteringResult(NamedTuple):
    """`members` (vec_id, cluster, distance) and `clusters` (cluster, centroid, size, inertia).

    Distances are squared. `n_scanned` holds the number of vectors compared against all centroids
    in each assignment step.
    """

    members: DataFrame
    clusters: DataFrame
    n_scanned: list[int]


@dataclass(frozen=True)
class KMeansClustering:
    """Lloyd's algorithm, seeded with the `k` vectors with the lowest SHA-256 of `<seed>:<vec_id>`.

    Each iteration assigns vectors to the nearest centroid, breaking ties by lowest index, and
    updates each centroid to the floor of its cluster's mean. Empty clusters keep their centroid.
    A final assignment follows the last iteration. Fitting stops early on convergence, when no
    centroid changes.

    Rows are dropped if the id or vector is null, or if the vector contains a null or its length is
    not `dimensions`. Duplicate rows are kept. With fewer than `k` vectors there is one centroid per
    vector, and empty input gives empty tables. A distance or inertia that overflows a long is null.
    Columns other than vec_id and vector are ignored.
    """

    k: int
    dimensions: int
    rounds: int
    seed: int = 1

    def fit(
        self, df: DataFrame, initial_centroids: Sequence[Sequence[int]] | None = None
    ) -> ClusteringResult:
        """Cluster (vec_id, vector) rows with integer ids and integer vectors.

        Pass the k centroids of an earlier fit as `initial_centroids` to warm-start. With zero
        `rounds`, new vectors are only assigned to those centroids.
        """
        if not 0 < 8 * self.k * self.dimensions <= broadcast_limit(df):
            raise ValueError(
                "There must be centroids, and they must fit the broadcast limit."
            )
        spark = df.sparkSession
        broadcast = spark.sparkContext.broadcast
        valid_df = df.selectExpr(
            "bigint(vec_id)", "CAST(vector AS array<bigint>)"
        ).filter(
            f"vec_id IS NOT NULL AND size(vector) = {self.dimensions}"
            " AND forall(vector, x -> x IS NOT NULL)"
        )
        if initial_centroids is None:
            centroids = self._first_centroids(valid_df)
        else:
            centroids = np.array(initial_centroids, np.int64).reshape(
                self.k, self.dimensions
            )
        blocks_df = _checkpoint_members(
            valid_df, partial(_assign_clusters, broadcast(centroids))
        )
        scan_counts = []
        for _ in range(self.rounds):
            new_centroids, radii, n_scanned = _means(blocks_df, centroids)
            if np.array_equal(new_centroids, centroids):
                break
            update, centroids = (
                CentroidUpdate.between(centroids, new_centroids, radii),
                new_centroids,
            )
            blocks_df = _checkpoint_members(
                blocks_df, partial(_reassign_clusters, broadcast(tuple(update)))
            )
            scan_counts.append(n_scanned)

        schema = "vec_id bigint, cluster int, distance bigint, scanned boolean"
        members_df = blocks_df.mapInArrow(
            partial(_emit_assignments, broadcast(centroids)), schema
        )
        inertia = F.expr("IF(count(distance) = count(*), try_sum(distance), NULL)")
        totals_df = members_df.groupBy("cluster").agg(
            F.count("*"), inertia, F.count_if("scanned")
        )
        cluster_stats = {cluster: stats for cluster, *stats in totals_df.collect()}
        clusters_df = create_local_df(
            spark,
            [
                (i, c, *cluster_stats.get(i, (0, 0))[:2])
                for i, c in enumerate(centroids.tolist())
            ],
            "cluster int, centroid array<bigint>, size bigint, inertia bigint",
        )
        scan_counts.append(sum(n_scanned for *_, n_scanned in cluster_stats.values()))
        return ClusteringResult(members_df.drop("scanned"), clusters_df, scan_counts)

    def _first_centroids(self, df: DataFrame) -> np.ndarray:
        id_hash = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("vec_id").cast("string")), 256
        )
        sample = (
            df.select(id_hash.alias("draw"), "vector")
            .orderBy("draw", "vector")
            .take(self.k)
        )
        return np.array([row.vector for row in sample], np.int64).reshape(
            -1, self.dimensions
        )


def _checkpoint_members(
    df: DataFrame, assign_fn: Callable[[Batches], Iterator[ClusterMembers]]
) -> DataFrame:
    def serialize_members(batches: Batches) -> Batches:
        for members in assign_fn(batches):
            yield pa.record_batch(
                {"arrays": pa.array([serialize_arrays(*members)], pa.binary())}
            )

    return checkpoint(df.mapInArrow(serialize_members, "arrays binary"))


def _assign_clusters(
    centroids: Broadcast, batches: Batches
) -> Iterator[ClusterMembers]:
    rows_per_block = max(1, _VALUES_PER_BLOCK // max(centroids.value.shape))
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            ids, vectors = batch.slice(start, rows_per_block).columns
            x = vectors.flatten().to_numpy().reshape(len(ids), -1)
            min_dtype = np.min_scalar_type(min(int(x.min()), -1 - int(x.max())))
            yield ClusterMembers.nearest(
                ids.to_numpy(), x.astype(min_dtype), centroids.value
            )


def _reassign_clusters(update: Broadcast, batches: Batches) -> Iterator[ClusterMembers]:
    return (
        ClusterMembers(*arrays).after(CentroidUpdate(*update.value))
        for arrays in unpacked(batches)
    )


def _emit_assignments(centroids: Broadcast, batches: Batches) -> Batches:
    for ids, x, cluster, *_, scanned in unpacked(batches):
        squared_distance = paired_squared_distances(x, centroids.value[cluster])
        overflow = squared_distance > _MAX_LONG
        distance = pa.array(
            np.where(overflow, 0, squared_distance).astype(np.int64), mask=overflow
        )
        names = ["vec_id", "cluster", "distance", "scanned"]
        yield pa.record_batch([ids, cluster, distance, scanned], names=names)


def _compute_partition_totals(shape: tuple[int, int], batches: Batches) -> Batches:
    """Sum one partition's vectors by cluster and component, with per-cluster counts and radii."""
    sums = np.zeros(shape, object)
    radii = np.zeros(shape[0])
    sizes, n_scanned = np.zeros((2, shape[0]), np.int64)
    for members in map(ClusterMembers._make, unpacked(batches)):
        for cluster, indices in group_indices_by_value(members.cluster).items():
            # Sum the high and low 32 bits separately to avoid overflow within a block.
            halves = np.divmod(members.x[indices].astype(np.int64), 2**32)
            high, low = np.sum(halves, axis=1).astype(object)
            sums[cluster] += high * 2**32 + low
            sizes[cluster] += len(indices)
            n_scanned[cluster] += members.scanned[indices].sum()
            radii[cluster] = max(radii[cluster], members.upper[indices].max())
    cluster, component = np.indices(shape, np.int32).reshape(2, -1)
    totals = pa.array(sums.ravel().tolist(), pa.decimal128(38, 0))
    columns = [
        cluster,
        component,
        totals,
        sizes[cluster],
        n_scanned[cluster],
        radii[cluster],
    ]
    names = ["cluster", "component", "total", "n", "n_scanned", "radius"]
    yield pa.record_batch(columns, names=names).filter(sizes[cluster] > 0)


def _means(
    blocks_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the new centroids, the radii around the current ones, and the scanned vector count."""
    totals_df = (
        blocks_df.mapInArrow(
            partial(_compute_partition_totals, centroids.shape), _TOTALS_SCHEMA
        )
        .groupBy("cluster", "component")
        .agg(
            *(F.sum(name).alias(name) for name in ("total", "n", "n_scanned")),
            F.max("radius"),
        )
        .selectExpr(
            "* EXCEPT (total, n)", "total DIV n - int(total % n < 0) AS floored_mean"
        )
    )
    cluster, component, n_scanned, radius, mean = map(
        np.asarray, totals_df.toArrow().columns
    )
    new_centroids = centroids.copy()
    radii = np.zeros(len(centroids))
    new_centroids[cluster, component], radii[cluster] = mean, radius
    return new_centroids, radii, int(n_scanned[component == 0].sum())
