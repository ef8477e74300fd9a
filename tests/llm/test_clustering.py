"""Test exact k-means with geometric bounds against Lloyd's algorithm in Python integers."""

import pickle
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm.clustering import KMeansClustering
from holdshort.llm.drift_bounds import (
    ClusterMembers,
    CentroidUpdate,
    max_distance_decrease,
)
from holdshort.llm.queries import centroid_clusters
from tests.helpers import assert_rows, records

SCHEMA = "vec_id long, vector array<long>"


def run_reference_kmeans(rows, k, rounds):
    """Return (vec_id, cluster, squared distance) for every row, and the final centroids."""

    def find_nearest_centroid(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, c)), i)
            for i, c in enumerate(centroids)
        )

    shuffled = sorted(
        (sha256(f"1:{vec_id}".encode()).hexdigest(), vector) for vec_id, vector in rows
    )
    centroids = [vector for _, vector in shuffled[:k]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, vector in rows:
            groups[find_nearest_centroid(vector)[1]].append(vector)
        centroids = [
            [sum(x) // len(g) for x in zip(*g)] or c for g, c in zip(groups, centroids)
        ]
    return [
        (vec_id, *reversed(find_nearest_centroid(vector))) for vec_id, vector in rows
    ], centroids


def make_blobs(n, dimensions, n_blobs, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.integers(-3000, 3000, (n_blobs, dimensions))
    return centers[rng.integers(0, n_blobs, n)] + rng.integers(
        -300, 300, (n, dimensions)
    )


def assert_matches_reference_kmeans(df, rows, k, rounds):
    result = KMeansClustering(k, len(rows[0][1]), rounds).fit(df)
    members, centroids = run_reference_kmeans(rows, k, rounds)
    assert_rows(result.members, members)
    distances = [
        [d for _, cluster, d in members if cluster == i] for i in range(len(centroids))
    ]
    expected_clusters = [
        (i, c, len(d), sum(d)) for i, (c, d) in enumerate(zip(centroids, distances))
    ]
    assert records(result.clusters) == expected_clusters
    return result


@pytest.mark.parametrize("dimensions", [1, 2, 3, 20])
def test_distance_decrease_bound_holds_for_points_in_sphere(dimensions):
    rng = np.random.default_rng(dimensions)
    bound_ratios = []
    for _ in range(300):
        center, step = rng.normal(0, [[3], [1]], (2, dimensions))
        radius = rng.exponential()
        directions = rng.normal(size=(2000, dimensions))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        points = center + radius * directions * rng.uniform(0, 3, (2000, 1)).clip(max=1)
        decreases = np.linalg.norm(points, axis=1) - np.linalg.norm(
            points - step, axis=1
        )
        (bound,) = max_distance_decrease(center[None], np.array([radius]), step)
        assert decreases.max() <= bound <= np.linalg.norm(step) * 1.00001
        bound_ratios.append(bound / np.linalg.norm(step))
    assert np.mean(bound_ratios) < 0.7


def test_geometric_bound_scans_fewer_vectors_than_full_drift_bound():
    rng = np.random.default_rng(0)
    old = np.array([[0, 0], [1000, 0]])
    new = np.array([[0, 0], [1400, 0]])
    x = np.column_stack([rng.integers(-50, 50, 500), rng.integers(-900, 900, 500)])
    members = ClusterMembers.nearest(np.arange(500), x, old)
    update = CentroidUpdate.between(old, new, np.array([members.upper.max(), 0]))
    full_drift_update = update._replace(
        loosening=np.array([400.0, 0]), clearance=np.zeros(2)
    )
    relaxed_members = members._replace(lower=members.lower - 300)
    assert not relaxed_members.after(
        update._replace(clearance=np.zeros(2))
    ).scanned.any()
    assert relaxed_members.after(full_drift_update).scanned.mean() > 0.5


def test_clustered_vectors_match_reference_with_few_scans(spark):
    rows = list(enumerate(make_blobs(1500, 3, 12).tolist()))
    result = assert_matches_reference_kmeans(
        create_local_df(spark, rows, SCHEMA).repartition(5), rows, 12, 6
    )
    assert result.n_scanned[0] == 1500 and result.n_scanned[-1] < 300


def test_handles_ties_duplicates_and_empty_clusters(spark):
    x = np.random.default_rng(1).integers(-2, 2, (600, 2))
    x[::3] = [1, -1]
    rows = [*enumerate(x.tolist()), (7, [0, 0]), (7, [0, 0])]
    invalid_rows = [
        (None, [0, 0]),
        (900, None),
        (901, []),
        (902, [1, None]),
        (903, [1, 2, 3]),
    ]
    df = create_local_df(spark, rows + invalid_rows, SCHEMA).withColumn(
        "cluster", F.lit("mine")
    )
    result = assert_matches_reference_kmeans(df, rows, 16, 3)
    assert result.clusters.filter("size = 0").count() > 0


def test_large_magnitude_vectors_are_clustered_exactly(spark):
    offsets = np.random.default_rng(2).integers(0, 9, (60, 2)).tolist()
    rows = [(i, [(i % 3 - 1) * 2**62 + a, b]) for i, (a, b) in enumerate(offsets)]
    assert_matches_reference_kmeans(create_local_df(spark, rows, SCHEMA), rows, 12, 2)


def test_distance_is_null_on_long_overflow(spark):
    df = create_local_df(spark, [(1, [-(2**40)]), (2, [2**40]), (3, [0])], SCHEMA)
    result = KMeansClustering(k=1, dimensions=1, rounds=1).fit(df)
    assert_rows(result.members, [(1, 0, None), (2, 0, None), (3, 0, 0)])
    assert records(result.clusters) == [(0, [0], 3, None)]


def test_handles_fewer_vectors_than_centroids_and_empty_input(spark):
    rows = [(4, [1, 1]), (9, [127, -128])]
    assert_matches_reference_kmeans(create_local_df(spark, rows, SCHEMA), rows, 16, 1)
    result = KMeansClustering(16, 2, 1).fit(create_local_df(spark, [], SCHEMA))
    assert result.members.count() == result.clusters.count() == 0


def test_executors_can_deserialize_broadcasts_without_this_package(spark):
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        KMeansClustering(1, 1, 1).fit(create_local_df(spark, [(1, [1])], SCHEMA))
    assert b"holdshort" not in pickle.dumps(
        [call.args for call in broadcast_spy.call_args_list]
    )


def test_job_skips_invalid_embeddings(spark, tmp_path):
    valid_rows = [(1, [0.5] * 64), (2, [-0.001] * 64)]
    suffixes = [np.nan], [np.inf], [None], [], [0, 0]
    invalid_rows = [
        (i, [0.0] * 63 + suffix) for i, suffix in enumerate(suffixes, start=3)
    ]
    df = create_local_df(
        spark,
        [*valid_rows, *invalid_rows, (9, None)],
        "vec_id long, embedding array<float>",
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    digests = [
        sha256(",".join([value] * 64).encode()).hexdigest() for value in ("32", "-1")
    ]
    result = centroid_clusters(spark, str(tmp_path)).drop("cluster")
    assert_rows(result, [(1, 0, 0, 0, digests[0]), (2, 0, 0, 0, digests[1])])


def test_stops_early_when_centroids_converge(spark):
    rows = list(enumerate(make_blobs(60, 2, 3).tolist()))
    result = assert_matches_reference_kmeans(
        create_local_df(spark, rows, SCHEMA), rows, 3, 200
    )
    assert len(result.n_scanned) < 10


def test_fit_supports_warm_start_and_assignment_only(spark):
    rows = list(enumerate(make_blobs(200, 3, 1).tolist()))
    df, (members, centroids) = create_local_df(
        spark, rows, SCHEMA
    ), run_reference_kmeans(rows, 5, 3)
    _, previous_centroids = run_reference_kmeans(rows, 5, 2)
    assert previous_centroids != centroids
    assert_rows(
        KMeansClustering(5, 3, rounds=1).fit(df, previous_centroids).members, members
    )
    assigned = KMeansClustering(5, 3, rounds=0).fit(df.filter("vec_id < 2"), centroids)
    assert_rows(assigned.members, members[:2])
