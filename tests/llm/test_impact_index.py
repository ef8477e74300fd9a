import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df
from holdshort.llm.impact_index import ImpactIndex, Shard, quantize_vector
from tests.helpers import assert_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        candidate_ids = [i for i in vectors if i != query_id]
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], vectors[i]))
            for i in candidate_ids
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        )


def test_quantization_rounds_down_and_nulls_non_finite_values(spark):
    df = create_local_df(
        spark, [([0.5, -0.0001, np.nan, np.inf, None],)], "x array<float>"
    )
    assert_rows(df.select(quantize_vector("x", 1024)), [([512, -1, None, None, None],)])


@pytest.mark.parametrize("spread, n_levels", [(500, 63), (500, 2), (2, 63)])
def test_search_matches_brute_force(spark, spread, n_levels):
    matrix = np.random.default_rng(0).integers(-spread, spread + 1, (900, 12))
    matrix[::3], matrix[50] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist()))
    df = create_local_df(spark, vectors.items(), SCHEMA)
    index = ImpactIndex.build(df, n_levels, shard_postings=2000)
    result = index.search(
        df.filter("vec_id % 25 = 0"), 10, skip_own=True, block_components=200
    )
    assert_rows(result, brute_force_top_k(vectors, range(0, 900, 25), 10))


def test_search_terminates_early_when_impacts_are_skewed(spark):
    matrix = (
        np.random.default_rng(0).lognormal(2, 2, (3000, 16)).clip(0, 3000).astype(int)
    )
    index = ImpactIndex.build(
        create_local_df(spark, enumerate(matrix.tolist()), SCHEMA)
    )
    segments = index.segments.filter("shard = 0").toArrow()
    posting_ids = (
        segments["postings"].combine_chunks().flatten().field("vec_id").to_numpy()
    )
    _, scores, n_read = Shard(segments).best(matrix[0], 5)
    assert (
        scores.tolist()
        == sorted(matrix[np.unique(posting_ids)] @ matrix[0], reverse=True)[:5]
    )
    assert n_read < len(posting_ids) / 4


def test_score_threshold_prunes_postings_and_keeps_ties(spark):
    matrix = np.random.default_rng(0).normal(0, 200, (3000, 32)).astype(int)
    index = ImpactIndex.build(
        create_local_df(spark, enumerate(matrix.tolist()), SCHEMA)
    )
    shard = Shard(index.segments.filter("shard = 0").toArrow())
    query = matrix[0, ::-1]
    ids, scores, n_read = shard.best(query, 10)
    assert shard.best(query, 10, int(scores[2]))[0].tolist() == ids[:3].tolist()
    ids_with_threshold, _, n_read_with_threshold = shard.best(
        query, 10, 2 * int(scores[0])
    )
    assert len(ids_with_threshold) == 0 and n_read_with_threshold < n_read / 2


def test_later_shard_batches_return_fewer_candidates_without_losing_recall(
    spark, monkeypatch
):
    candidates_per_shard = []
    find_candidates = ImpactIndex._contenders

    def find_and_count_candidates(index, shards, *args):
        candidates = checkpoint(find_candidates(index, shards, *args))
        candidates_per_shard.append(candidates.count() / len(shards))
        return candidates

    monkeypatch.setattr(ImpactIndex, "_contenders", find_and_count_candidates)
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-500, 500, (3000, 8)).tolist())
    )
    df = create_local_df(spark, vectors.items(), SCHEMA)
    index = ImpactIndex.build(df, shard_postings=300)
    result = index.search(df.filter("vec_id % 200 = 0"), 10, skip_own=True)
    assert_rows(result, brute_force_top_k(vectors, range(0, 3000, 200), 10))
    assert (
        len(candidates_per_shard) == 3
        and candidates_per_shard[-1] < candidates_per_shard[0] / 20
    )


def test_handles_edge_case_rows(spark):
    vectors = {-1: [1, 2], 1: [3], 2: [], 3: [0, 0], 4: [-1, 5, 2**29], 5: [2, 2]}
    ignored_rows = [(None, [9, 9]), (6, None), (7, [9, None]), (5, [2, 2]), (5, [1, 9])]
    df = create_local_df(spark, [*vectors.items(), *ignored_rows], SCHEMA).withColumn(
        "score", F.lit(0)
    )
    result = ImpactIndex.build(df).search(df, 10, skip_own=True)
    assert_rows(result, brute_force_top_k(vectors, vectors, 10))
    assert ImpactIndex.build(df.limit(0)).search(df, 10).count() == 0


def test_large_magnitude_vectors_are_included_and_scored_exactly(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-99, 99, (300, 3)).tolist())
    )
    vectors |= {
        300: [2**50, 2**50, 3],
        301: [2**50, -(2**50), 5],
        302: [0, 0, 2_048_000_000],
    }
    df = create_local_df(spark, vectors.items(), SCHEMA)
    result = ImpactIndex.build(df).search(df.filter("vec_id > 295"), 302, skip_own=True)
    assert_rows(result, brute_force_top_k(vectors, range(296, 303), 302))
    self_match = ImpactIndex.build(df).search(df.filter("vec_id = 300"), 1)
    assert_rows(self_match, [(300, 1, 300, 2**63 - 1)])
