import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from holdshort.cluster import create_local_df
from holdshort.models.base import training_bit
from holdshort.operators import cells, oversampling
from holdshort.operators.kdtree import KdTree
from holdshort.operators.neighbors import (
    parse_metric_power,
    nearest_neighbors,
    predict_by_vote,
)
from holdshort.operators.oversampling import generate_synthetic_rows
from tests.helpers import assert_rows, to_pandas_by_row_id, records, training_set

COORDINATE_COLUMNS = ["a", "b", "c"]


def make_points_table(spark, x, masks=None):
    masks = np.ones(len(x), int) if masks is None else masks
    schema = "id bigint, mask int, a double, b double, c double"
    return create_local_df(spark, zip(range(len(x)), masks, *x.T), schema)


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(
    arrays(float, (60, 2), elements=st.integers(-3, 3)), st.booleans(), st.floats(0, 3)
)
def test_radius_query_returns_leaf_of_every_point_in_range(points, is_sample, radius):
    tree = KdTree.build(points[:30] if is_sample else points, 4, is_sample)
    leaves = {leaf for leaf, _ in tree.leaves_within(points[:1], np.array([radius]), 2)}
    is_in_range = np.linalg.norm(points - points[0], axis=1) <= radius
    assert set(tree.leaf_of(points[is_in_range])) <= leaves


def test_oversized_cells_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_SAMPLE", 500)
    points_df = make_points_table(
        spark, np.random.default_rng(0).normal(size=(20_000, 3))
    )
    assigned_df = cells.Cells.fit(
        points_df, COORDINATE_COLUMNS, "id", 20_000, least_cells=100
    ).locate(points_df)
    assert (
        max(n for _, n in records(assigned_df.groupBy("_cell").count()))
        < 2 * cells.SMALLEST_CELL
    )


def test_neighbors_match_brute_force_with_ties_duplicates_and_masks(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 12, (4500, 3)).astype(float)
    x[::3] = 6
    x[1] = 1e6
    masks = rng.integers(1, 4, len(x))
    points_df = make_points_table(spark, x, masks)
    metrics = ["euclidean", "manhattan", "minkowski:3"]
    neighbors_df = nearest_neighbors(
        points_df.where("id < 1200"),
        points_df,
        COORDINATE_COLUMNS,
        7,
        ["id"],
        metrics,
        "mask",
    )
    results = records(neighbors_df.select("id", "metric", "neighbors"))
    assert len(results) == 1200 * len(metrics)
    for query_id, metric, neighbors in results:
        p = parse_metric_power(metric)
        power_sums = np.where(
            masks & masks[query_id], (np.abs(x - x[query_id]) ** p).sum(axis=1), np.inf
        )
        nearest_ids = np.argsort(power_sums, kind="stable")[:7]
        assert [neighbor["id"] for neighbor in neighbors] == nearest_ids.tolist()
        assert np.allclose(
            [n["distance"] for n in neighbors], power_sums[nearest_ids] ** (1 / p)
        )


def test_approximate_neighbor_distances_are_within_tolerance(spark):
    queries, x = np.split(np.random.default_rng(0).normal(size=(4300, 3)), [300])
    queries_df = make_points_table(spark, queries)
    candidates_df = make_points_table(spark, x)
    neighbors_df = nearest_neighbors(
        queries_df, candidates_df, COORDINATE_COLUMNS, 9, ["id"], slack=1
    )
    for query_id, distances in records(neighbors_df.select("id", "neighbors.distance")):
        exact_distances = np.sort(np.linalg.norm(x - queries[query_id], axis=1))[:9]
        assert (exact_distances - 1e-12 <= distances).all() and (
            distances <= 2 * exact_distances
        ).all()


def test_voting_handles_exact_matches_ties_and_too_few_candidates(spark):
    schema = "id bigint, mask int, x double, y int"
    candidates_df = create_local_df(
        spark, [(1, 1, 0.0, 1), (2, 1, 1.0, 0), (3, 1, -1.0, 0)], schema
    )
    queries_df = create_local_df(
        spark, [(1, 1, 0.0, 0), (2, 1, 0.25, 0), (3, 2, 0.0, 0)], schema
    )
    neighbors_df = nearest_neighbors(
        queries_df, candidates_df, ["x"], 5, ["id", "y"], mask="mask"
    )
    vote_configs = [
        ("euclidean", *params)
        for params in [(2, "uniform"), (5, "uniform"), (2, "distance")]
    ]
    assert_rows(
        predict_by_vote(neighbors_df, "y", vote_configs).select(
            "id", "ballot_no", "score", "prediction"
        ),
        [
            *[(query_id, 0, 0.5, 0) for query_id in (1, 2)],
            *[(query_id, 1, 1 / 3, 0) for query_id in (1, 2)],
            (1, 2, 1.0, 1),
            (2, 2, 0.75, 1),
            *[(3, config_index, None, None) for config_index in range(3)],
        ],
    )


def test_oversampling_uses_only_training_rows_of_each_fold(spark):
    x = np.random.default_rng(0).normal(size=(300, 2))
    data = training_set(spark, x, np.arange(300) % 5 != 0)
    folds = to_pandas_by_row_id(data.rows)["fold"].to_numpy()
    class_sizes = {training_bit(fold): data.class_sizes(fold) for fold in data.folds}
    synthetic = (
        generate_synthetic_rows(data.rows, data.features, class_sizes)
        .toArrow()
        .to_pandas()
    )
    for fold in data.folds:
        fold_rows = synthetic[synthetic["trains"] == training_bit(fold)]
        assert sorted(fold_rows["synthetic_no"]) == list(range(1, 192 - 48 + 1))
        assert set(fold_rows["label"]) == {0} and set(
            fold_rows["base_id"].value_counts()
        ) == {3}
        eligible_ids = np.flatnonzero((np.arange(300) % 5 == 0) & (folds != fold))
        for row in fold_rows.itertuples():
            base = x[row.base_id]
            neighbor = x[row.neighbor_id]
            self_id, *nearest_ids = eligible_ids[
                np.linalg.norm(x[eligible_ids] - base, axis=1).argsort()[:6]
            ]
            assert (
                row.base_id == self_id
                and row.neighbor_id in nearest_ids
                and 0 <= row.gap < 1
            )
            assert np.allclose([row.x0, row.x1], base + row.gap * (neighbor - base))


@pytest.mark.parametrize("sizes", [(1, 5), (3, 3), (0, 0)])
def test_oversampling_skips_single_minority_row_or_balanced_classes(spark, sizes):
    df = create_local_df(spark, [], "row_id bigint, label int, trains int, x double")
    assert generate_synthetic_rows(df, ["x"], {1: sizes}).isEmpty()


def test_oversampling_omits_features_from_neighbor_lists_with_duplicate_ids(
    spark, monkeypatch
):
    def nearest_neighbors_spy(*args, **kwargs):
        neighbors_df = nearest_neighbors(*args, **kwargs)
        neighbor_fields.extend(
            neighbors_df.schema["neighbors"].dataType.elementType.names
        )
        return neighbors_df

    neighbor_fields = []
    monkeypatch.setattr(oversampling, "nearest_neighbors", nearest_neighbors_spy)
    rows = [(i, 1, bit, 100.0 * bit + i) for bit in (2, 4) for i in range(8)]
    df = create_local_df(spark, rows, "row_id bigint, label int, trains int, x double")
    synthetic = generate_synthetic_rows(df, ["x"], {2: (20, 8), 4: (20, 8)}).toPandas()
    expected = (
        100 * synthetic.trains
        + synthetic.base_id
        + synthetic.gap * (synthetic.neighbor_id - synthetic.base_id)
    )
    assert len(synthetic) == 24 and np.allclose(synthetic.x, expected)
    assert "row_id" in neighbor_fields and "x" not in neighbor_fields
