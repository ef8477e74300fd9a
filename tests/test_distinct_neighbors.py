"""Tests for nearest-neighbour graphs over points that are known to be distinct."""

from holdshort.operators import neighbors


def test_are_distinct_builds_same_graph_without_salted_join_or_ranking(
    spark, monkeypatch
):
    points_df = spark.range(1600).selectExpr(
        "double(id % 40) AS x", "double(id DIV 40) AS y", "id"
    )
    expected = neighbors.build_neighbor_graph(
        points_df, ["x", "y"], 6, ["id"]
    ).collect()
    for func_name in ("salted_join", "top_per_group"):
        monkeypatch.setattr(neighbors, func_name, None)
    actual_df = neighbors.build_neighbor_graph(
        points_df, ["x", "y"], 6, ["id"], are_distinct=True
    )
    assert sorted(actual_df.collect()) == sorted(expected)
