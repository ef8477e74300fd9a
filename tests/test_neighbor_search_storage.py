"""Tests that k-NN hyperparameter search stores neighbor lists, not per-setting predictions."""

from holdshort.cluster import create_local_df
from holdshort.models import search
from holdshort.models.knn import NearestNeighbors, NeighborParams
from holdshort.operators.neighbors import predict_by_vote
from tests.helpers import assert_rows, make_concentric_rings, training_set


def test_settings_are_scored_without_checkpointing_predictions(spark, monkeypatch):
    monkeypatch.setattr(search, "checkpoint", None)
    settings = [NeighborParams("manhattan", 1), NeighborParams("euclidean", 3)]
    knn_search = search.Search(
        NearestNeighbors, training_set(spark, *make_concentric_rings(400)), settings
    )
    assert [trial.mean_f1 for trial in knn_search.trials] == [1, 1]
    assert knn_search.held_out_predictions().filter("prediction = label").count() == 400


def test_vote_configs_apply_only_to_matching_metric_in_any_order(spark):
    neighbors = [{"distance": 1.0, "y": 1}, {"distance": 3.0, "y": 0}]
    schema = "metric string, neighbors array<struct<distance double, y long>>"
    neighbors_df = create_local_df(
        spark, [(metric, neighbors) for metric in ("a", "b", "c", None)], schema
    )
    vote_configs = [("b", 1, "uniform"), ("a", 2, "uniform"), ("b", 2, "distance")]
    votes_df = predict_by_vote(neighbors_df, "y", vote_configs).select(
        "metric", "ballot_no", "score"
    )
    assert_rows(votes_df, [("b", 0, 1.0), ("a", 1, 0.5), ("b", 2, 0.75)])
