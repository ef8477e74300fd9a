"""Tests for scoring multiple k-NN configurations from shared neighbour lists."""

import numpy as np

from holdshort.cluster import create_local_df
from holdshort.operators.neighbors import WEIGHTINGS, predict_by_vote
from tests.helpers import assert_rows


def test_scores_all_configs_without_rescanning_neighbors(spark, capsys):
    rng = np.random.default_rng(0)
    metrics = "euclidean", "manhattan"
    configs = [
        (metric, k, weighting)
        for metric in metrics
        for k in (1, 3, 9)
        for weighting in WEIGHTINGS
    ]
    rows, expected = [], []
    for query_id in range(1, 12):
        distances, labels = np.sort(rng.random(query_id)), rng.integers(0, 2, query_id)
        neighbors = [{"distance": d, "y": y} for d, y in zip(distances, labels)]
        rows.append((query_id, metrics[query_id % 2], neighbors))
        for config_index, (metric, k, weighting) in enumerate(configs):
            if metric == metrics[query_id % 2]:
                weights = 1 / distances[:k] if weighting == "distance" else None
                expected.append(
                    (query_id, config_index, np.average(labels[:k], weights=weights))
                )
    schema = "id long, metric string, neighbors array<struct<distance double, y long>>"
    scores_df = predict_by_vote(
        create_local_df(spark, rows, schema), "y", configs
    ).select("id", "ballot_no", "score")
    assert_rows(scores_df, expected)
    scores_df.explain()
    assert "aggregate(" not in capsys.readouterr().out
