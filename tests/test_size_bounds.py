import numpy as np
import pytest

from holdshort.operators.blocks import coalesce_blocks
from holdshort.operators.layout import MAX_FEATURES_SETTING, FeatureLayout
from tests.helpers import session_setting


def test_blocks_coalesce_to_target_size_preserving_rows_and_order():
    x = np.arange(200.0).reshape(100, 2)
    ids = np.arange(100)
    blocks = zip(np.split(x, 10), np.split(ids, 10))
    x_blocks, id_blocks = zip(*coalesce_blocks(blocks, n_bytes=40 * 24))
    assert list(map(len, id_blocks)) == [40, 40, 20]
    assert (np.concatenate(x_blocks) == x).all() and (
        np.concatenate(id_blocks) == ids
    ).all()
    assert list(coalesce_blocks([])) == []


def test_session_config_limits_model_feature_count(spark):
    df = spark.range(20).selectExpr(
        "double(id) AS x", "id % 5 AS kind", "int(id % 2) AS y"
    )
    layout = FeatureLayout.fit(df, ["x"], ["kind"], "y")
    with session_setting(spark, MAX_FEATURES_SETTING, "6"):
        assert len(layout.model_features()) == 6
    with session_setting(spark, MAX_FEATURES_SETTING, "5"):
        assert len(layout.model_features(["x", "kind_3"])) == 2
        with pytest.raises(ValueError, match=MAX_FEATURES_SETTING):
            layout.model_features()
