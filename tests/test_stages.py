"""Tests for preprocessing with `pyspark.ml` pipelines."""

import numpy as np
import pytest
from holdshort.plans import features, features_sql
from holdshort.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    records,
)


def test_reloaded_feature_pipeline_produces_scaled_matrix(spark, data_dir):
    matrix_df = features.pipeline_feature_matrix(spark, data_dir)
    assert_matches_sql(matrix_df, features_sql.SCALED_FEATURE_MATRIX, data_dir)
