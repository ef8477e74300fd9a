"""Tests for binning numeric values into quartile items."""

import math

from holdshort.features.items import build_quartile_items


def test_quartile_items_use_precomputed_labels(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, None, math.nan, math.inf, -math.inf]
    df = spark.createDataFrame([(value,) for value in values], "`a.b` double")
    items_df = df.select(build_quartile_items(df, ["a.b"])[0].alias("item"))
    expected = [f"a.b=Q{quartile}" for quartile in (1, 2, 3, 4, 4)] + [None] * 4
    assert [item for (item,) in items_df.collect()] == expected
    assert "concat" not in items_df._jdf.queryExecution().optimizedPlan().toString()
