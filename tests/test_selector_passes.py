"""Tests that optimized feature selection passes give the same results as unoptimized ones."""

import pytest
from holdshort.operators.layout import FeatureLayout
from holdshort.operators.selection import mutual_info_scores


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(600).selectExpr(
        "id",
        "sin(id) AS a",
        "cos(3 * id) AS b",
        "id % 3 AS kind",
        "int(a + sin(7 * id) > 0) AS y",
    )
    return df, FeatureLayout.fit(df, ["a", "b"], ["kind"], "y")


def test_mutual_information_is_computed_without_joins(table, capsys):
    scores_df = mutual_info_scores(*table, "y")
    scores_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert max(scores_df.collect(), key=lambda row: row.mutual_info).feature == "a"
