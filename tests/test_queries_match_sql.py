"""Tests that query results match their reference SQL wherever they can be expressed in SQL."""

import re

import pytest

from holdshort.plans import (
    associations,
    associations_sql,
    features,
    training,
)
from tests.helpers import assert_matches_sql

PARTIAL_SQL_REFERENCES = {
    associations.chi_square_associations: (
        associations_sql.CHI_SQUARE_STATISTICS,
        "p_value",
    ),
    associations.correlation_tests: (
        associations_sql.CORRELATION_STATISTICS,
        "p_value",
    ),
    associations.biserial_correlation: (
        associations_sql.POINT_BISERIAL_CORRELATION,
        "biserial",
    ),
    associations.delay_anova: (associations_sql.DELAY_ANOVA_STATISTICS, "p_value"),
}
QUERIES = [*PARTIAL_SQL_REFERENCES]


@pytest.mark.parametrize("query", PARTIAL_SQL_REFERENCES)
def test_statistics_match_reference_sql(query, result_of, data_dir):
    sql, excluded_col = PARTIAL_SQL_REFERENCES[query]
    assert_matches_sql(result_of(query).drop_columns(excluded_col), sql, data_dir)


def test_query_uses_column_pruning_and_predicate_pushdown(spark, data_dir, capsys):
    associations.biserial_correlation(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(is_delayed, [0,1])]" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema == "flight:double,dep_time:double,duration:double,is_delayed:int"


@pytest.mark.parametrize(
    "query", [features.engineered_features, training.gaussian_nb_scores]
)
def test_features_and_scores_are_added_without_shuffle(query, spark, data_dir, capsys):
    query(spark, data_dir).explain()
    assert not re.search(
        r"- Exchange|NestedLoop|Cartesian|EvalPython", capsys.readouterr().out
    )
