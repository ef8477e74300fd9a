"""Compare the exact corpus jobs with brute-force SQL on the supplied corpus."""

import duckdb
import pytest

from holdshort.llm import queries, queries_sql
from tests.helpers import assert_rows, get_data_dir, records

QUERIES = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES_SQL,
    queries.quality_rules: queries_sql.QUALITY_BASE_RULE_SQL,
    queries.exact_top_k: queries_sql.EXACT_TOP_K_SQL,
    queries.filter_audit: queries_sql.FILTER_AUDIT_SQL,
    queries.centroid_clusters: queries_sql.CENTROID_CLUSTERS_SQL,
}


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.mark.parametrize("query", QUERIES)
def test_job_matches_reference_sql_on_shared_columns(query, result_of, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(QUERIES[query]).to_arrow_table()
    assert len(expected)
    assert_rows(result_of(query).select(expected.column_names), records(expected))
