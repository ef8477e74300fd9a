"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.operators.joins import find_hot_keys, salted_join


def connected_components(df: DataFrame) -> DataFrame:
    """Return (node, component) rows for a two-column edge list of any orderable node type.

    A component is identified by its smallest node, which is omitted from the output: a node without
    a row is its own component. Self-loops and edges with a null endpoint are ignored.

    In each iteration a node takes its smallest lower neighbour as its parent. The parent edge is
    relinked to the grandparent, and every other edge to the parents of its endpoints, until only
    star graphs remain (Liu and Tarjan, 2019). Each iteration halves path lengths, and high-degree
    nodes are salted to avoid skew.
    """
    edges_df = checkpoint(
        _deduplicate_edges(df.toDF("a", "b").withColumn("moved", F.lit(True)))
    )
    while True:
        n_edges, has_changes = edges_df.agg(F.count("*"), F.bool_or("moved")).first()
        if not has_changes:
            return edges_df.selectExpr("high AS node", "low AS component")
        edges_df = checkpoint(_deduplicate_edges(_relink_to_parents(edges_df, n_edges)))


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return (
        edges_df.filter("a != b")
        .groupBy(*endpoints)
        .agg(F.bool_or("moved").alias("moved"))
    )


def _relink_to_parents(edges_df: DataFrame, n_edges: int) -> DataFrame:
    hot_keys = find_hot_keys(
        edges_df.selectExpr("explode(array(high, low)) AS node"), ["node"], 2 * n_edges
    )
    parents_df = edges_df.groupBy("high").agg(F.min("low"))
    for join_key, salt_column in (("high", "low"), ("low", "high")):
        edges_df = salted_join(
            edges_df,
            parents_df.toDF(join_key, f"above_{join_key}"),
            [join_key],
            salt_column,
            "left",
            hot_keys,
        )
    return edges_df.selectExpr(
        "IF(low = above_high, high, above_high) AS a",
        "nvl(above_low, low) AS b",
        "low != above_high OR above_low IS NOT NULL AS moved",
    )


def with_component(
    df: DataFrame, components_df: DataFrame, node_column: str, salt_column: str
) -> DataFrame:
    """Add the `component` of each row's `node_column`, salting hot keys by `salt_column`."""
    joined_df = salted_join(
        df,
        components_df.toDF(node_column, "component"),
        [node_column],
        salt_column,
        "left",
    )
    return joined_df.withColumn("component", F.coalesce("component", node_column))
