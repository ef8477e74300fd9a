"""Find candidate pairs among sets that sketches cannot distinguish, without an all-pairs join.

With elements sorted by ascending global frequency, two similar sets must share an element in their
prefixes, and the number of remaining elements bounds their overlap (Xiao et al., 2008). The filter
is exact: it never drops a cross-component pair that could meet the similarity threshold. If it
would emit a large fraction of all pairs in a family of sets, the family is compared in tiles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.llm.set_tiles import find_spanning_edges
from holdshort.operators.joins import Lookup, salted_join

# An element is hot if it generates more than this many candidate pairs per set on average.
_CANDIDATES_PER_SET = 16
# Comparing a pair within a tile is at least this many times cheaper than enumerating it.
_TILE_ADVANTAGE = 20
_CROSS_COMPONENT_PAIRS_SQL = "double(sum(n)) * sum(m) - sum(double(n) * m) AS n_pairs"


def find_candidate_pairs(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate id pairs (a, b), possibly duplicated, from (doc_id, component, elements).

    Sets with the same component and size are first pruned as a group using their best overlap
    bound, so a large component is never self-joined or expanded for a set that cannot match it.
    """
    numbered_sets = checkpoint(
        sets.withColumn("set_no", F.monotonically_increasing_id())
    )
    # The smaller set of a pair needs more remaining elements, so its indexing prefix is shorter.
    is_indexed = F.expr(f"{100 + min_percent} * n_left >= {2 * min_percent} * size")
    prefixes = checkpoint(
        _extract_prefixes(numbered_sets, min_percent).withColumn(
            "is_indexed", is_indexed
        )
    )
    families = _find_dense_families(prefixes)
    if families is None:
        return _enumerate_pairs(prefixes, min_percent)
    members = families.attach(prefixes, ["element"], "set_no", "inner").select(
        "set_no", "family"
    )
    tiled_pairs = find_spanning_edges(
        numbered_sets.join(members.distinct(), "set_no"), min_percent
    )
    sparse_prefixes = families.attach(prefixes, ["element"], "set_no", "anti")
    return tiled_pairs.union(_enumerate_pairs(sparse_prefixes, min_percent))


def _find_dense_families(prefixes: DataFrame) -> Lookup | None:
    """Return (element, family) for hot elements in dense families, or None if no element is hot.

    An element's family is the smallest set_no within two hops via hot elements. Any grouping of
    elements would preserve all edges; this one groups sets sharing a template without iterating.
    """
    hot_elements = Lookup.of(
        prefixes.groupBy("element", "component")
        .agg(
            *map(
                F.expr,
                ["count(*) AS n", "count_if(is_indexed) AS m", "min(set_no) AS hub"],
            )
        )
        .groupBy("element")
        .agg(
            *map(
                F.expr,
                ["sum(n) AS n_sets", _CROSS_COMPONENT_PAIRS_SQL, "min(hub) AS hub"],
            )
        )
        .filter(f"n_pairs > {_CANDIDATES_PER_SET} * n_sets")
    )
    if not hot_elements.n_bytes:
        return None
    families = Lookup.of(
        hot_elements.attach(prefixes, ["element"], "set_no", "inner")
        .groupBy("set_no")
        .agg(
            F.expr("min(hub) AS family"),
            F.expr("collect_list(struct(element, n_pairs)) AS own"),
        )
        .select("family", F.inline("own"))
        .groupBy("element", "n_pairs")
        .agg(F.min("family").alias("family"))
    )
    members = families.attach(prefixes, ["element"], "set_no", "inner").groupBy(
        "family"
    )
    dense_families = Lookup.of(
        families.table.groupBy("family")
        .agg(F.sum("n_pairs").alias("n_listed"))
        .join(members.agg(F.approx_count_distinct("set_no").alias("n_sets")), "family")
        .filter(f"{_TILE_ADVANTAGE} * n_listed >= pow(n_sets, 2)")
    )
    elements = families.view(lambda df: df.drop("n_pairs"))
    return elements.view(
        lambda df: dense_families.attach(df, ["family"], "element", "semi")
    )


def _enumerate_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    inverted_index = prefixes.filter("is_indexed").selectExpr(
        "element",
        "doc_id AS b",
        "component AS component_b",
        "size AS size_b",
        "n_left AS n_left_b",
    )
    group_keys = ["element", "component_b", "size_b"]
    group_bounds = inverted_index.groupBy(*group_keys).agg(
        F.max("n_left_b").alias("n_left_b")
    )
    can_match = f"{100 + min_percent} * least(n_left, n_left_b) >= {min_percent} * (size + size_b)"
    probes = salted_join(prefixes, group_bounds, ["element"], "doc_id").filter(
        f"component != component_b AND size_b <= size AND {can_match}"
    )
    pairs = probes.drop("n_left_b").join(inverted_index, group_keys).filter(can_match)
    return pairs.selectExpr("doc_id AS a", "b")


def _extract_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix elements with `n_left`, the element count from that position on."""
    sized_sets = sets.withColumn("size", F.size("elements").cast("long"))
    set_cols = ["set_no", "doc_id", "component", "size"]
    set_elements = sized_sets.select(*set_cols, F.explode("elements").alias("element"))
    # An element found in only one component cannot contribute to cross-component overlap.
    shared_elements = (
        set_elements.groupBy("element")
        .agg(
            F.count("*").alias("n_sets"),
            F.expr("min(component) != max(component) AS bridges"),
        )
        .filter("bridges")
    )
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("n_sets", "element")))[
        "element"
    ]
    min_overlap = f"(size * {min_percent} + 99) DIV 100"
    prefix_sql = f"slice(shared, 1, int(greatest(0, size(shared) - {min_overlap} + 1)))"
    return (
        salted_join(set_elements, shared_elements, ["element"], "set_no")
        .groupBy(*set_cols)
        .agg(sorted_by_frequency.alias("shared"))
        .selectExpr(
            *set_cols, "bigint(size(shared)) AS n_shared", f"{prefix_sql} AS front"
        )
        .select("*", F.posexplode("front").alias("place", "element"))
        .selectExpr("element", *set_cols, "n_shared - place AS n_left")
    )
