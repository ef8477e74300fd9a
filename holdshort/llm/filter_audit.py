"""Audit the removal counts and cost of document filters under every filter order.

The corpus is scanned once and aggregated into cells: row counts per part and bitmask of failed
filters. A recursive query then evaluates all permutations over those cells, so the cost of
processing the corpus is independent of the number of permutations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.functions.scalars import quoted
from holdshort.operators.joins import Lookup

# The report has n! x n rows per part, which is 322,560 for eight filters.
MAX_FILTERS = 8

# Cell predicates for each count. `applied` is the mask of earlier filters, `bit` the current one.
_REMOVED_AT_STEP_SQL = "cell.mask & bit != 0 AND cell.mask & applied = 0"
_STEP_COUNT_CONDITIONS = {
    "kept": "cell.mask & (applied | bit) = 0",
    "removed": _REMOVED_AT_STEP_SQL,
    "redundant": "cell.mask & bit != 0 AND cell.mask & applied != 0",
    "unique_fails": "cell.mask = bit",
}

# Recursion level n holds every sequence of n distinct filters, with the counts for its last step.
# LIMIT ALL disables Spark's recursive CTE row limit, which inputs with many parts would exceed.
_PREFIXES_SQL = """
WITH RECURSIVE prefixes(part, prefix, applied, counts) AS (
    SELECT part, '', 0, CAST(NULL AS array<bigint>) FROM {{cells}}
    UNION ALL
    SELECT prefixes.part, prefix || letter, applied | bit, array({counts})
    FROM prefixes JOIN {{cells}} AS of_part ON prefixes.part = of_part.part
    LATERAL VIEW inline(array({letters})) AS letter, bit
    WHERE applied & bit = 0
)
SELECT part, prefix, counts FROM prefixes LIMIT ALL
"""


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text for exact duplicate detection."""
    return F.unhex(F.sha2(text, 256))


def with_duplicate_flag(
    df: DataFrame, digest_column: str = "digest", id_column: str = "doc_id"
) -> DataFrame:
    """Set `is_copy` to whether a row with a smaller id has the same digest.

    Rows tied for the smallest id are not flagged, nor are rows with a null id or digest. `df` is
    read more than once, so it should be materialised and exclude the document text.
    """
    first_ids = (
        df.groupBy(digest_column)
        .agg(F.min(id_column).alias("_first_id"), F.count("*").alias("_n"))
        .filter("_n > 1")
        .drop("_n")
    )
    packed = df.select(digest_column, id_column, F.struct("*").alias("_row"))
    joined = Lookup.of(first_ids).attach(packed, [digest_column], spread_by=id_column)
    is_duplicate = (F.col(id_column) > F.col("_first_id")).eqNullSafe(True)
    return joined.select(
        F.col("_row").withField("is_copy", is_duplicate).alias("_row")
    ).select("_row.*")


def count_by_failure_mask(
    df: DataFrame,
    failures: Sequence[Column],
    part: Column,
    tracked: Sequence[Column] = (),
) -> DataFrame:
    """Return a `cells` array per part, with total and tracked row counts for each failure mask."""
    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failures)
    )
    tracked_flags = [condition.alias(f"kind{i}") for i, condition in enumerate(tracked)]
    counts = F.array(
        F.count("*"), *(F.count_if(f"kind{i}") for i in range(len(tracked_flags)))
    )
    part = F.coalesce(part.cast("string"), F.lit(""))
    return (
        df.select(part.alias("part"), mask.alias("mask"), *tracked_flags)
        .groupBy("part", "mask")
        .agg(counts.alias("sizes"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("mask", "sizes")).alias("cells"))
    )


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    tracked: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of counts per `part`, `filter_order` and `step`, including zero counts.

    `failures` maps each filter's single-letter name to its failure condition. The counts are
    `kept` (remaining after the step), `removed` (dropped by it), `redundant` (failing it, but
    removed earlier), `unique_fails` (failing only this filter) and, for each name in `tracked`, the
    removed rows matching its condition. `shapley` is the filter's `removed` count summed over all
    orders, which is n! times its Shapley value.

    Null conditions are treated as false and null parts as the empty string. Rows are not
    deduplicated. Empty input gives empty output. Other columns of `df` are ignored, even if their
    names collide with internal ones.
    """
    tracked = tracked or {}
    has_valid_names = all(len(name) == 1 and name.isalpha() for name in failures)
    if not (has_valid_names and 0 < len(failures) <= MAX_FILTERS):
        raise ValueError(f"Name 1 to {MAX_FILTERS} filters, each by a single letter.")
    cells = checkpoint(
        count_by_failure_mask(df, list(failures.values()), part, list(tracked.values()))
    )
    prefixes = checkpoint(_expand_filter_prefixes(cells, list(failures), len(tracked)))

    steps = prefixes.filter(F.length("prefix") == len(failures)).selectExpr(
        "part",
        "prefix AS filter_order",
        f"explode(sequence(1, {len(failures)})) AS step",
    )
    count_exprs = [
        f"counts[{i}] AS {quoted(name)}"
        for i, name in enumerate([*_STEP_COUNT_CONDITIONS, *tracked])
    ]
    filter_window = "PARTITION BY part, substring(filter_order, step, 1)"
    return (
        steps.withColumn("prefix", F.left("filter_order", "step"))
        .join(prefixes, ["part", "prefix"])
        .selectExpr("part", "filter_order", "step", *count_exprs)
        .withColumn("shapley", F.expr(f"sum(removed) OVER ({filter_window})"))
    )


def rank_filter_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the `cost` and `rank` of each audited `filter_order` per part, lowest cost first.

    Every order keeps the same rows, but each filter incurs a cost per input row. `costs` maps
    filter names to that cost, which defaults to zero. Ties are broken alphabetically.
    """
    unit_costs = [
        F.when(F.col("letter") == name, float(cost)) for name, cost in costs.items()
    ]
    step_cost = F.coalesce(*unit_costs, F.lit(0.0)) * (F.col("kept") + F.col("removed"))
    steps = audit.withColumn("letter", F.expr("substring(filter_order, step, 1)"))
    # Sum in sorted order so that floating-point rounding cannot change the ranks between runs.
    total_cost = F.aggregate(
        F.sort_array(F.collect_list(step_cost)), F.lit(0.0), lambda acc, x: acc + x
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY part ORDER BY cost, filter_order) AS rank"
    )
    return (
        steps.groupBy("part", "filter_order")
        .agg(total_cost.alias("cost"))
        .selectExpr("*", rank_expr)
    )


def _expand_filter_prefixes(
    cells: DataFrame, filter_names: Sequence[str], n_tracked: int
) -> DataFrame:
    def build_count_expr(condition: str, index: int = 0) -> str:
        return f"aggregate(cells, 0L, (n, cell) -> n + IF({condition}, cell.sizes[{index}], 0))"

    count_exprs = [*map(build_count_expr, _STEP_COUNT_CONDITIONS.values())]
    count_exprs += [
        build_count_expr(_REMOVED_AT_STEP_SQL, index)
        for index in range(1, n_tracked + 1)
    ]
    filter_structs = [
        f"struct('{name}', {1 << bit})" for bit, name in enumerate(filter_names)
    ]
    sql = _PREFIXES_SQL.format(
        counts=", ".join(count_exprs), letters=", ".join(filter_structs)
    )
    return cells.sparkSession.sql(sql, cells=cells)
