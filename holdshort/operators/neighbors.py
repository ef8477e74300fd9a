"""An exact k-nearest-neighbour join that avoids comparing all pairs.

Space is partitioned into cells with equal point counts. Each query first searches its own cell,
which bounds the distance to its k-th neighbour. It is sent to other cells only if that bound
crosses a cell boundary. Queries are deduplicated, candidates at the same position are limited to
the first k by tie-breaker, and cells with too many queries are split across several tasks.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from holdshort.cluster import (
    checkpoint,
    run_concurrently,
    scratch_tables,
    create_local_df,
    task_count,
)
from holdshort.functions.scalars import quoted
from holdshort.operators.blocks import to_list_array
from holdshort.operators.cell_search import CellSearch
from holdshort.operators.cells import SMALLEST_CELL, Cells, partition_groups_round_robin
from holdshort.operators.joins import salted_join
from holdshort.operators.ordering import top_per_group

METRIC_POWERS = {"euclidean": 2.0, "manhattan": 1.0}
WEIGHTINGS = ("uniform", "distance")

# Treat a vote share this close to 0.5 as a tie, to allow for floating-point error.
_VOTE_TIE_TOLERANCE = 1e-9
_QUERIES_PER_TASK = 200_000


def parse_metric_power(metric: str) -> float:
    """Return the Minkowski exponent p for 'euclidean', 'manhattan' or 'minkowski:<p>'."""
    name, _, power = metric.partition(":")
    if name == "minkowski" and float(power) >= 1:
        return float(power)
    if metric not in METRIC_POWERS:
        raise ValueError(f"Unknown metric {metric!r}.")
    return METRIC_POWERS[metric]


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    coordinates: Sequence[str],
    k: int,
    carry: Sequence[str],
    metrics: Sequence[str] = ("euclidean",),
    mask: str | None = None,
    slack: float = 0.0,
    within: str | None = None,
    are_distinct: bool = False,
) -> DataFrame:
    """Return one row per query and `metric`, with its k nearest `neighbors` sorted by distance.

    Coordinates must be finite, and the first column of `queries` must be its ID. Each neighbour is
    a struct of `distance` and the candidate's `carry` columns, the first being a tie-breaking ID.

    `mask` names an integer bitmask column on both sides; a candidate matches a query only if their
    masks share a bit. A positive `slack` trades accuracy for speed (Arya et al., 1998): each
    returned distance is at most 1 + slack times the true distance at that rank. `within` names a
    query column holding the maximum search radius.

    Set `are_distinct` if positions are unique on each side. This skips the shuffles that
    deduplicate the inputs and join the results back to the queries.
    """
    spark = queries.sparkSession
    dedup_keys = [*coordinates, mask] if mask else list(coordinates)
    query_points, candidate_points = queries, candidates.select(
        *dict.fromkeys([*carry, *dedup_keys])
    )
    if not are_distinct:
        query_points = queries[
            [*dedup_keys, within] if within else dedup_keys
        ].distinct()
        candidate_points = top_per_group(
            candidate_points, dedup_keys, carry[:1], k
        ).drop("rank")
    query_keys = query_points.columns
    mask_sql = f"bigint({quoted(mask) if mask else 1}) AS _mask"
    metric_powers = [
        F.lit(value)
        for metric in metrics
        for value in (metric, parse_metric_power(metric))
    ]
    with scratch_tables(spark) as materialize:
        points = materialize(candidate_points)
        n_points = points.count()
        cells = Cells.fit(points, coordinates, carry[0], n_points)
        sides = [side.selectExpr("*", mask_sql) for side in (points, query_points)]
        points, cell_queries = run_concurrently(
            spark, [partial(cells.locate, side, materialize) for side in sides]
        )

        cell_queries = cell_queries.select(
            "*",
            F.stack(F.lit(len(metrics)), *metric_powers).alias("metric", "_power"),
            (F.col(within) if within else F.lit(math.inf)).alias("_radius"),
        )
        search = CellSearch(list(coordinates), list(carry), k, slack, cells.tree)
        neighbor_type = f"struct<distance double, {points.select(*carry).schema.toNullable().toDDL()}>"
        schema = f"{cell_queries.schema.toNullable().toDDL()}, neighbors array<{neighbor_type}>"
        own_cell_df = _search_per_cell(
            cell_queries,
            points,
            n_points,
            search.at_home,
            f"{schema}, _beyond array<int>",
        )
        own_cell_df = materialize(own_cell_df)
        probes = own_cell_df.withColumn("_cell", F.explode("_beyond")).select(
            *cell_queries.columns
        )
        result_columns = [*query_keys, "metric", "neighbors"]
        cross_cell_df = materialize(
            _search_per_cell(probes, points, n_points, search.away, schema).select(
                *result_columns
            )
        )

        top_k_sql = (
            f"slice(sort_array(flatten(collect_list(neighbors))), 1, {k}) AS neighbors"
        )
        partial_results = (
            own_cell_df.where("size(_beyond) > 0")
            .select(*result_columns)
            .union(cross_cell_df)
        )
        merged_df = partial_results.groupBy(*query_keys, "metric").agg(
            F.expr(top_k_sql)
        )
        results = checkpoint(
            own_cell_df.where("size(_beyond) = 0")
            .select(*result_columns)
            .union(merged_df)
        )
    if are_distinct:
        return results
    joined_df = salted_join(queries, results, query_keys, spread_by=queries.columns[0])
    return joined_df.select(*queries.columns, "metric", "neighbors")


def _search_per_cell(
    queries: DataFrame, points: DataFrame, n_points: int, search: Callable, schema: str
) -> DataFrame:
    """Apply `search` to each queried cell, salting cells into buckets based on query count."""
    spark = queries.sparkSession
    query_counts = sorted(queries.groupBy("_cell").count().collect())
    n_queries = sum(n for _, n in query_counts)
    n_tasks = task_count(spark, n_queries + n_points, _QUERIES_PER_TASK)
    bucket_size = max(1.5 * n_queries / n_tasks, SMALLEST_CELL)
    buckets, next_bucket = [], 0
    for cell, n in query_counts:
        buckets.append((cell, next_bucket, math.ceil(n / bucket_size)))
        next_bucket += buckets[-1][-1]
    buckets = F.broadcast(
        create_local_df(spark, buckets, "_cell int, _first int, _lanes int")
    )

    def group_by_bucket(rows: DataFrame, bucket: Column) -> GroupedData:
        salted_df = rows.join(buckets, "_cell").select(
            *rows.columns, bucket.alias("_lane")
        )
        return partition_groups_round_robin(salted_df, "_lane", n_tasks)

    def search_bucket(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return search(query_table.drop_columns(["_task", "_lane"]), candidate_table)

    query_bucket = F.col("_first") + F.pmod(F.hash(*queries.columns), "_lanes")
    all_buckets = F.expr("explode(sequence(_first, _first + _lanes - 1))")
    cogrouped = group_by_bucket(queries, query_bucket).cogroup(
        group_by_bucket(points, all_buckets)
    )
    return cogrouped.applyInArrow(search_bucket, schema)


def merge_nearest_neighbors(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Merge `neighbors` into each query's `best`, deduplicate by ID and keep the k nearest."""
    new_neighbors = found.groupBy("id").agg(
        F.flatten(F.collect_list("neighbors")).alias("new")
    )
    candidates = queries.join(new_neighbors, "id", "left").selectExpr(
        "*", "explode(array(sort_array(nvl(best || new, best)))) AS offers"
    )
    top_k_ids_sql = f"slice(array_distinct(offers.id), 1, {k})"
    first_match_sql = "chosen -> offers[array_position(offers.id, chosen) - 1]"
    top_k = F.expr(f"transform({top_k_ids_sql}, {first_match_sql})")
    return candidates.withColumn("best", top_k).drop("new", "offers")


def exclude_self_match(id_column: str, k: int) -> Column:
    """Remove the row itself from the k + 1 neighbours of a self-join and keep the first k."""
    quoted_id = quoted(id_column)
    return F.expr(
        f"slice(filter(neighbors, neighbor -> neighbor.{quoted_id} != {quoted_id}), 1, {k})"
    )


def build_neighbor_graph(
    rows: DataFrame,
    coordinates: Sequence[str],
    k: int,
    carry: Sequence[str],
    are_distinct: bool = False,
) -> DataFrame:
    """Add `neighbors` to each row: the k nearest other rows by Euclidean distance."""
    neighbors_df = nearest_neighbors(
        rows, rows, coordinates, k + 1, carry, are_distinct=are_distinct
    )
    return neighbors_df.withColumn("neighbors", exclude_self_match(carry[0], k)).drop(
        "metric"
    )


def explode_neighbors(
    found: DataFrame, keep: Sequence[str], id_column: str
) -> DataFrame:
    """Explode neighbour lists to one row per pair, with 1-based rank, neighbor_id and distance."""
    pairs = found.select(*keep, F.posexplode("neighbors").alias("place", "neighbor"))
    return pairs.selectExpr(
        *map(quoted, keep),
        "place + 1 AS rank",
        f"neighbor.{quoted(id_column)} AS neighbor_id",
        "neighbor.distance AS distance",
    )


def predict_by_vote(
    found: DataFrame, label: str, configs: Sequence[tuple[str, int, str]]
) -> DataFrame:
    """Classify each query by a vote of its `neighbors`, once per (metric, k, weighting) config.

    `score` is the weighted share of the first k neighbours with label 1, or null if there are no
    neighbours. 'distance' weighting uses 1 / distance, unless there are exact matches, in which
    case only those count. A tied vote predicts 0.
    """
    if not all(weighting in WEIGHTINGS for *_, weighting in configs):
        raise ValueError(f"A weighting must be one of {WEIGHTINGS}.")
    # Sort by metric so that the configs for a query's metric are contiguous, starting at `_first`.
    config_indices = sorted(range(len(configs)), key=lambda i: configs[i][0])
    metrics = [configs[i][0] for i in config_indices]
    metric_offsets = [metrics.index(metric) for metric in metrics]

    @F.arrow_udf("array<double>")
    def count_votes(
        offsets: pa.Array, distances: pa.Array, labels: pa.Array
    ) -> pa.Array:
        matches_metric = offsets.to_numpy()[:, None] == metric_offsets
        shares = _compute_vote_shares(
            distances, labels, [configs[i] for i in config_indices]
        )
        return to_list_array(
            matches_metric.sum(axis=1), shares.flatten().filter(matches_metric.ravel())
        )

    indexed_df = found.withColumn(
        "_first", F.array_position(F.lit(metrics), F.col("metric")) - 1
    )
    shares = count_votes(
        F.expr("nvl(_first, -1)"), "neighbors.distance", F.col("neighbors")[label]
    )
    return indexed_df.select(
        "*", F.posexplode(shares).alias("_place", "_share")
    ).selectExpr(
        *map(quoted, found.columns),
        f"array({', '.join(map(str, config_indices))})[_first + _place] AS ballot_no",
        f"IF(abs(_share - 0.5) <= {_VOTE_TIE_TOLERANCE}, 0.5, _share) AS score",
        f"int(_share > 0.5 + {_VOTE_TIE_TOLERANCE}) AS prediction",
    )


def _compute_vote_shares(
    distances: pa.ListArray,
    labels: pa.ListArray,
    configs: Sequence[tuple[str, int, str]],
) -> pa.ListArray:
    """Compute the vote share of label 1 for each query and config.

    Cumulative sums are computed once per weighting and reused for every k.
    """
    lengths = distances.value_lengths().fill_null(0).to_numpy()
    width = lengths.max(initial=1)
    is_valid = np.arange(width) < lengths[:, None]
    distance = np.full(is_valid.shape, np.inf)
    label = np.zeros(is_valid.shape)
    distance[is_valid], label[is_valid] = distances.flatten(), labels.flatten()

    def cumulative_sum(weights: np.ndarray) -> np.ndarray:
        return np.pad(weights, ((0, 0), (1, 0))).cumsum(axis=1)

    with np.errstate(divide="ignore", invalid="ignore"):
        inverse_distance = np.where(distance[:, :1] == 0, distance == 0, 1 / distance)
        weights = {"uniform": is_valid, "distance": inverse_distance}
        shares_by_k = {
            name: cumulative_sum(label * w) / cumulative_sum(w)
            for name, w in weights.items()
        }
    shares = np.column_stack(
        [shares_by_k[weighting][:, min(k, width)] for _, k, weighting in configs]
    )
    return to_list_array(
        np.full(len(shares), len(configs)), pa.array(shares.ravel(), from_pandas=True)
    )
