"""DuckDB reference SQL for the k-NN queries. Compares all pairs, so use on small tables only."""

_HAS_FINITE_COORDINATES = (
    "isfinite(flight) AND isfinite(dep_time) AND isfinite(duration)"
)
POINTS = (
    f"SELECT * FROM flights WHERE is_delayed IN (0, 1) AND {_HAS_FINITE_COORDINATES}"
)

_DISTANCES = {
    "euclidean": "sqrt((q.flight - c.flight) ^ 2 + (q.dep_time - c.dep_time) ^ 2"
    " + (q.duration - c.duration) ^ 2)",
    "manhattan": "abs(q.flight - c.flight) + abs(q.dep_time - c.dep_time)"
    " + abs(q.duration - c.duration)",
}


def nearest(
    query_points_sql: str, key: str, candidates_sql: str, join_condition: str = "true"
) -> str:
    """Build SQL for the 15 nearest matching candidates `c` per query point `q` and metric."""
    return " UNION ALL ".join(
        f"""
        SELECT query_id, '{metric}' AS metric, generate_subscripts(found, 1)::INT AS rank,
               unnest(found, recursive := true), found[1].distance AS least_distance
        FROM (SELECT q.{key} AS query_id,
                     min({{'distance': {distance_expr}, 'row_id': c.row_id, 'label': c.is_delayed}}, 15)
                         AS found
              FROM ({query_points_sql}) AS q, ({candidates_sql}) AS c WHERE {join_condition} GROUP BY ALL)"""
        for metric, distance_expr in _DISTANCES.items()
    )


VOTE_WEIGHT = """
CASE WHEN weighting = 'uniform' THEN 1 WHEN least_distance = 0 THEN (distance = 0)::DOUBLE
     ELSE 1 / distance END"""

_SCHEDULE_NEIGHBORS = nearest(
    f"FROM scheduled_flights WHERE {_HAS_FINITE_COORDINATES}", "schedule_id", POINTS
)

KNN_JOIN = f"SELECT query_id AS schedule_id, metric, rank, row_id, distance FROM ({_SCHEDULE_NEIGHBORS})"

KNN_CLASSIFY = f"""
SELECT query_id AS schedule_id, weighting,
       sum(label * {VOTE_WEIGHT}) / sum({VOTE_WEIGHT}) AS score,
       (score > 0.5 + 1e-9)::INT AS prediction
FROM (SELECT schedule_id AS query_id, unnest(['uniform', 'distance']) AS weighting,
             unnest(['manhattan', 'euclidean']) AS metric FROM scheduled_flights)
LEFT JOIN ({_SCHEDULE_NEIGHBORS}) USING (query_id, metric)
GROUP BY query_id, weighting"""

_KNN_GRAPH = f"""
FROM ({nearest(POINTS, "row_id", POINTS, "q.row_id != c.row_id")}) WHERE metric = 'euclidean'"""

FLIGHT_NEIGHBOR_GRAPH = (
    f"SELECT query_id AS row_id, rank, row_id AS neighbor_id, distance {_KNN_GRAPH}"
)

NEIGHBOR_CLASS_MIXING = f"""
SELECT points.row_id, is_delayed, count(label)::INT AS n_neighbors,
       (count(*) FILTER (label = is_delayed))::INT AS n_same,
       n_same / nullif(n_neighbors, 0) AS same_share, max(distance) AS radius
FROM ({POINTS}) AS points LEFT JOIN ({_KNN_GRAPH}) ON query_id = points.row_id
GROUP BY points.row_id, is_delayed"""
