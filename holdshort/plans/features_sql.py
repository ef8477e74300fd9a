"""The feature queries in DuckDB SQL, as an independent statement of their results."""

from holdshort.plans.profile_sql import FINITE_FLIGHTS

CORE_COLUMNS = (
    "dep_time, duration, flight_smooth, route_smooth, time_decimal,"
    " airline_route, flight_length, time_length"
)
_TARGET_ENCODED_COLUMNS = ("flight", "airline", "airport_from", "airport_to", "route")

TIME_OF_DAY = """
CASE WHEN dep_hour BETWEEN 6 AND 12 THEN 'Morning' WHEN dep_hour BETWEEN 13 AND 17 THEN 'Afternoon'
     WHEN dep_hour BETWEEN 18 AND 20 THEN 'Evening' WHEN dep_hour IS NOT NULL THEN 'Night' END"""
_IS_RUSH_HOUR = "(dep_hour BETWEEN 7 AND 9 OR dep_hour BETWEEN 16 AND 18)::INT"

ORDERED_FOLD = """
(5 * (row_number() OVER (PARTITION BY is_delayed ORDER BY row_id) - 1)
    // count(*) OVER (PARTITION BY is_delayed))::INT"""


def modulo(value: str, divisor: int) -> str:
    """The remainder that is never negative."""
    return f"((({value}) % {divisor} + {divisor}) % {divisor})::INT"


def _build_imputation_sql(table: str) -> str:
    numbers = [
        f"coalesce(CASE WHEN isfinite({name}) THEN {name} END,"
        f" (SELECT median({name}) FROM ({FINITE_FLIGHTS}))) AS {name}"
        for name in ("flight", "dep_time", "duration")
    ]
    codes = [
        f"coalesce({name}, (SELECT {name} FROM flights WHERE {name} IS NOT NULL"
        f" GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)) AS {name}"
        for name in ("airline", "airport_from", "airport_to")
    ]
    day = "coalesce(day_of_week, (SELECT floor(median(day_of_week))::INT FROM flights))"
    return f"SELECT * REPLACE ({', '.join(numbers + codes)}, {day} AS day_of_week) FROM {table}"


def _build_category_unpivot_sql(rows: str) -> str:
    return f"""
    SELECT *, unnest({list(_TARGET_ENCODED_COLUMNS)}) AS feature,
           unnest([regexp_replace(flight::VARCHAR, '[.]0$', ''), airline, airport_from, airport_to,
                   airport_from || '_' || airport_to]) AS category
    FROM ({rows})"""


def build_target_encodings_sql(rows: str) -> str:
    """The target encodings learned from labelled rows."""
    return f"""
    WITH training AS ({rows}),
    totals AS (SELECT count(*) AS total, avg(is_delayed) AS prior FROM training),
    counts AS (
        SELECT feature, category, count(*) AS n, sum(is_delayed)::BIGINT AS n_delayed,
               count(*) OVER (PARTITION BY feature) AS d
        FROM ({_build_category_unpivot_sql("FROM training")}) WHERE category IS NOT NULL GROUP BY feature, category)
    SELECT feature, category, n, n_delayed,
           total // CASE WHEN total / d < 10 THEN 20 WHEN total / d > 1000 THEN 200 ELSE 100 END
               AS smoothing,
           (n_delayed + smoothing * prior) / (n + smoothing) AS encoded
    FROM counts, totals"""


def _build_encoded_rows_sql(rows: str, key: str, training: str) -> str:
    columns = ", ".join(
        f"any_value(coalesce(encoded, prior)) FILTER (feature = '{name}') AS {name}_smooth"
        for name in _TARGET_ENCODED_COLUMNS
    )
    return f"""
    SELECT {key}, {columns}
    FROM ({_build_category_unpivot_sql(rows)}) LEFT JOIN ({build_target_encodings_sql(training)}) USING (feature, category),
         (SELECT avg(is_delayed) AS prior FROM ({training}))
    GROUP BY {key}"""


IMPUTE_MISSING = _build_imputation_sql("flights")
HISTORY = f"SELECT * FROM ({IMPUTE_MISSING}) WHERE is_delayed IN (0, 1)"

CLOCK_FEATURES = f"""
WITH times AS (
    SELECT row_id, day_of_week, floor(dep_time) AS t, {modulo("floor(dep_time)", 100)} AS last_two
    FROM ({FINITE_FLIGHTS})),
readings AS (
    SELECT *, 'minutes' AS encoding, {modulo("floor(t / 60)", 24)} AS dep_hour,
           {modulo("t", 60)} AS dep_minute FROM times
    UNION ALL
    SELECT *, 'hhmm', {modulo("floor(t / 100) + last_two // 60", 24)}, last_two % 60 FROM times)
SELECT row_id, encoding, dep_hour, dep_minute, dep_hour + dep_minute / 60 AS time_decimal,
       if(encoding = 'hhmm' AND dep_hour = 0, NULL, {TIME_OF_DAY}) AS time_of_day,
       {_IS_RUSH_HOUR} AS is_rush_hour, (day_of_week >= 6)::INT AS is_weekend
FROM readings"""

TARGET_ENCODING_TABLES = build_target_encodings_sql(HISTORY)

OUT_OF_FOLD_TARGET_ENCODING = (
    f"WITH folded AS MATERIALIZED (SELECT *, {ORDERED_FOLD} AS fold FROM ({HISTORY})) "
    + " UNION ALL ".join(
        _build_encoded_rows_sql(
            f"FROM folded WHERE fold = {i}",
            "row_id, fold",
            f"FROM folded WHERE fold != {i}",
        )
        for i in range(5)
    )
)


def _build_features_sql(rows: str, key: str, label: str = "") -> str:
    return f"""
    WITH history AS MATERIALIZED ({HISTORY}),
    given AS MATERIALIZED (
        SELECT *, airport_from || '_' || airport_to AS route,
               {modulo("floor(dep_time / 60)", 24)} AS dep_hour FROM ({rows})),
    routes AS (
        SELECT airport_from || '_' || airport_to AS route, count(*) AS size
        FROM history WHERE route IS NOT NULL GROUP BY ALL)
    SELECT {key}, {label} dep_time, duration, flight_smooth, airline_smooth, airport_from_smooth,
           airport_to_smooth, route_smooth,
           dep_hour + {modulo("floor(dep_time)", 60)} / 60 AS time_decimal, dep_hour,
           airline_smooth * route_smooth AS airline_route,
           flight_smooth * duration / 100 AS flight_length,
           time_decimal * duration / 100 AS time_length, day_of_week,
           coalesce(size >= (SELECT quantile_cont(size, 0.75) FROM routes), false)::INT
               AS is_common_route,
           {TIME_OF_DAY} AS time_of_day, {_IS_RUSH_HOUR} AS is_rush_hour,
           (day_of_week >= 6)::INT AS is_weekend
    FROM given JOIN ({_build_encoded_rows_sql("FROM given", key, "FROM history")}) USING ({key})
    LEFT JOIN routes USING (route)"""


ENGINEERED_FEATURES = _build_features_sql("FROM history", "row_id", "is_delayed,")


def build_table_features_sql(table: str) -> str:
    """The features that another table's labelled flights get from what is learned from flights."""
    return _build_features_sql(
        f"{_build_imputation_sql(table)} WHERE is_delayed IN (0, 1)",
        "row_id",
        "is_delayed,",
    )


def _build_scaling_sql(rows: str, leading: str) -> str:
    names = CORE_COLUMNS.split(", ")
    divisors = ", ".join(
        f"coalesce(nullif(stddev_pop({c}), 0), 1) AS sd_{c}" for c in names
    )
    return f"""
    WITH engineered AS MATERIALIZED ({ENGINEERED_FEATURES})
    SELECT {leading}, {", ".join(f"{name} / sd_{name} AS {name}" for name in names)}
    FROM ({rows}), (SELECT {divisors} FROM engineered)"""


CORE_FEATURES = _build_scaling_sql("FROM engineered", "row_id, is_delayed")
SCHEDULED_FEATURES = _build_scaling_sql(
    _build_features_sql(_build_imputation_sql("scheduled_flights"), "schedule_id"),
    "schedule_id",
)


def _build_matrix_entries_sql(
    rows: str, key: str, numeric: str, categorical: str
) -> str:
    parts = [
        f"'{name}' AS feature, 0 AS day, {name}::DOUBLE AS value"
        for name in numeric.split()
    ]
    parts += [
        f"'{name}_' || {name} AS feature, {name if name == 'day_of_week' else 0}, 1"
        for name in categorical.split()
    ]
    return " UNION ALL ".join(
        f"SELECT {key}, {place} AS place, {part} FROM {rows} WHERE feature IS NOT NULL"
        for place, part in enumerate(parts)
    )


_LAYOUT = """
SELECT feature, (row_number() OVER (ORDER BY place, day, feature) - 1)::INT AS feature_index
FROM (SELECT DISTINCT place, day, feature FROM entries)"""

_ENGINEERED_COLUMNS = (
    "dep_time duration flight_smooth airline_smooth airport_from_smooth airport_to_smooth"
    " route_smooth time_decimal dep_hour airline_route flight_length time_length",
    "day_of_week is_common_route time_of_day is_rush_hour is_weekend",
)

SCALED_FEATURE_MATRIX = f"""
WITH engineered AS MATERIALIZED ({ENGINEERED_FEATURES}),
entries AS ({_build_matrix_entries_sql("engineered", "row_id", *_ENGINEERED_COLUMNS)}),
dense AS (
    SELECT row_id, feature, feature_index, coalesce(value, 0) AS value,
           stddev_pop(coalesce(value, 0)) OVER (PARTITION BY feature) AS sd
    FROM (SELECT row_id, feature, feature_index FROM engineered, ({_LAYOUT}))
    LEFT JOIN entries USING (row_id, feature))
SELECT row_id, feature, feature_index, value / if(sd = 0, 1, sd) AS value
FROM dense WHERE value != 0"""

_PLAIN_COLUMNS = ("dep_time duration", "airline airport_from airport_to day_of_week")
_WITH_PLAIN_LAYOUT = f"""
WITH history AS MATERIALIZED ({HISTORY}),
entries AS ({_build_matrix_entries_sql("history", "row_id", *_PLAIN_COLUMNS)}),
layout AS ({_LAYOUT})"""

ONE_HOT_FEATURES = f"""{_WITH_PLAIN_LAYOUT}
SELECT row_id, feature, feature_index, value FROM entries JOIN layout USING (feature)"""

ONE_HOT_SCHEDULED = f"""{_WITH_PLAIN_LAYOUT},
schedule AS MATERIALIZED ({_build_imputation_sql("scheduled_flights")})
SELECT schedule_id, feature, feature_index, value
FROM ({_build_matrix_entries_sql("schedule", "schedule_id", *_PLAIN_COLUMNS)}) JOIN layout USING (feature)"""
