"""DuckDB reference SQL for independently validating the binning and rule queries."""

from holdshort.plans.profile_sql import FINITE_FLIGHTS

_ATTRIBUTES = ("Time", "Length", "Airline", "AirportFrom", "AirportTo", "DayOfWeek")
_ITEM_COLUMNS = ", ".join(f"item_{name}" for name in _ATTRIBUTES)


def _bin_by_edges_sql(column: str, labels: list[str], edges_expr: str) -> str:
    return f"""
    SELECT row_id, '{column}' AS column_name,
           if({column} IS NULL, NULL,
              1 + len(list_filter(edges[2:-2], lambda edge: edge <= {column})))::INT AS bin,
           {labels}[bin] AS bin_label, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge
    FROM ({FINITE_FLIGHTS}), (SELECT {edges_expr} AS edges FROM ({FINITE_FLIGHTS}))"""


def _bin_by_kmeans_sql(column: str, labels: list[str]) -> str:
    k = len(labels)
    bin_expr = "1 + " + " + ".join(
        f"((centres[{i}] + centres[{i + 1}]) / 2 <= value)::INT" for i in range(1, k)
    )
    updated_centres = ", ".join(
        f"coalesce(avg(value) FILTER ({bin_expr} = {i}), any_value(centres[{i}]))"
        for i in range(1, k + 1)
    )
    return f"""(
    WITH RECURSIVE
    numbers AS MATERIALIZED (SELECT row_id, {column} AS value FROM ({FINITE_FLIGHTS})),
    steps(step, centres, previous) AS (
        SELECT 0, quantile_cont(value, {[(2 * i + 1) / (2 * k) for i in range(k)]}::DOUBLE[]),
               []::DOUBLE[] FROM numbers
        UNION ALL
        SELECT step + 1, list_sort([{updated_centres}]), any_value(centres) FROM steps, numbers
        WHERE step < 100 AND centres != previous GROUP BY step)
    SELECT row_id, '{column}_{k}' AS binning, {bin_expr} AS bin, {labels}[bin] AS bin_label,
           centres[bin] AS centre
    FROM numbers, (SELECT centres FROM steps ORDER BY step DESC LIMIT 1))"""


_LENGTH_LABELS = ["Short", "Medium", "Long"]
_TIME_EQUAL_WIDTH_BINS = _bin_by_edges_sql(
    "dep_time",
    ["Early", "Midday", "Evening", "Night"],
    "list_transform(range(5), lambda i: min(dep_time) + i * (max(dep_time) - min(dep_time)) / 4)",
)
_TIME_QUARTILE_BINS = _bin_by_edges_sql(
    "dep_time",
    [f"Q{i}_Time" for i in range(1, 5)],
    "quantile_cont(dep_time, [0, 0.25, 0.5, 0.75, 1])",
)
_LENGTH_TERTILE_BINS = _bin_by_edges_sql(
    "duration", _LENGTH_LABELS, "quantile_cont(duration, [0, 1 / 3, 2 / 3, 1])"
)
_LENGTH_KMEANS_3_BINS = _bin_by_kmeans_sql("duration", _LENGTH_LABELS)
_TIME_KMEANS_4_BINS = _bin_by_kmeans_sql(
    "dep_time", [f"Time_Clust{i}" for i in range(1, 5)]
)
_LENGTH_KMEANS_4_BINS = _bin_by_kmeans_sql(
    "duration", [f"Length_Clust{i}" for i in range(1, 5)]
)
_TIME_FIXED_BINS = f"""
SELECT row_id, 'dep_time' AS column_name,
       1 + (dep_time > 360)::INT + (dep_time > 720)::INT + (dep_time > 1080)::INT AS bin,
       ['Morning_0-6', 'Midday_6-12', 'Afternoon_12-18', 'Evening_18-24'][bin] AS bin_label
FROM ({FINITE_FLIGHTS})"""
_LENGTH_FIXED_BINS = f"""
SELECT row_id, 'duration' AS column_name,
       1 + (duration > 60)::INT + (duration > 180)::INT + (duration > 300)::INT AS bin,
       ['VeryShort', 'Short', 'Medium', 'Long'][bin] AS bin_label
FROM ({FINITE_FLIGHTS})"""

BIN_EQUAL_WIDTH = f"SELECT * EXCLUDE (column_name) FROM ({_TIME_EQUAL_WIDTH_BINS})"
BIN_EQUAL_FREQUENCY = f"{_TIME_QUARTILE_BINS} UNION ALL {_LENGTH_TERTILE_BINS}"
BIN_KMEANS = f"{_LENGTH_KMEANS_3_BINS} UNION ALL {_TIME_KMEANS_4_BINS} UNION ALL {_LENGTH_KMEANS_4_BINS}"
BIN_FIXED = f"{_TIME_FIXED_BINS} UNION ALL {_LENGTH_FIXED_BINS}"


def _build_baskets_sql(
    time_bins: str = _TIME_FIXED_BINS, length_bins: str = _LENGTH_FIXED_BINS
) -> str:
    return f"""
    SELECT row_id, 'Time=' || times.bin_label AS item_Time,
           'Length=' || lengths.bin_label AS item_Length, 'Airline=' || airline AS item_Airline,
           'AirportFrom=' || airport_from AS item_AirportFrom,
           'AirportTo=' || airport_to AS item_AirportTo,
           'DayOfWeek=' || ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']
               [greatest(day_of_week, 0)] AS item_DayOfWeek,
           CASE is_delayed WHEN 0 THEN 'Class=NotDelayed'
                           WHEN 1 THEN 'Class=Delayed' END AS outcome,
           list_filter([{_ITEM_COLUMNS}, outcome], lambda item: item IS NOT NULL) AS items
    FROM flights JOIN ({time_bins}) AS times USING (row_id)
    JOIN ({length_bins}) AS lengths USING (row_id)"""


def _build_rules_sql(baskets_sql: str) -> str:
    return f"""
    WITH baskets AS MATERIALIZED ({baskets_sql}),
    patterns AS (
        SELECT list_filter([{_ITEM_COLUMNS}], lambda item: item IS NOT NULL) AS left_side,
               outcome AS consequent, count(*) AS rule_count
        FROM baskets GROUP BY outcome, CUBE ({_ITEM_COLUMNS})
        HAVING list_count([{_ITEM_COLUMNS}]) + bit_count(grouping({_ITEM_COLUMNS})) = 6),
    counted AS (
        SELECT *, sum(rule_count) OVER (PARTITION BY left_side) AS n_left,
               max(rule_count) OVER (PARTITION BY consequent) AS n_class,
               (SELECT count(*) FROM baskets) AS total
        FROM patterns)
    SELECT '{{' || coalesce(array_to_string(left_side, ','), '') || '}} => {{' || consequent || '}}'
               AS rule,
           consequent, len(left_side)::INT AS n_items, rule_count, rule_count / total AS support,
           rule_count / n_left AS confidence, n_left / total AS coverage,
           rule_count * total / (n_left * n_class) AS lift, left_side
    FROM counted
    WHERE consequent IS NOT NULL
      AND rule_count * 10000 >= total AND rule_count * 100 >= 85 * n_left"""


FLIGHT_TRANSACTIONS = f"""
SELECT row_id, coalesce(array_to_string(items, ','), '') AS item_list, len(items)::INT AS n_items
FROM ({_build_baskets_sql()})"""

FREQUENT_ITEMSETS = f"""
SELECT '{{' || concat_ws(',', {_ITEM_COLUMNS}, outcome) || '}}' AS itemset,
       list_count([{_ITEM_COLUMNS}, outcome])::INT AS n_items, count(*) AS itemset_count,
       count(*) / (SELECT count(*) FROM flights) AS support
FROM ({_build_baskets_sql()}) GROUP BY CUBE ({_ITEM_COLUMNS}, outcome)
HAVING n_items > 0 AND n_items + bit_count(grouping({_ITEM_COLUMNS}, outcome)) = 7
   AND count(*) * 10000 >= (SELECT count(*) FROM flights)"""

CLASS_RULES = (
    f"SELECT * EXCLUDE (left_side) FROM ({_build_rules_sql(_build_baskets_sql())})"
)

RULES_BY_SCHEME = " UNION ALL ".join(
    f"SELECT '{scheme}' AS scheme, * FROM ({_build_rules_sql(_build_baskets_sql(*bins))})"
    for scheme, bins in {
        "Original": (_TIME_EQUAL_WIDTH_BINS, _LENGTH_KMEANS_3_BINS),
        "EqualFreq": (_TIME_QUARTILE_BINS, _LENGTH_TERTILE_BINS),
        "KMeans": (_TIME_KMEANS_4_BINS, _LENGTH_KMEANS_4_BINS),
        "Fixed": (_TIME_FIXED_BINS, _LENGTH_FIXED_BINS),
    }.items()
)

BINNING_SCHEME_COMPARISON = f"""
SELECT scheme, count(rule) AS n_rules,
       count(*) FILTER (consequent = 'Class=Delayed') AS n_delayed_rules,
       coalesce(max(confidence), 0) AS max_confidence,
       first(rule ORDER BY confidence DESC, rule_count DESC, rule) AS top_rule,
       row_number() OVER (ORDER BY max_confidence DESC, place) = 1 AS is_best
FROM (VALUES (1, 'Original'), (2, 'EqualFreq'), (3, 'KMeans'), (4, 'Fixed')) AS s(place, scheme)
LEFT JOIN ({RULES_BY_SCHEME}) USING (scheme)
GROUP BY scheme, place"""

TOP_RULES_PER_CLASS = f"""
WITH mined AS MATERIALIZED ({CLASS_RULES})
SELECT pool, consequent,
       row_number() OVER (PARTITION BY pool, consequent
                          ORDER BY confidence DESC, rule_count DESC, rule)::INT AS rank,
       rule, rule_count, support, confidence, coverage, lift
FROM (SELECT 'all' AS pool, * FROM mined
      UNION ALL
      (SELECT 'top_lift', * FROM mined ORDER BY lift DESC, rule_count DESC, rule LIMIT 150))
QUALIFY rank <= 6"""

RULE_BASED_PREDICTIONS = f"""
WITH schedule AS (
    WITH flights AS (
        SELECT *, schedule_id AS row_id, NULL::INT AS is_delayed FROM scheduled_flights)
    {_build_baskets_sql()}),
matched AS (
    SELECT row_id, count(*) FILTER (consequent = 'Class=Delayed') AS n_delayed,
           count(*) FILTER (consequent = 'Class=NotDelayed') AS n_on_time,
           first(mined ORDER BY confidence DESC, rule_count DESC, rule) AS best
    FROM schedule LEFT JOIN ({_build_rules_sql(_build_baskets_sql())}) AS mined ON list_has_all(items, left_side)
    GROUP BY row_id)
SELECT row_id AS schedule_id, n_delayed::INT AS n_delayed_rules, n_on_time::INT AS n_on_time_rules,
       best.rule, best.confidence, (best.consequent = 'Class=Delayed')::INT AS prediction
FROM matched"""

RULE_HOLDOUT_CHECK = f"""
WITH reported AS (
    WITH flights AS (
        SELECT DISTINCT * REPLACE (report_id AS row_id) FROM flight_reports
        WHERE NOT is_correction AND is_delayed IN (0, 1))
    {_build_baskets_sql()})
SELECT rule, confidence, count(row_id) AS n_matched,
       count(*) FILTER (outcome = consequent) AS n_correct,
       n_correct / nullif(n_matched, 0) AS new_confidence,
       n_correct * 100 >= 85 * nullif(n_matched, 0) AS still_holds
FROM ({_build_rules_sql(_build_baskets_sql())}) LEFT JOIN reported ON list_has_all(items, left_side)
GROUP BY rule, confidence"""

# Extend each antecedent one item at a time, tracking its matching customers in a bitmap.
BASKET_RULES = """
WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT o_custkey, list_distinct(flatten(
        list(['Brand=' || p_brand, 'Type=' || p_type, 'Size=' || p_size])
    )) AS items
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE o_custkey IS NOT NULL
    GROUP BY o_custkey
), singles AS MATERIALIZED (
    SELECT item, count(*) AS n,
        string_agg(list_contains(items, item)::INT, '' ORDER BY o_custkey)::BIT AS buyers
    FROM (SELECT DISTINCT unnest(items) AS item FROM baskets), baskets
    GROUP BY item
    HAVING 2 * bit_count(buyers) >= n
), left_sides(items, holders) AS (
    SELECT DISTINCT []::VARCHAR[], buyers | ~buyers FROM singles
    UNION ALL
    SELECT list_append(items, item), holders & buyers
    FROM left_sides, singles
    WHERE len(items) < 9 AND item > coalesce(items[-1], '') AND 2 * bit_count(holders & buyers) >= n
)
SELECT '{' || array_to_string(items, ',') || '} => {' || item || '}' AS rule, item AS consequent,
    len(items)::INT AS n_items, bit_count(holders & buyers) AS rule_count,
    rule_count / n AS support, rule_count / bit_count(holders) AS confidence,
    bit_count(holders) / n AS coverage, confidence / (bit_count(buyers) / n) AS lift
FROM left_sides, singles
WHERE NOT list_contains(items, item)
    AND 2 * rule_count >= n AND 100 * rule_count >= 85 * bit_count(holders)"""
