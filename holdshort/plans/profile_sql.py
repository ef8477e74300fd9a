"""DuckDB reference SQL for independently validating the profiling queries."""

FINITE_FLIGHTS = """
SELECT * REPLACE (
    CASE WHEN isfinite(flight) THEN flight END AS flight,
    CASE WHEN isfinite(dep_time) THEN dep_time END AS dep_time,
    CASE WHEN isfinite(duration) THEN duration END AS duration)
FROM flights"""

NUMERIC_VALUES = f"""
SELECT row_id, is_delayed, column_name, value
FROM ({FINITE_FLIGHTS}) UNPIVOT (value FOR column_name IN (flight, dep_time, duration))"""

CATEGORY_VALUES = """
SELECT row_id, column_name, category
FROM (SELECT row_id, airline, airport_from, airport_to,
             day_of_week::VARCHAR AS day_of_week, is_delayed::VARCHAR AS is_delayed FROM flights)
UNPIVOT (category
         FOR column_name IN (airline, airport_from, airport_to, day_of_week, is_delayed))"""

_WITH_COLUMN_STATISTICS = f"""
WITH numbers AS ({NUMERIC_VALUES}),
stats AS (
    SELECT column_name, count(value) AS n, stddev_samp(value) AS sd,
           if(sd = 0, min(value), avg(value)) AS mean,
           min(value) AS low, max(value) AS high, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM (SELECT unnest(['flight', 'dep_time', 'duration']) AS column_name)
    LEFT JOIN numbers USING (column_name)
    GROUP BY column_name)"""

TABLE_OVERVIEW = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
           count(*) AS n_rows, count(*) - count({name}) AS n_missing,
           count(DISTINCT {name}) AS n_distinct
    FROM ({FINITE_FLIGHTS})"""
    for position, name, data_type in [
        (1, "flight", "double"),
        (2, "dep_time", "double"),
        (3, "duration", "double"),
        (4, "airline", "string"),
        (5, "airport_from", "string"),
        (6, "airport_to", "string"),
        (7, "day_of_week", "int"),
        (8, "is_delayed", "int"),
    ]
)

PREVIEW_ROWS = "SELECT * FROM flights ORDER BY row_id LIMIT 5"

CLASS_BALANCE = """
SELECT is_delayed, n, labelled / sum(labelled) OVER () AS share,
       sum(labelled) OVER () / (count(labelled) OVER () * labelled) AS balanced_weight
FROM (SELECT is_delayed, count(*) AS n, CASE WHEN is_delayed IN (0, 1) THEN count(*) END AS labelled
      FROM flights WHERE is_delayed IS NOT NULL GROUP BY is_delayed)"""

CSV_FIELDS = """
SELECT file_name, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda token: nullif(nullif(
        CASE WHEN starts_with(token, '"')
             THEN replace(regexp_extract(token, '^"((?:[^"]|"")*)', 1), '""', '"')
             ELSE token END, ''), 'NA')) AS fields
FROM flight_csv_lines
WHERE line_no != 1 AND trim(line_text, ' ') != ''"""

DECIMAL_NUMERAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, unnest(range(1, 9)) AS field_no, unnest(fields) AS value, true AS counted
    FROM ({CSV_FIELDS}) WHERE len(fields) = 8)
SELECT file_name, field_no::INT AS field_no,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, {DECIMAL_NUMERAL})) THEN 'double'
            WHEN count(value) > 0 THEN 'string' END AS inferred_type,
       count(value) AS n_values, count(counted) - count(value) AS n_null
FROM (SELECT DISTINCT file_name, unnest(range(1, 9)) AS field_no FROM flight_csv_lines)
LEFT JOIN cells USING (file_name, field_no)
GROUP BY file_name, field_no"""

NUMERIC_SUMMARY = f"""{_WITH_COLUMN_STATISTICS},
modes AS (
    SELECT column_name, first(value ORDER BY n DESC, value) AS mode
    FROM (SELECT column_name, value, count(*) AS n FROM numbers GROUP BY ALL) GROUP BY ALL),
moments AS (
    SELECT column_name, avg(abs(value - mean)) AS mean_abs_dev, avg((value - mean) ^ 2) AS m2,
           avg((value - mean) ^ 3) AS m3, avg((value - mean) ^ 4) AS m4
    FROM numbers JOIN stats USING (column_name) GROUP BY ALL)
SELECT column_name, n, mean, median, mode, high - low AS value_range, q3 - q1 AS iqr,
       sd * sd AS variance, sd, mean_abs_dev, sd / nullif(mean, 0) AS cv,
       m3 / nullif(m2, 0) ^ 1.5 AS skewness, m4 / nullif(m2, 0) ^ 2 AS kurtosis
FROM stats LEFT JOIN modes USING (column_name) LEFT JOIN moments USING (column_name)"""

_OUTLIER_FLAGS = """
SELECT *, value < q1 - 1.5 * (q3 - q1) AS below, value > q3 + 1.5 * (q3 - q1) AS above
FROM stats LEFT JOIN numbers USING (column_name)"""

BOXPLOT_STATS = f"""{_WITH_COLUMN_STATISTICS}
SELECT column_name, n, q1, median, q3,
       min(value) FILTER (NOT below AND NOT above) AS whisker_low,
       max(value) FILTER (NOT below AND NOT above) AS whisker_high,
       count(*) FILTER (below) AS n_below, count(*) FILTER (above) AS n_above
FROM ({_OUTLIER_FLAGS}) GROUP BY ALL"""

BOXPLOT_OUTLIERS = f"""{_WITH_COLUMN_STATISTICS}
SELECT row_id, column_name, value FROM ({_OUTLIER_FLAGS}) WHERE below OR above"""

HISTOGRAM_BY_CLASS = f"""{_WITH_COLUMN_STATISTICS},
bins AS (
    SELECT *, low + (bin - 1) * (high - low) / 30 AS lower_edge,
           low + bin * (high - low) / 30 AS upper_edge, bin = 30 OR low = high AS is_last
    FROM stats, range(1, 31) AS numbered(bin) WHERE low < high OR (n > 0 AND bin = 1))
SELECT bins.column_name, bin::INT AS bin, lower_edge, upper_edge,
       count(*) FILTER (is_delayed = 0) AS n_on_time, count(*) FILTER (is_delayed = 1) AS n_delayed,
       count(value) AS n_all, count(value) / any_value(nullif(high - low, 0) / 30 * n) AS density
FROM bins LEFT JOIN numbers ON numbers.column_name = bins.column_name
     AND value >= lower_edge AND (value < upper_edge OR is_last)
GROUP BY ALL"""

DENSITY_CURVES = f"""{_WITH_COLUMN_STATISTICS},
grid AS (
    SELECT *, low + point_no * (high - low) / 511 AS x,
           0.9 * least(sd, nullif(q3 - q1, 0) / 1.34) * pow(n, -0.2) AS bandwidth
    FROM stats, range(512) AS numbered(point_no) WHERE low < high),
curves AS (
    SELECT column_name, point_no, x, bandwidth,
           sum(copies * exp(-pow((x - value) / bandwidth, 2) / 2) / (n * bandwidth))
               / sqrt(2 * pi()) AS kernel,
           any_value(exp(-pow((x - mean) / sd, 2) / 2) / sd) / sqrt(2 * pi()) AS normal
    FROM grid JOIN (SELECT column_name, value, count(*) AS copies FROM numbers GROUP BY ALL)
    USING (column_name) GROUP BY ALL)
SELECT column_name, point_no::INT AS point_no, x, bandwidth,
       if(kernel < 1e-12, 0, kernel) AS kernel_density,
       if(normal < 1e-12, 0, normal) AS normal_density
FROM curves"""

CATEGORY_FREQUENCIES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) AS place,
           sum(n) OVER (PARTITION BY column_name) AS total
    FROM (SELECT column_name, category, count(*) AS n FROM ({CATEGORY_VALUES}) GROUP BY ALL))
SELECT column_name, least(place, 21)::INT AS rank, if(place > 20, 'Others', category) AS category,
       place > 20 AS is_others, sum(n)::BIGINT AS n, 100 * sum(n) / any_value(total) AS percentage
FROM ranked GROUP BY ALL"""
