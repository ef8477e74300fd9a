"""Independent reference implementations of the association queries in DuckDB SQL.

DuckDB has no tail probability or normal quantile functions, so columns that need them are omitted.
"""

from holdshort.plans.profile_sql import CATEGORY_VALUES, NUMERIC_VALUES

_CATEGORICAL_COLUMNS = (
    "['airline', 'airport_from', 'airport_to', 'day_of_week', 'is_delayed']"
)

_ALL_CELLS = f"""
WITH categories AS ({CATEGORY_VALUES}),
observed AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.category AS value_a,
           b.category AS value_b, count(*) AS n
    FROM categories AS a JOIN categories AS b USING (row_id) GROUP BY ALL)
SELECT column_a, column_b, value_a, value_b, coalesce(n, 0) AS n
FROM (SELECT DISTINCT column_a, column_b, value_a FROM observed)
JOIN (SELECT DISTINCT column_a, column_b, value_b FROM observed) USING (column_a, column_b)
LEFT JOIN observed USING (column_a, column_b, value_a, value_b)"""

CONTINGENCY_TABLES = f"""
SELECT * FROM ({_ALL_CELLS})
WHERE list_position({_CATEGORICAL_COLUMNS}, column_a) < list_position({_CATEGORICAL_COLUMNS}, column_b)"""

CHI_SQUARE_STATISTICS = f"""
WITH expected AS (
    SELECT *, sum(n) OVER (PARTITION BY column_a, column_b, value_a)
              * sum(n) OVER (PARTITION BY column_a, column_b, value_b)
              / sum(n) OVER (PARTITION BY column_a, column_b) AS e
    FROM ({_ALL_CELLS})),
sums AS (
    SELECT column_a, column_b, sum(n)::BIGINT AS n, sum((n - e) ^ 2 / e) AS statistic,
           count(DISTINCT value_a) AS r, count(DISTINCT value_b) AS c
    FROM expected GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0) AS n,
       if(column_a != column_b AND least(r, c) > 1, statistic, NULL) AS chi_square,
       if(chi_square IS NULL, NULL, (r - 1) * (c - 1)) AS dof,
       sqrt(chi_square / (n * (least(r, c) - 1))) AS cramers_v,
       CASE WHEN cramers_v < 0.1 THEN 'Negligible' WHEN cramers_v < 0.2 THEN 'Weak'
            WHEN cramers_v < 0.3 THEN 'Moderate' WHEN cramers_v >= 0.3 THEN 'Strong' END AS strength
FROM (FROM unnest({_CATEGORICAL_COLUMNS}) AS a(column_a), unnest({_CATEGORICAL_COLUMNS}) AS b(column_b))
LEFT JOIN sums USING (column_a, column_b)"""

_NUMERIC_COLUMNS = "['flight', 'dep_time', 'duration']"

CORRELATION_STATISTICS = f"""
WITH numbers AS ({NUMERIC_VALUES}),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
           round(nullif(corr(a.value, b.value), 'nan'), 13) AS r
    FROM numbers AS a JOIN numbers AS b USING (row_id) GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0) AS n, r,
       CASE WHEN n > 2 AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t_value
FROM (FROM unnest({_NUMERIC_COLUMNS}) AS a(column_a), unnest({_NUMERIC_COLUMNS}) AS b(column_b))
LEFT JOIN pairs USING (column_a, column_b)"""

POINT_BISERIAL_CORRELATION = f"""
SELECT column_name, count(value) AS n, avg(value) FILTER (is_delayed = 0) AS mean_on_time,
       avg(value) FILTER (is_delayed = 1) AS mean_delayed,
       nullif(corr(value, is_delayed), 'nan') AS point_biserial
FROM unnest({_NUMERIC_COLUMNS}) AS names(column_name)
LEFT JOIN (FROM ({NUMERIC_VALUES}) WHERE is_delayed IN (0, 1)) USING (column_name)
GROUP BY column_name"""

DELAY_ANOVA_STATISTICS = f"""
WITH responses AS (
    SELECT column_name AS factor, category, is_delayed,
           avg(is_delayed) OVER (PARTITION BY column_name, category) AS mean,
           avg(is_delayed) OVER (PARTITION BY column_name) AS grand_mean
    FROM ({CATEGORY_VALUES}) JOIN flights USING (row_id) WHERE is_delayed IN (0, 1)),
sums AS (
    SELECT factor, count(*) AS n, count(DISTINCT category) - 1 AS df_between,
           count(*) - count(DISTINCT category) AS df_within,
           sum((mean - grand_mean) ^ 2) AS ss_between, sum((is_delayed - mean) ^ 2) AS ss_within
    FROM responses GROUP BY factor)
SELECT * REPLACE (coalesce(n, 0) AS n), ss_between / nullif(df_between, 0) AS ms_between,
       ss_within / nullif(df_within, 0) AS ms_within, ms_between / nullif(ms_within, 0) AS f_value
FROM unnest(['airline', 'day_of_week']) AS factors(factor) LEFT JOIN sums USING (factor)"""
