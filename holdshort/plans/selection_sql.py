"""DuckDB reference SQL for univariate feature selection on the dense one-hot matrix."""

from holdshort.plans.features_sql import ONE_HOT_FEATURES

_WITH_DENSE_MATRIX = f"""
WITH sparse AS MATERIALIZED ({ONE_HOT_FEATURES}),
dense AS (
    SELECT feature, feature_index, is_delayed, coalesce(value, 0) AS value
    FROM (SELECT row_id, is_delayed, feature, feature_index
          FROM flights, (SELECT DISTINCT feature, feature_index FROM sparse)
          WHERE is_delayed IN (0, 1))
    LEFT JOIN sparse USING (row_id, feature, feature_index))"""

SELECT_BY_F_TEST = f"""{_WITH_DENSE_MATRIX},
classes AS (
    SELECT feature, feature_index, count(*) AS n, avg(value) AS mean, var_pop(value) AS variance,
           sum(sum(value)) OVER same_feature / sum(count(*)) OVER same_feature AS grand_mean
    FROM dense GROUP BY feature, feature_index, is_delayed
    WINDOW same_feature AS (PARTITION BY feature))
SELECT feature, feature_index,
       sum(n * (mean - grand_mean) ^ 2) / sum(n * variance) * (sum(n) - 2) AS f_value
FROM classes GROUP BY ALL HAVING count(*) = 2 AND sum(n * variance) > 0
ORDER BY printf('%.8e', f_value)::DOUBLE DESC, feature_index LIMIT 20"""

SELECT_BY_MUTUAL_INFO = f"""{_WITH_DENSE_MATRIX},
deciles AS (
    SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM dense WHERE feature_index < 2 GROUP BY feature),
cells AS (
    SELECT feature, feature_index, is_delayed, count(*) AS n,
           coalesce(len(list_filter(edges, lambda edge: edge <= value)), value) AS level
    FROM dense LEFT JOIN deciles USING (feature) GROUP BY ALL),
shares AS (
    SELECT *, sum(n) OVER (PARTITION BY feature) AS total,
           sum(n) OVER (PARTITION BY feature, level) AS n_level,
           sum(n) OVER (PARTITION BY feature, is_delayed) AS n_label
    FROM cells)
SELECT feature, feature_index, sum(n / total * ln(n * total / (n_level * n_label))) AS mutual_info
FROM shares GROUP BY ALL
ORDER BY printf('%.8e', mutual_info)::DOUBLE DESC, feature_index LIMIT 6"""
