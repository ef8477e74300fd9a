"""Independent DuckDB SQL reference implementations of the naive Bayes and k-NN searches."""

from holdshort.plans.evaluation_sql import quality
from holdshort.plans.features_sql import (
    CORE_COLUMNS,
    CORE_FEATURES,
    ORDERED_FOLD,
    SCHEDULED_FEATURES,
)
from holdshort.plans.similarity_sql import POINTS, VOTE_WEIGHT, nearest


def _build_naive_bayes_sql(
    training_sql: str, scoring_sql: str, key_col: str, exponents_sql: str
) -> str:
    """Build SQL that fits naive Bayes on `training_sql` and scores `scoring_sql`, per fold."""
    return f"""
    WITH training AS (FROM ({training_sql}) UNPIVOT (x FOR feature IN ({CORE_COLUMNS}))),
    largest AS (
        SELECT fold, nullif(max(variance), 0) AS largest_variance
        FROM (SELECT fold, var_pop(x) AS variance FROM training GROUP BY fold, feature)
        GROUP BY fold),
    normals AS (
        SELECT fold, exponent, is_delayed AS label, feature, count(*) AS size, avg(x) AS mean,
               var_pop(x) + pow(10, exponent) * any_value(largest_variance) AS variance
        FROM training JOIN largest USING (fold), {exponents_sql} AS exponents(exponent)
        GROUP BY fold, exponent, label, feature),
    weights AS (
        SELECT {key_col}, exponent, label,
               ln(any_value(size)) - sum((x - mean) ^ 2 / variance + ln(variance)) / 2 AS log_weight
        FROM (FROM ({scoring_sql}) UNPIVOT (x FOR feature IN ({CORE_COLUMNS})))
        JOIN normals USING (fold, feature) GROUP BY ALL)
    SELECT {key_col}, exponent, 1 / (1 + exp(any_value(log_weight) FILTER (label = 0)
                                         - any_value(log_weight) FILTER (label = 1))) AS score
    FROM weights GROUP BY ALL"""


def _build_search_results_sql(
    predictions_sql: str, param_cols: str, tie_breaker: str, min_class_size: int
) -> str:
    return f"""
    SELECT {param_cols}, avg(weighted_f1) AS mean_f1, stddev_pop(weighted_f1) AS sd_f1,
           row_number() OVER (ORDER BY round(mean_f1, 12) DESC, {tie_breaker}) = 1 AS is_best
    FROM ({quality(predictions_sql, f"{param_cols}, fold")})
    WHERE (SELECT least(sum(is_delayed), sum(1 - is_delayed)) FROM folded) >= {min_class_size}
    GROUP BY {param_cols}"""


_SCHEDULE_SCORES = _build_naive_bayes_sql(
    f"SELECT *, 0 AS fold FROM ({CORE_FEATURES})",
    f"SELECT *, 0 AS fold FROM ({SCHEDULED_FEATURES})",
    "schedule_id",
    "range(-9, -8)",
)

GAUSSIAN_NB_SCORES = f"""
SELECT schedule_id, if(score < 1e-12, 0, score) AS score, (score > 0.5)::INT AS prediction
FROM scheduled_flights LEFT JOIN ({_SCHEDULE_SCORES}) USING (schedule_id)"""

_HELD_OUT_SCORES = _build_naive_bayes_sql(
    "SELECT * REPLACE (other AS fold) FROM folded, range(5) AS folds(other) WHERE fold != other",
    "FROM folded",
    "row_id",
    "range(-9, -4)",
)

NAIVE_BAYES_GRID_SEARCH = f"""
WITH folded AS MATERIALIZED (SELECT *, {ORDERED_FOLD} AS fold FROM ({CORE_FEATURES})),
predictions AS (
    SELECT exponent::INT AS exponent, fold, is_delayed, (score > 0.5)::INT AS prediction
    FROM folded JOIN ({_HELD_OUT_SCORES}) USING (row_id))
{_build_search_results_sql("FROM predictions", "exponent", "exponent", 5)}"""

KNN_GRID_SEARCH = f"""
WITH folded AS MATERIALIZED (SELECT *, {ORDERED_FOLD} AS fold FROM ({POINTS})),
votes AS (
    SELECT query_id AS row_id, metric, k::INT AS k, weighting,
           (sum(label * {VOTE_WEIGHT}) / sum({VOTE_WEIGHT}) > 0.5 + 1e-9)::INT AS prediction
    FROM ({nearest("FROM folded", "row_id", "FROM folded", "q.fold != c.fold")}),
         range(3, 16, 2) AS sizes(k), unnest(['uniform', 'distance']) AS weightings(weighting)
    WHERE rank <= k GROUP BY ALL),
predictions AS (FROM votes JOIN folded USING (row_id))
{_build_search_results_sql("FROM predictions", "metric, k, weighting", "metric, k, weighting DESC", 20)}"""
