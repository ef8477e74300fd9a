"""Independent reference implementations of the evaluation queries in DuckDB SQL."""

CASES = """
SELECT model_name, airport_from, issued_at, is_delayed, prediction,
       if(isfinite(score), score, prediction) AS score
FROM delay_forecasts JOIN flights USING (row_id)
WHERE model_name IS NOT NULL AND prediction IN (0, 1) AND is_delayed IN (0, 1)"""


def quality(cases_sql: str, groups: str) -> str:
    """Build SQL that computes the confusion matrix and classification metrics per group."""
    return f"""
    SELECT {groups}, count(*) AS n,
           count(*) FILTER (is_delayed = 0 AND prediction = 0) AS tn,
           count(*) FILTER (is_delayed = 0 AND prediction = 1) AS fp,
           count(*) FILTER (is_delayed = 1 AND prediction = 0) AS fn,
           count(*) FILTER (is_delayed = 1 AND prediction = 1) AS tp,
           (tn + tp) / n AS accuracy,
           tn / greatest(tn + fn, 1) AS precision_0, tp / greatest(tp + fp, 1) AS precision_1,
           tn / greatest(tn + fp, 1) AS recall_0, tp / greatest(tp + fn, 1) AS recall_1,
           2 * tn / greatest(2 * tn + fp + fn, 1) AS f1_0,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_1,
           (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n AS weighted_f1
    FROM ({cases_sql}) GROUP BY {groups}"""


def _with_rank_sum_auc(groups: str) -> str:
    return f"""
    ({quality(CASES, groups)}) JOIN (
        SELECT {groups},
               (avg(place) FILTER (is_delayed = 1) - (sum(is_delayed) + 1) / 2)
                   / nullif(sum(1 - is_delayed), 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {groups} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {groups}, score) - 1) / 2 AS place
              FROM ({CASES}))
        GROUP BY ALL) USING ({groups})"""


MODEL_REPORT = f"SELECT * FROM {_with_rank_sum_auc('model_name')}"

MODEL_REPORT_BY_ORIGIN = f"""
SELECT model_name, airport_from, n, fn + tp AS n_delayed, accuracy, weighted_f1, auc
FROM {_with_rank_sum_auc("model_name, airport_from")}"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT model_name, score AS threshold, sum(1 - is_delayed) AS across, sum(is_delayed) AS up
    FROM ({CASES}) GROUP BY ALL),
corners AS (
    SELECT model_name, threshold,
           sum(across) OVER falling / nullif(sum(across) OVER whole, 0) AS fpr,
           sum(up) OVER falling / nullif(sum(up) OVER whole, 0) AS tpr
    FROM steps
    WINDOW whole AS (PARTITION BY model_name),
           falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY fpr + tpr IS NOT NULL AND (row_number() OVER falling = 1
            OR [across, up] IS DISTINCT FROM lead([across, up]) OVER falling))
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no,
       threshold, fpr, tpr
FROM corners
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM corners"""
