"""Binary classification metrics for any number of groups, such as models, folds or airports.

Prediction DataFrames have the columns `label` and `prediction`, both 0 or 1, and a finite `score`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.functions.scalars import quoted
from holdshort.operators.ordering import OrderedGroups

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(
    df: DataFrame, groups: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Count tn, fp, fn and tp per group; `weight` is a SQL expression for samples per row."""
    return df.groupBy(*groups).agg(
        *[
            F.expr(
                f"sum(IF(label = {label} AND prediction = {predicted}, {weight}, 0)) AS {cell}"
            )
            for cell, (label, predicted) in CONFUSION_CELLS.items()
        ]
    )


def with_quality(counts: DataFrame) -> DataFrame:
    """Add accuracy, per-class precision, recall and F1, and support-weighted F1.

    A metric is 0 when its denominator is 0.
    """
    ratios = {
        "accuracy": ("tn + tp", "tn + fp + fn + tp"),
        "precision_0": ("tn", "tn + fn"),
        "precision_1": ("tp", "tp + fp"),
        "recall_0": ("tn", "tn + fp"),
        "recall_1": ("tp", "tp + fn"),
        "f1_0": ("2 * tn", "2 * tn + fp + fn"),
        "f1_1": ("2 * tp", "2 * tp + fp + fn"),
        "weighted_f1": ("f1_0 * (tn + fp) + f1_1 * (tp + fn)", "tn + fp + fn + tp"),
    }
    return counts.selectExpr(
        "*",
        *[
            f"nvl(try_divide({num}, {den}), 0) AS {name}"
            for name, (num, den) in ratios.items()
        ],
    )


class Evaluation:
    """Compute exact metrics and ROC curves per group from a single aggregation by score."""

    def __init__(self, df: DataFrame, groups: Sequence[str]):
        self._groups = list(groups)
        self._ordered = OrderedGroups(groups, "falling_score")
        keyed_df = df.selectExpr("*", "-score AS falling_score")
        counts_df = confusion_counts(keyed_df, [*groups, "falling_score"])
        self._thresholds = self._ordered.split(counts_df).selectExpr(
            "*", "tn + fp AS negatives", "fn + tp AS positives"
        )

    def report(self) -> DataFrame:
        """Return the confusion matrix, classification metrics and AUC for each group.

        Tied scores get half credit in the AUC. AUC is null for a group with only one class.
        """
        u_statistic = "sum(negatives * (running_positives - positives / 2))"
        totals_df = (
            self._ordered.running_totals(self._thresholds, ["positives"])
            .groupBy(*self._groups)
            .agg(
                F.expr("sum(negatives + positives) AS n"),
                *[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS],
                F.expr(
                    f"try_divide({u_statistic}, double(sum(negatives)) * sum(positives)) AS auc"
                ),
            )
        )
        return with_quality(totals_df).selectExpr("* EXCEPT (auc)", "auc")

    def roc_curve(self) -> DataFrame:
        """Return ROC points for each group with both classes, starting with point 0 at the origin.

        An intermediate threshold is dropped when the next one has identical FP and TP increments.
        """
        steps_df = self._thresholds.selectExpr(
            "*", "struct(negatives, positives) AS step"
        )
        vertices_df = (
            self._ordered.running_totals(
                steps_df, ["negatives", "positives"], with_next="step"
            )
            .filter("total_negatives > 0 AND total_positives > 0")
            .filter(
                "running_negatives + running_positives = negatives + positives"
                " OR NOT step <=> next_step"
            )
            .selectExpr(
                *map(quoted, self._groups),
                "_range",
                "falling_score",
                "running_negatives / total_negatives AS fpr",
                "running_positives / total_positives AS tpr",
                "1L AS points",
            )
        )
        points_df = self._ordered.running_totals(
            checkpoint(vertices_df), ["points"]
        ).selectExpr(
            *map(quoted, self._groups),
            "stack(2, running_points, 0 - falling_score, fpr, tpr,"
            " IF(running_points = 1, 0L, NULL), double(NULL), 0D, 0D)"
            " AS (point_no, threshold, fpr, tpr)",
        )
        return points_df.filter("point_no IS NOT NULL")


def approx_auc(
    df: DataFrame, groups: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate AUC within `max_error` using one quantile sketch of the scores per group and label.

    Each label's scores are approximated by m evenly spaced quantiles. The error in its CDF, and
    therefore in the AUC, is at most 1 / (2m) plus the sketch's rank error, regardless of the scale
    of the scores or the number of ties. Only sketches are shuffled.
    """
    m = round(2 / max_error)
    accuracy = round(8 / max_error)
    probabilities = ", ".join(f"{(i + 0.5) / m!r}D" for i in range(m))
    group_list = ", ".join(map(quoted, groups))
    quantiles_df = (
        df.groupBy(*groups, "label")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(
                f"percentile_approx(score, array({probabilities}), {accuracy}) AS scores"
            ),
        )
        .selectExpr("* EXCEPT (scores)", "explode(scores) AS score")
        .selectExpr(
            "*",
            f"sum(1 - label) OVER (PARTITION BY {group_list} ORDER BY score)"
            f" - sum(1 - label) OVER (PARTITION BY {group_list}, score) / 2 AS beaten",
        )
    )
    return quantiles_df.groupBy(*groups).agg(
        F.expr(f"sum(size) DIV {m} AS n"),
        F.expr(f"sum(size * label) DIV {m} AS n_positive"),
        F.expr(f"IF(count(*) = {2 * m}, sum(label * beaten) / {m * m}, NULL) AS auc"),
    )
