"""Feature selection by F-test, mutual information or model importance."""

import statistics
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.functions.scalars import finite, quoted, sql_double
from holdshort.operators.layout import FeatureLayout
from holdshort.operators.ordering import top
from holdshort.operators.quantiles import exact_quantiles

DECILES = tuple(Fraction(i, 10) for i in range(1, 10))


def f_test_scores(layout: FeatureLayout) -> DataFrame:
    """Compute each feature's two-class ANOVA `f_value` without rescanning the data.

    Features with zero within-class variance are omitted.
    """
    is_testable = f"ss_within > 0 AND {all(layout.class_sizes)}"
    return layout.features.table.filter(is_testable).selectExpr(
        "feature",
        "feature_index",
        f"ss_between / ss_within * {sum(layout.class_sizes) - 2}L AS f_value",
    )


def mutual_info_scores(
    df: DataFrame, layout: FeatureLayout, label_column: str
) -> DataFrame:
    """Compute each feature's `mutual_info` with the label, in nats.

    Numeric features are binned by decile.
    """
    deciles = exact_quantiles(df, layout.numeric, DECILES)
    n_edges = len(DECILES)
    names = F.lit(list(layout.numeric))
    edges = F.lit(
        [float(e) for c in layout.numeric for e in deciles.get(c, [0] * n_edges)]
    )
    index = F.col("feature_index")
    value = F.col("value")
    bin_id = sum(
        (F.get(edges, index * n_edges + i) <= value).cast("int") for i in range(n_edges)
    )
    # Aggregate by feature index and look up names afterwards, to avoid a join for every value.
    values = F.posexplode(F.array(*map(finite, layout.numeric))).alias(
        "feature_index", "value"
    )
    numeric_counts = (
        df.select(label_column, values)
        .filter("value IS NOT NULL")
        .groupBy("feature_index", bin_id.alias("level"), label_column)
        .count()
        .groupBy("feature_index", "level")
        .agg(
            *[
                F.expr(f"sum(IF({quoted(label_column)} = {c}, count, 0)) AS n_{c}")
                for c in (0, 1)
            ]
        )
        .select(F.get(names, index).alias("feature"), "feature_index", "n_0", "n_1")
    )
    n_negative, n_positive = layout.class_sizes
    indicator_counts = layout.features.table.filter("is_indicator").selectExpr(
        "feature",
        "feature_index",
        f"stack(2, listed_0, listed_1, {n_negative}L - listed_0, {n_positive}L - listed_1)"
        " AS (n_0, n_1)",
    )
    total = sql_double(n_negative + n_positive)
    terms = " + ".join(
        f"IF(n_{c} > 0, n_{c} / {total} * ln(n_{c} / (n_0 + n_1) * {total} / {size}L), 0)"
        for c, size in enumerate(layout.class_sizes)
    )
    grouped = numeric_counts.unionByName(indicator_counts).groupBy(
        "feature", "feature_index"
    )
    return grouped.agg(F.expr(f"greatest(sum({terms}), 0) AS mutual_info"))


def select_top_features(scores: DataFrame, score_column: str, k: int) -> DataFrame:
    """Return the `k` highest-scoring features with their `rank`.

    Scores are compared to nine significant digits, with ties broken by lowest feature index, so
    that floating-point error does not decide between complementary indicators.
    """
    rounded = scores.withColumn(
        "_rounded", F.format_string("%.8e", score_column).cast("double")
    )
    return top(rounded, [F.desc("_rounded"), "feature_index"], k).drop("_rounded")


def select_by_importance(importances: Mapping[str, float], k: int | None) -> list[str]:
    """Return the features in the top `k` with at least the mean importance, in matrix order.

    If `k` is None, return all features with at least the median importance.
    """
    values = list(importances.values()) or [0]
    threshold = statistics.median(values) if k is None else statistics.mean(values)
    top_k = sorted(importances, key=importances.get, reverse=True)[:k]
    return [
        name
        for name, value in importances.items()
        if name in top_k and value >= threshold
    ]


def build_importance_table(
    spark: SparkSession, importances: Mapping[str, float], k: int | None
) -> DataFrame:
    """Build a table of feature importances, with ranks and a flag for each selection rule.

    `importances` must be in matrix order.
    """
    ranking = sorted(importances, key=importances.get, reverse=True)
    selected, top_half = (
        select_by_importance(importances, limit) for limit in (k, None)
    )
    return create_local_df(
        spark,
        [
            (
                name,
                index,
                value,
                ranking.index(name) + 1,
                name in selected,
                name in top_half,
            )
            for index, (name, value) in enumerate(importances.items())
        ],
        "feature string, feature_index int, importance double, rank int, selected boolean,"
        " reaches_median boolean",
    )


def format_feature_list(names: Sequence[str]) -> str:
    """Format feature names as a sorted, comma-separated string."""
    return ",".join(sorted(names))


def selection_overlap(
    spark: SparkSession, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return both feature lists and the size of their intersection for each pair of methods."""
    return create_local_df(
        spark,
        [
            (
                a,
                b,
                format_feature_list(names_a),
                format_feature_list(names_b),
                len(set(names_a) & set(names_b)),
            )
            for (a, names_a), (b, names_b) in combinations(
                sorted(selections.items()), 2
            )
        ],
        "method_a string, method_b string, features_a string, features_b string, n_common int",
    )
