"""Smoothed target encoding (Micci-Barreca, 2001).

Each category is encoded as its positive rate, shrunk towards the global prior.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df
from holdshort.functions.scalars import quoted, recode, sql_double
from holdshort.operators.categories import unpivot_categories
from holdshort.operators.joins import Lookup, build_row_size_sql

# Synthetic single-category feature whose counts are the totals for the whole table.
ALL_ROWS_FEATURE = "_all_rows"

# Maps (row count, feature cardinality) to the weight of the prior.
PriorWeight = Callable[[int, int], int]
SMOOTHING_BASE = Fraction(1, 100)


def smoothing_weight(
    n_rows: int, n_categories: int, base: Fraction = SMOOTHING_BASE
) -> int:
    """Return the weight of the prior as a pseudo-count, normally `base` * `n_rows`.

    The weight is at least 5% of `n_rows` when categories average fewer than 10 rows, and at most
    0.5% when they average more than 1000.
    """
    weight = int(n_rows * base)
    if n_rows < 10 * n_categories:
        return max(weight, n_rows // 20)
    if n_rows > 1000 * n_categories:
        return min(weight, n_rows // 200)
    return weight


def category_counts(
    df: DataFrame,
    categories: Mapping[str, Column],
    label_column: str,
    by: Sequence[str] = (),
    weight: str = "1L",
) -> DataFrame:
    """Compute (feature, category, n, n_positive) for all features and totals in one aggregation.

    A `weight` of -1 retracts a row, so stored counts can be updated incrementally by adding deltas.
    """
    weighted = df.selectExpr("*", f"{weight} AS _weight")
    with_totals = {**categories, ALL_ROWS_FEATURE: F.lit("")}
    return (
        unpivot_categories(weighted, with_totals, keep=[*by, label_column, "_weight"])
        .groupBy(F.expr("column_name AS feature"), "category", *by)
        .agg(
            F.expr("sum(_weight) AS n"),
            F.expr(f"sum(_weight * {quoted(label_column)}) AS n_positive"),
        )
    )


def _join_encodings(
    df: DataFrame,
    lookup: Lookup,
    categories: Mapping[str, Column],
    id_column: str | None,
    outputs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join `lookup` on each feature's category, adding its `outputs` as <feature>_<suffix>."""
    for feature, category in categories.items():
        encodings = lookup.table.filter(F.col("feature") == feature).select(
            F.expr("category AS _category"),
            *by,
            *[
                F.col(source).alias(f"{feature}_{suffix}")
                for suffix, source in outputs.items()
            ],
        )
        keyed = df.withColumn("_category", category.cast("string"))
        joined = Lookup(encodings, lookup.n_bytes).attach(
            keyed, ["_category", *by], id_column
        )
        df = joined.drop("_category")
    return df


@dataclass(frozen=True)
class TargetEncoding:
    """Fitted encodings, stored as (feature, category, n, n_positive, smoothing, encoded)."""

    entries: Lookup
    prior: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categories: Mapping[str, Column],
        label_column: str,
        smoothing: PriorWeight = smoothing_weight,
    ) -> "TargetEncoding":
        """Fit encodings for all `categories` on rows labelled 0 or 1."""
        return cls.from_counts(
            checkpoint(category_counts(df, categories, label_column)), smoothing
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, smoothing: PriorWeight = smoothing_weight
    ) -> "TargetEncoding":
        """Derive the encodings from a materialised result of `category_counts`."""
        stats_df = counts.groupBy("feature").agg(
            F.expr("count(*) AS n_categories"),
            F.expr("sum(n) AS n"),
            F.expr("sum(n_positive) AS n_positive"),
            F.expr(f"sum({build_row_size_sql(counts)}) AS n_bytes"),
        )
        feature_stats = {row.feature: row for row in stats_df.collect()}
        totals = feature_stats.get(ALL_ROWS_FEATURE)
        prior = totals.n_positive / totals.n if totals else None
        weights = {
            name: smoothing(totals.n, row.n_categories)
            for name, row in feature_stats.items()
        }
        encoding_sql = (
            f"(n_positive + smoothing * {sql_double(prior)}) / (n + smoothing)"
        )
        encodings = (
            counts.filter(F.col("feature") != ALL_ROWS_FEATURE)
            .withColumn("smoothing", recode("feature", weights).cast("long"))
            .withColumn("encoded", F.expr(encoding_sql))
        )
        return cls(
            Lookup(encodings, sum(row.n_bytes for row in feature_stats.values())), prior
        )

    def apply(
        self,
        df: DataFrame,
        categories: Mapping[str, Column],
        id_column: str | None = None,
    ) -> DataFrame:
        """Add <feature>_smooth (the encoding) and <feature>_rows (the category's training count).

        Unseen categories fall back to the prior.
        """
        outputs = {"smooth": "encoded", "rows": "n"}
        defaults = {}
        for feature in categories:
            defaults[f"{feature}_smooth"] = F.coalesce(
                f"{feature}_smooth", F.lit(self.prior)
            )
            defaults[f"{feature}_rows"] = F.coalesce(f"{feature}_rows", F.lit(0))
        return _join_encodings(
            df, self.entries, categories, id_column, outputs
        ).withColumns(defaults)


def encode_out_of_fold(
    df: DataFrame, categories: Mapping[str, Column], label_column: str, id_column: str
) -> DataFrame:
    """Add <feature>_smooth, fitted on the data outside each row's `fold`.

    Counts are aggregated by fold in a single pass. Out-of-fold counts are the totals minus the
    fold's own counts, which avoids rescanning the data.

    Null categories and those absent from the other folds fall back to the out-of-fold prior.
    """
    category_window = "OVER (PARTITION BY feature, category)"
    counts = checkpoint(
        category_counts(df, categories, label_column, by=["fold"]).selectExpr(
            "feature",
            "category",
            "fold",
            f"sum(n) {category_window} - n AS n_elsewhere",
            f"sum(n_positive) {category_window} - n_positive AS positive_elsewhere",
            f"fold = min(fold) {category_window} AS is_first",
        )
    )
    fold_stats = (
        counts.groupBy("feature", "fold")
        .agg(
            F.expr("count_if(is_first) AS first_seen"),
            F.expr("count_if(n_elsewhere = 0) AS only_here"),
            F.expr("sum(n_elsewhere) AS n"),
            F.expr("try_divide(sum(positive_elsewhere), sum(n_elsewhere)) AS rate"),
            F.expr(f"sum({build_row_size_sql(counts)}) AS n_bytes"),
        )
        .collect()
    )
    totals = {row.fold: row for row in fold_stats if row.feature == ALL_ROWS_FEATURE}
    n_categories = Counter()
    for row in fold_stats:
        n_categories[row.feature] += row.first_seen
    priors = create_local_df(
        df.sparkSession,
        [
            (
                row.feature,
                row.fold,
                totals[row.fold].rate,
                smoothing_weight(
                    totals[row.fold].n, n_categories[row.feature] - row.only_here
                ),
            )
            for row in fold_stats
        ],
        "feature string, fold int, prior double, smoothing bigint",
    )
    encodings = counts.join(F.broadcast(priors), ["feature", "fold"]).selectExpr(
        "feature",
        "category",
        "fold",
        "IF(n_elsewhere = 0, prior,"
        " (positive_elsewhere + smoothing * prior) / (n_elsewhere + smoothing)) AS encoded",
    )
    lookup = Lookup(checkpoint(encodings), sum(row.n_bytes for row in fold_stats))
    encoded = _join_encodings(
        df, lookup, categories, id_column, {"smooth": "encoded"}, by=["fold"]
    )
    prior = recode("fold", {fold: row.rate for fold, row in totals.items()})
    output_columns = [f"{feature}_smooth" for feature in categories]
    return encoded.withColumns(
        {name: F.coalesce(name, prior) for name in output_columns}
    )
