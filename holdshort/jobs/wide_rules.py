"""Mine association rules from baskets or from a labelled table with any number of columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, run_concurrently
from holdshort.features.items import build_basket_column
from holdshort.functions.scalars import quoted
from holdshort.jobs.rules import TOP_N_BY_LIFT, TOP_N_PER_CLASS
from holdshort.operators.itemsets import MAX_LENGTH, Itemsets
from holdshort.operators.rules import (
    MIN_CONFIDENCE,
    RULE_MEASURES,
    get_top_rules_by_lift,
    most_confident,
    filter_rules_by_consequent,
)
from holdshort.sources.versions import Version, VersionedFolder

TOP_N_BY_CONFIDENCE = 5
# One file is written per class, so a higher label cardinality is treated as an error.
MAX_CLASSES = 1000


@dataclass(frozen=True)
class RuleThresholds:
    """Minimum support, minimum confidence and maximum rule length (antecedent plus consequent)."""

    support: Fraction = Fraction(1, 100)
    confidence: Fraction = MIN_CONFIDENCE
    length: int = MAX_LENGTH


def _export_rules_csv(version: Version, name: str, ranked_df: DataFrame) -> None:
    version.export_csv(name, ranked_df.select("rank", "rule", *RULE_MEASURES), "rank")


def _write_rules(version: Version, rules_df: DataFrame) -> DataFrame:
    """Write `rules`, `rule_count`, `most_confident` and `top_lift`, and return `top_lift`."""
    stored_df = version.write("rules", rules_df)

    def export_top_lift() -> DataFrame:
        top_lift_df = checkpoint(get_top_rules_by_lift(stored_df, TOP_N_BY_LIFT))
        _export_rules_csv(version, "top_lift", top_lift_df)
        return top_lift_df

    summaries = {
        "rule_count": stored_df.selectExpr("count(*) AS n_rules"),
        "most_confident": most_confident(stored_df, [], TOP_N_BY_CONFIDENCE),
    }
    return run_concurrently(
        version.spark, [export_top_lift, lambda: version.write_all(summaries)]
    )[0]


def mine_baskets(
    df: DataFrame,
    output_folder: str,
    items_column: str = "items",
    thresholds: RuleThresholds = RuleThresholds(),
    consequents: Sequence[str] | None = None,
    miner: str | None = None,
) -> Version:
    """Write the frequent `itemsets` and association `rules` of a table with one basket per row.

    The top rules by lift are exported as the CSV file `top_lift`.
    """
    with VersionedFolder(df.sparkSession, output_folder).publish() as version:
        itemsets = Itemsets.mine(
            df, quoted(items_column), thresholds.support, thresholds.length, miner
        )
        actions = [
            lambda: version.write("itemsets", itemsets.listed()),
            lambda: _write_rules(
                version, itemsets.rules(thresholds.confidence, consequents)
            ),
        ]
        run_concurrently(version.spark, actions)
    return version


def mine_labelled_table(
    df: DataFrame,
    output_folder: str,
    label: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    thresholds: RuleThresholds = RuleThresholds(),
    classes: Sequence[str] | None = None,
) -> Version:
    """Write the `rules` that predict the label from quartile-binned and categorical columns.

    The top rules by lift are exported as the CSV file `top_lift`. Of those, each class's top rules
    by confidence are exported as `top_lift_<class>`, which is header-only if there are none.
    `classes` lists the label values as strings and defaults to all distinct non-null values.
    """
    if classes is None:
        labels_df = (
            df.select(F.col(quoted(label)).cast("string").alias("value"))
            .dropna()
            .distinct()
        )
        classes = [value for (value,) in labels_df.take(MAX_CLASSES + 1)]
        if len(classes) > MAX_CLASSES:
            raise ValueError(
                f"{label} has over {MAX_CLASSES} values; name the classes to predict."
            )
    consequents = {name: f"{label}={name}" for name in classes}
    with VersionedFolder(df.sparkSession, output_folder).publish() as version:
        items = build_basket_column(df, numeric_cols, [*categorical_cols, label])
        itemsets = Itemsets.mine(df, items, thresholds.support, thresholds.length)
        top_lift_df = _write_rules(
            version, itemsets.rules(thresholds.confidence, consequents.values())
        )

        def export_class_rules(name: str) -> None:
            class_rules_df = most_confident(
                filter_rules_by_consequent(top_lift_df, consequents[name]),
                [],
                TOP_N_PER_CLASS,
            )
            _export_rules_csv(
                version, f"top_lift_{quote(name, safe='')}", class_rules_df
            )

        run_concurrently(
            version.spark, [partial(export_class_rules, name) for name in consequents]
        )
    return version
