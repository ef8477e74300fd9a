"""Frequent itemsets and class association rules over a table of categorical attributes.

A row has at most one `attribute=value` item per attribute. Each itemset is therefore a cell of
the attributes' data cube and can be counted by aggregation, without candidate generation.
The cube has 2^d grouping sets, so this is practical for up to about a dozen attributes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df, task_count
from holdshort.functions.scalars import exact_ratio_sort_key, quoted
from holdshort.operators.joins import Lookup
from holdshort.operators.ordering import top, top_per_group

MIN_SUPPORT = Fraction(1, 10_000)
MIN_CONFIDENCE = Fraction(85, 100)
RULE_MEASURES = ("rule_count", "support", "confidence", "coverage", "lift")


@dataclass(frozen=True)
class BasketSchema:
    """The string columns whose non-null values make up a basket's items.

    `attributes` defines the order of items in the output. `many_valued` lists high-cardinality or
    unbounded attributes, whose infrequent patterns are pruned before the others are rolled up.
    """

    attributes: Sequence[str]
    label: str
    classes: Sequence[str]
    many_valued: Sequence[str] = ()

    def with_items(self, df: DataFrame, with_label: bool = True) -> DataFrame:
        """Add `item_list` (comma-separated `attribute=value` items) and `n_items`."""
        columns = [*self.attributes, self.label] if with_label else self.attributes
        items = [F.concat(F.lit(f"{name}="), name) for name in columns]
        n_items = " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns)
        return df.withColumns(
            {"item_list": F.concat_ws(",", *items), "n_items": F.expr(n_items)}
        )

    def consequent(self, class_name: str) -> str:
        """Return the `label=class` item for a class."""
        return f"{self.label}={class_name}"


def _expand_patterns(
    df: DataFrame, attributes: Sequence[str], subset_masks: Sequence[int]
) -> DataFrame:
    """Emit each row once per attribute subset (a bitmask) whose values are all non-null.

    Attributes outside the subset are set to null, which acts as a wildcard.
    """
    in_subset = {
        name: f"_subset & {2**bit} != 0" for bit, name in enumerate(attributes)
    }
    has_items = [
        f"NOT ({cond} AND {quoted(name)} IS NULL)" for name, cond in in_subset.items()
    ]
    masks_sql = f"CAST(array({', '.join(map(str, subset_masks))}) AS array<int>)"
    return (
        df.selectExpr("*", f"explode({masks_sql}) AS _subset")
        .filter(" AND ".join(["true", *has_items]))
        .withColumns(
            {
                n: F.expr(f"IF({cond}, {quoted(n)}, NULL)")
                for n, cond in in_subset.items()
            }
        )
        .drop("_subset")
    )


def _roll_up(
    cells_df: DataFrame, attributes: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` over every subset of `attributes`."""
    patterns_df = _expand_patterns(cells_df, attributes, range(2 ** len(attributes)))
    group_keys = [name for name in cells_df.columns if name not in measures]
    return patterns_df.groupBy(*group_keys).agg(*[F.sum(m).alias(m) for m in measures])


def _mine_frequent_patterns(
    baskets_df: DataFrame,
    schema: BasketSchema,
    min_support: Fraction,
    variant: Sequence[str],
) -> DataFrame:
    """Return frequent attribute patterns, both overall (null label) and per class.

    `n` counts rows matching both pattern and class, `n_pattern` rows matching the pattern,
    `n_class` rows in the class and `n_rows` all rows.
    """
    classes = {f"_n{i}": name for i, name in enumerate(schema.classes)}
    measures = ["n_pattern", *classes]
    cells_df = baskets_df.groupBy(*variant, *schema.attributes).agg(
        F.count("*").alias("n_pattern"),
        *[
            F.count_if(F.col(schema.label) == name).alias(m)
            for m, name in classes.items()
        ],
    )
    cells_df = checkpoint(cells_df)
    totals = (
        cells_df.groupBy(*variant)
        .agg(*[F.sum(m).alias(m) for m in measures])
        .fillna(0)
        .first()
    )
    totals = totals or dict.fromkeys(measures, 0)
    min_count = max(1, math.ceil(min_support * totals["n_pattern"]))

    low_cardinality_attrs = [
        name for name in schema.attributes if name not in schema.many_valued
    ]
    cube_df = _roll_up(cells_df, schema.many_valued, measures)
    if schema.many_valued:
        # Apriori pruning: infrequent patterns have no frequent supersets. The next roll-up reuses
        # the window partitions (one cell per low-cardinality combination), avoiding a shuffle.
        pattern_window = Window.partitionBy(*variant, *schema.many_valued)
        cube_df = cube_df.withColumn("_reach", F.sum("n_pattern").over(pattern_window))
        cube_df = cube_df.filter(f"_reach >= {min_count}").drop("_reach")
    cube_df = _roll_up(cube_df, low_cardinality_attrs, measures)
    stack_args = [
        arg
        for m in measures
        for arg in (
            F.lit(classes.get(m)).cast("string"),
            F.col(m),
            F.lit(totals[m]).cast("long"),
        )
    ]
    return (
        cube_df.filter(f"n_pattern >= {min_count}")
        .select(
            *variant,
            *schema.attributes,
            "n_pattern",
            F.expr(f"{totals['n_pattern']}L AS n_rows"),
            F.stack(F.lit(len(measures)), *stack_args).alias(
                schema.label, "n", "n_class"
            ),
        )
        .filter(f"n >= {min_count}")
    )


def mine_frequent_itemsets(
    baskets_df: DataFrame, schema: BasketSchema, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return all non-empty itemsets that meet `min_support`, including those with class items."""
    itemsets_df = schema.with_items(
        _mine_frequent_patterns(baskets_df, schema, min_support, variant=())
    )
    return itemsets_df.filter("n_items > 0").selectExpr(
        "concat('{', item_list, '}') AS itemset",
        "n_items",
        "n AS itemset_count",
        "n / n_rows AS support",
    )


def meets_min_ratio(numerator: str, denominator: str, min_ratio: Fraction) -> Column:
    """Check whether numerator / denominator >= `min_ratio`, using exact integer arithmetic."""
    return F.expr(
        f"{numerator} * {min_ratio.denominator} >= {denominator} * {min_ratio.numerator}"
    )


def mine_class_rules(
    baskets_df: DataFrame,
    schema: BasketSchema,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
    variant: Sequence[str] = (),
) -> DataFrame:
    """Return all `{items} => {class}` rules that meet both thresholds, including redundant ones.

    `antecedent` has one value per attribute, or null if the rule does not use that attribute. The
    `variant` columns identify alternative item encodings of the same rows, mined in the same pass.
    """
    patterns_df = _mine_frequent_patterns(baskets_df, schema, min_support, variant)
    return (
        schema.with_items(patterns_df, with_label=False)
        .filter(
            F.col(schema.label).isNotNull()
            & meets_min_ratio("n", "n_pattern", min_confidence)
        )
        .withColumns(
            {
                "antecedent": F.array(*schema.attributes),
                "consequent": F.concat(F.lit(f"{schema.label}="), schema.label),
            }
        )
        .selectExpr(
            *map(quoted, variant),
            "concat('{', item_list, '} => {', consequent, '}') AS rule",
            "antecedent",
            "consequent",
            "n_items",
            "n AS rule_count",
            "n_pattern AS n_antecedent",
            "n_class AS n_consequent",
            "n / n_rows AS support",
            "n / n_pattern AS confidence",
            "n_pattern / n_rows AS coverage",
            "n / n_pattern / (n_class / n_rows) AS lift",
        )
    )


def most_confident(rules_df: DataFrame, groups: Sequence[str], n: int) -> DataFrame:
    """Return each group's top `n` rules by confidence, breaking ties by higher count, then text."""
    confidence = exact_ratio_sort_key(["rule_count"], ["n_antecedent"])
    return top_per_group(
        rules_df, groups, [confidence.desc(), F.desc("rule_count"), "rule"], n
    )


def get_top_rules_by_lift(rules_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rules by lift, breaking ties by higher count, then text."""
    keyed_df = rules_df.withColumn(
        "_lift", exact_ratio_sort_key(["rule_count"], ["n_antecedent", "n_consequent"])
    )
    return top(keyed_df, [F.desc("_lift"), F.desc("rule_count"), "rule"], n).drop(
        "_lift"
    )


def filter_rules_by_consequent(rules_df: DataFrame, consequent: str) -> DataFrame:
    """Return the rules whose consequent is the given class item."""
    return rules_df.filter(F.col("consequent") == consequent)


def _matches(
    distinct_df: DataFrame, schema: BasketSchema, rule_lookup: Lookup
) -> DataFrame:
    """Join each distinct basket (array column `basket`) to the rules whose antecedent it matches.

    Each basket is projected onto every attribute subset used by a rule, and the projections are
    equi-joined to the rules. The cost per basket does not grow with the number of rules.
    """
    bit_exprs = [
        f"IF(antecedent[{bit}] IS NULL, 0, {2**bit})"
        for bit in range(len(schema.attributes))
    ]
    mask_rows = rule_lookup.table.selectExpr(" + ".join(bit_exprs)).distinct().collect()
    keyed_df = distinct_df.withColumn("basket", F.array(*schema.attributes))
    partitioned_df = keyed_df.repartition(
        task_count(distinct_df.sparkSession), "basket"
    )
    patterns_df = _expand_patterns(
        partitioned_df, schema.attributes, [mask for (mask,) in mask_rows]
    )
    probe_df = patterns_df.withColumn("antecedent", F.array(*schema.attributes))
    return rule_lookup.attach(probe_df, ["antecedent"], "basket", "inner")


def find_best_matching_rules(
    baskets_df: DataFrame, schema: BasketSchema, rules_df: DataFrame, id_column: str
) -> DataFrame:
    """Return each basket's highest-confidence matching rule and per-class matches (`n_rules`)."""
    error_rate = exact_ratio_sort_key(["n_wrong"], ["n_antecedent"])
    sort_key = F.struct(
        error_rate, -F.col("rule_count"), "rule", "consequent", "confidence"
    )
    candidates_df = rules_df.selectExpr(
        "*", "n_antecedent - rule_count AS n_wrong"
    ).select("antecedent", "consequent", sort_key.alias("choice"))
    match_counts = [
        F.count_if(F.col("consequent") == schema.consequent(c)) for c in schema.classes
    ]
    best_rules_df = (
        _matches(
            baskets_df.select(*schema.attributes).distinct(),
            schema,
            Lookup.of(candidates_df),
        )
        .groupBy("basket")
        .agg(F.array(*match_counts).alias("n_rules"), F.min("choice").alias("best"))
        .select("basket", "n_rules", "best.rule", "best.consequent", "best.confidence")
    )
    keyed_df = baskets_df.select(id_column, F.array(*schema.attributes).alias("basket"))
    joined_df = (
        Lookup.of(best_rules_df).attach(keyed_df, ["basket"], id_column).drop("basket")
    )
    return joined_df.withColumn(
        "n_rules", F.coalesce("n_rules", F.lit([0] * len(schema.classes)))
    )


def threshold_coverage(
    baskets_df: DataFrame,
    schema: BasketSchema,
    supports: Sequence[Fraction],
    confidences: Sequence[Fraction],
) -> DataFrame:
    """Count rules, covered baskets and correct matches per threshold pair and class.

    Rules are mined and matched once, at the lowest thresholds. A basket is counted once regardless
    of how many rules it matches. Unlabelled baskets also count towards coverage.
    """
    threshold_pairs = list(product(supports, confidences))
    flags = [f"_reached{i}" for i in range(len(threshold_pairs))]
    basket_counts_df = checkpoint(
        baskets_df.groupBy(*schema.attributes, schema.label).count()
    )
    class_sizes = dict(basket_counts_df.groupBy(schema.label).sum("count").collect())
    n_rows = f"{sum(class_sizes.values())}L"
    meets_thresholds = [
        (
            meets_min_ratio("rule_count", n_rows, support)
            & meets_min_ratio("rule_count", "n_antecedent", confidence)
        )
        for support, confidence in threshold_pairs
    ]
    rules_df = mine_class_rules(baskets_df, schema, min(supports), min(confidences))
    rule_lookup = Lookup.of(
        rules_df.select(
            "antecedent", "consequent", *map(Column.alias, meets_thresholds, flags)
        )
    )

    def sum_by_threshold(weight: Column) -> Column:
        return F.array(
            *(F.sum(F.when(F.col(flag), weight).otherwise(0)) for flag in flags)
        )

    is_correct = F.col("consequent") == F.concat(
        F.lit(f"{schema.label}="), schema.label
    )
    coverage_df = (
        _matches(basket_counts_df, schema, rule_lookup)
        .groupBy("basket", schema.label, "count", "consequent")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flags))
        .groupBy("consequent")
        .agg(
            sum_by_threshold(F.col("count")),
            sum_by_threshold(F.when(is_correct, F.col("count")).otherwise(0)),
        )
    )
    n_rules = dict(
        rule_lookup.table.groupBy("consequent")
        .agg(sum_by_threshold(F.lit(1)))
        .collect()
    )
    counts_by_item = {
        item: list(zip(n_rules[item], *counts))
        for item, *counts in coverage_df.collect()
    }
    records = []
    for class_name in schema.classes:
        item = schema.consequent(class_name)
        for pair, counts in zip(
            threshold_pairs,
            counts_by_item.get(item, [(0, 0, 0)] * len(threshold_pairs)),
        ):
            records.append(
                (*map(float, pair), item, *counts, class_sizes.get(class_name, 0))
            )
    return create_local_df(
        baskets_df.sparkSession,
        records,
        "min_support double, min_confidence double, consequent string, n_rules bigint,"
        " n_covered bigint, n_correct bigint, n_class bigint",
    ).selectExpr(
        "* EXCEPT (n_class)",
        "try_divide(n_correct, n_covered) AS precision",
        "try_divide(n_correct, n_class) AS recall",
    )


def validate_rules(
    baskets_df: DataFrame,
    schema: BasketSchema,
    rules_df: DataFrame,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Compute each rule's confidence on new labelled baskets and check it against the threshold."""
    rule_lookup = Lookup.of(
        rules_df.select("rule", "confidence", "antecedent", "consequent")
    )
    is_correct = F.col("consequent") == F.concat(
        F.lit(f"{schema.label}="), schema.label
    )
    match_counts_df = (
        _matches(
            baskets_df.groupBy(*schema.attributes, schema.label).count(),
            schema,
            rule_lookup,
        )
        .groupBy("antecedent", "consequent")
        .agg(
            F.sum("count").alias("matched"),
            F.sum(F.when(is_correct, F.col("count"))).alias("correct"),
        )
    )
    metrics_df = rule_lookup.table.join(
        match_counts_df, ["antecedent", "consequent"], "left"
    ).selectExpr(
        "rule",
        "confidence",
        "nvl(matched, 0) AS n_matched",
        "nvl(correct, 0) AS n_correct",
        "try_divide(n_correct, n_matched) AS new_confidence",
    )
    meets_threshold = meets_min_ratio(
        "n_correct", "nullif(n_matched, 0)", min_confidence
    )
    return metrics_df.withColumn("still_holds", meets_threshold)
