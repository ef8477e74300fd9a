"""Learn an ordered list of threshold rules by sequential covering (based on Cohen's IREP*, 1995).

A rule is grown on two thirds of the examples, one condition at a time, and pruned on the held-out
third. The examples it covers are then removed, and the next rule is learned from the rest.
Each step is one Spark aggregation that collects only a histogram to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.functions.scalars import DEFAULT_SEED, quoted, seeded_uniform

# Gives a candidate threshold between any two values that differ by about 2% or more.
_BINS_PER_OCTAVE = 32


class Condition(NamedTuple):
    """A predicate that compares a feature to a threshold with `>` or `<=`."""

    feature: str
    comparison: str
    threshold: float

    def sql(self) -> str:
        """Return the condition as a Spark SQL expression."""
        return f"{quoted(self.feature)} {self.comparison} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules that flag a row, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        """Return each rule as a Spark SQL expression."""
        return [_rule_to_sql(rule) for rule in self.rules]

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule, or null if none match."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.describe():
            case_expr = case_expr.when(F.expr(rule), rule)
        return case_expr


@dataclass(frozen=True)
class SequentialCovering:
    """A decision list learner that keeps only rules meeting `min_support` and `min_precision`."""

    max_rules: int = 12
    max_conditions: int = 4
    min_support: int = 3
    min_precision: float = 0.8
    seed: int = DEFAULT_SEED

    def fit(
        self, df: DataFrame, features: Sequence[str], label: Column
    ) -> DecisionList:
        """Learn rules over finite-valued `features` that flag the examples where `label` is true.

        Examples are deduplicated so that repeated texts cannot inflate a rule's support. Examples
        containing nulls are dropped. The list is empty unless both classes are present.
        """
        feature_cols = [F.col(name).cast("double") for name in features]
        distinct_df = df.select(*feature_cols, label.alias("_flagged")).distinct()
        in_grow_set = seeded_uniform("growing", self.seed, *features) < 2 / 3
        uncovered_df = checkpoint(
            distinct_df.withColumn("_grows", in_grow_set)
        ).dropna()

        rules = []
        while len(rules) < self.max_rules:
            unpruned_rule = self._grow(uncovered_df.filter("_grows"), features)
            rule = self._prune(uncovered_df, unpruned_rule) if unpruned_rule else ()
            if not rule:
                break
            rules.append(rule)
            uncovered_df = uncovered_df.filter(f"NOT ({_rule_to_sql(rule)})")
        return DecisionList(tuple(rules))

    def _grow(self, df: DataFrame, features: Sequence[str]) -> Rule:
        """Greedily add conditions by information gain until only flagged examples match."""
        rule = ()
        while len(rule) < self.max_conditions:
            histogram = _compute_histogram(df.filter(_rule_to_sql(rule)), features)
            best = max(_generate_refinements(histogram, features), default=None)
            if best is None or best.gain <= 0:
                break
            rule += (best.condition,)
            if best.is_pure:
                break
        return rule

    def _prune(self, df: DataFrame, rule: Rule) -> Rule:
        """Return the shortest prefix with holdout precision within one standard error of the best.

        Returns an empty rule if that prefix fails the support or precision checks.
        """
        matches = F.array(
            *(F.expr(condition.sql()) for condition in rule), F.lit(False)
        )
        matched_length = (F.array_position(matches, False) - 1).alias("n_holding")
        counts = df.groupBy(matched_length, "_flagged", "_grows").count().collect()

        def count_covered(length: int, label: bool, holdout_only: bool = False) -> int:
            return sum(
                n
                for n_matched, is_flagged, in_grow_set, n in counts
                if n_matched >= length
                and is_flagged == label
                and not (holdout_only and in_grow_set)
            )

        def estimate_precision(length: int) -> tuple[float, float]:
            tp, fp = (
                count_covered(length, label, holdout_only=True)
                for label in (True, False)
            )
            precision = (tp + 1) / (tp + fp + 2)
            return precision, math.sqrt(precision * (1 - precision) / (tp + fp + 2))

        holdout_scores = {
            length: estimate_precision(length) for length in range(1, len(rule) + 1)
        }
        best, std_error = max(holdout_scores.values())
        length = min(
            n
            for n, (precision, _) in holdout_scores.items()
            if precision >= best - std_error
        )
        tp = count_covered(length, True)
        fp = count_covered(length, False)
        meets_thresholds = tp >= max(self.min_support, self.min_precision * (tp + fp))
        # Keep the last condition per feature and operator, since later bounds are tighter.
        conditions = {(c.feature, c.comparison): c for c in rule[:length]}
        return (
            tuple(conditions.values())
            if meets_thresholds and holdout_scores[length][0] > 0.5
            else ()
        )


class _Refinement(NamedTuple):
    gain: float
    margin: float
    condition: Condition
    is_pure: bool


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(condition.sql() for condition in rule) or "true"


def _compute_histogram(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Count feature values in logarithmic bins, so the result size is independent of row count."""
    values_df = df.select(
        "_flagged", F.posexplode(F.array(*features)).alias("feature", "x")
    )
    magnitude = F.floor(_BINS_PER_OCTAVE * F.log2(F.abs("x")))
    bins_df = values_df.groupBy("feature", F.signum("x"), magnitude).agg(
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.count_if("_flagged").alias("n_flagged"),
        F.count("*").alias("n"),
    )
    return sorted(bins_df.collect(), key=lambda row: (row.feature, row.low))


def _generate_refinements(
    histogram: list[Row], features: Sequence[str]
) -> Iterator[_Refinement]:
    """Yield `<=` and `>` candidates between adjacent bins. The wider margin breaks ties in gain."""
    for feature, bins in groupby(histogram, key=lambda row: features[row.feature]):
        bins = list(bins)
        total_flagged = sum(row.n_flagged for row in bins)
        n_total = sum(row.n for row in bins)
        flagged_below = n_below = 0
        for lower_bin, upper_bin in pairwise(bins):
            flagged_below = flagged_below + lower_bin.n_flagged
            n_below = n_below + lower_bin.n
            margin = (upper_bin.low - lower_bin.high) / (
                abs(upper_bin.low) + abs(lower_bin.high)
            )
            threshold = _pick_round_threshold(lower_bin.high, upper_bin.low)
            split_counts = {
                "<=": (flagged_below, n_below),
                ">": (total_flagged - flagged_below, n_total - n_below),
            }
            for comparison, (n_flagged, n) in split_counts.items():
                if n_flagged:
                    gain = n_flagged * math.log(
                        n_flagged * n_total / (n * total_flagged)
                    )
                    condition = Condition(feature, comparison, threshold)
                    yield _Refinement(gain, margin, condition, n_flagged == n)


def _pick_round_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of [low, high]."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )
