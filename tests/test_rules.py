import math
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth

from holdshort.cluster import create_local_df
from holdshort.operators import rules
from holdshort.operators.binning import BinLearner, Binning
from tests.helpers import assert_rows, records

LABELS = ["a", "b", "c", "d"]


def test_learned_bins_are_left_closed_and_fixed_bins_are_right_closed(spark):
    values = [0.0, 360.0, 720.0, 1080.0, 1440.0, math.nan]
    schema = "x double, same double, none double"
    df = create_local_df(spark, [(x, 5.0, None) for x in values], schema)
    learner = BinLearner(df, df.columns)
    binnings = [
        learner.equal_width("x", LABELS),
        Binning.fixed("x", LABELS, [360, 720, 1080]),
        learner.equal_width("same", LABELS),
        learner.equal_frequency("none", LABELS),
        *learner.kmeans([("none", LABELS)]),
    ]
    labels_df = df.select(
        *[bins.label().alias(f"b{i}") for i, bins in enumerate(binnings)]
    )
    actual = [
        "".join(label or "-" for label in column) for column in zip(*records(labels_df))
    ]
    assert actual == ["abcdd-", "aabcd-", "dddddd", "------", "------"]


def test_kmeans_matches_lloyds_algorithm_on_closely_spaced_values(spark):
    values = 1e6 + np.random.default_rng(0).gamma(2, size=3000)
    centroids = np.quantile(values, [1 / 8, 3 / 8, 5 / 8, 7 / 8])
    for _ in range(100):
        bins = np.searchsorted(
            (centroids[1:] + centroids[:-1]) / 2, values, side="right"
        )
        centroids = np.bincount(bins, values) / np.bincount(bins)
    learner = BinLearner(create_local_df(spark, zip(values), "x double"), ["x"])
    assert learner.kmeans([("x", LABELS)])[0].centres == pytest.approx(
        centroids, abs=1e-6
    )


@pytest.mark.parametrize("many_valued", [(), ("p", "r")])
def test_frequent_itemsets_match_fp_growth(spark, many_valued):
    rows = np.random.default_rng(0).choice(
        ["x", "y", "z", None], (300, 4), p=[0.6, 0.2, 0.1, 0.1]
    )
    baskets_df = create_local_df(spark, rows, "p string, q string, r string, c string")
    schema = rules.BasketSchema(["p", "q", "r"], "c", ["x", "y", "z"], many_valued)
    item_lists_df = schema.with_items(baskets_df)
    items_df = item_lists_df.selectExpr(
        "array_remove(split(item_list, ','), '') AS items"
    )
    expected_df = FPGrowth(minSupport=0.025).fit(items_df).freqItemsets
    actual_df = rules.mine_frequent_itemsets(baskets_df, schema, Fraction(1, 40))
    assert {
        frozenset(text.strip("{}").split(",")): n
        for text, _, n, _ in records(actual_df)
    } == {frozenset(itemset): n for itemset, n in records(expected_df)}


def test_rule_measures_and_matching_with_inclusive_thresholds(spark):
    rows = (
        [("u", "1")] * 30 + [("u", "0")] * 10 + [("v", "1")] * 10 + [("v", None)] * 30
    )
    baskets_df = create_local_df(spark, rows, "a string, y string")
    schema = rules.BasketSchema(["a"], "y", ["0", "1"])
    rules_df = rules.mine_class_rules(
        baskets_df, schema, Fraction(3, 8), Fraction(1, 2)
    )
    assert_rows(
        rules_df.select("rule", *rules.RULE_MEASURES),
        [
            ("{a=u} => {y=1}", 30, 0.375, 0.75, 0.5, 1.5),
            ("{} => {y=1}", 40, 0.5, 0.5, 1.0, 1.0),
        ],
    )
    new_df = create_local_df(
        spark, [(1, "u"), (2, "never seen"), (3, None)], "id int, a string"
    )
    assert_rows(
        rules.find_best_matching_rules(new_df, schema, rules_df, "id").select(
            "id", "n_rules", "confidence"
        ),
        [(1, [0, 2], 0.75), (2, [0, 1], 0.5), (3, [0, 1], 0.5)],
    )
    unmatched_df = rules.find_best_matching_rules(
        new_df, schema, rules_df.limit(0), "id"
    )
    assert_rows(unmatched_df.select("n_rules", "rule"), [([0, 0], None)] * 3)


def test_threshold_coverage_matches_brute_force(spark):
    rows = (
        [("x", "p", "late")] * 17 + [("x", "p", "early")] * 3 + [("x", None, None)] * 4
    )
    rows += (
        [("y", "p", "early")] * 3 + [("y", "q", "late")] + [(None, "r", "late")] * 12
    )
    schema = rules.BasketSchema(("a", "b"), "c", ("early", "late", "never"))
    supports = [Fraction(1, 40), Fraction(3, 10)]
    confidences = [Fraction(3, 4), Fraction(17, 20)]

    def find_matching_rows(lhs):
        return [
            i
            for i, row in enumerate(rows)
            if all(v in (None, w) for v, w in zip(lhs, row))
        ]

    expected = []
    for support, confidence, label in product(supports, confidences, schema.classes):
        class_rows = {i for i, row in enumerate(rows) if row[2] == label}
        rule_matches = [
            matches
            for matches in map(
                find_matching_rows, product([None, "x", "y"], [None, "p", "q", "r"])
            )
            if len(class_rows & set(matches))
            >= max(support * len(rows), confidence * len(matches))
        ]
        covered = set().union(*rule_matches)
        n_correct = len(covered & class_rows)
        ratios = [
            n_correct / len(subset) if subset else None
            for subset in (covered, class_rows)
        ]
        counts = len(rule_matches), len(covered), n_correct
        expected.append(
            (float(support), float(confidence), f"c={label}", *counts, *ratios)
        )
    df = create_local_df(spark, rows, "a string, b string, c string")
    assert_rows(rules.threshold_coverage(df, schema, supports, confidences), expected)
