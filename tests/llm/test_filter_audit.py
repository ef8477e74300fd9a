"""Tests for the filter order audit. All texts and labels are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm.filter_audit import (
    audit_filters,
    rank_filter_orders,
    with_duplicate_flag,
)
from holdshort.llm.recipes import audit_cleaning_filters
from tests.helpers import assert_rows
from tests.llm.helpers import get_physical_plan

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def compute_reference_audit(rows, filter_ids):
    """Audit (group, failed filter IDs, *tracked flags) rows by applying filters in every order."""
    report, shapley = [], Counter()
    for group in {row[0] for row in rows}:
        group_rows = [row[1:] for row in rows if row[0] == group]
        for order in permutations(filter_ids):
            remaining = group_rows
            for step, filter_id in enumerate(order, start=1):
                removed = [row for row in remaining if filter_id in row[0]]
                remaining = [row for row in remaining if filter_id not in row[0]]
                failing = [row[0] for row in group_rows if filter_id in row[0]]
                removed_by_flag = [
                    sum(row[i] for row in removed) for i in range(1, len(group_rows[0]))
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count(filter_id),
                )
                report.append((group, "".join(order), step, *counts, *removed_by_flag))
                shapley[group, filter_id] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in report]


def make_distinct_words(n: int, stem: str = "word") -> str:
    return " ".join(f"{stem}{i}" for i in range(n))


def test_audit_of_arbitrary_filters_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["en", "en", "de", "", None]),
            *rng.choices([True, False, False, None], k=5),
        )
        for _ in range(400)
    ]
    # These names deliberately collide with the audit's own columns.
    names = "mask", "cells", "prefix", "kept"
    schema = ", ".join(
        ["step string", *(f"{name} boolean" for name in [*names, "part"])]
    )
    failures = dict(zip("wxyz", map(F.col, names)))
    audit = audit_filters(
        create_local_df(spark, rows, schema),
        failures,
        F.col("step"),
        {"dear": F.col("part")},
    )
    reference_rows = [
        (
            group or "",
            "".join(c for c, fails in zip("wxyz", flags) if fails),
            bool(is_tracked),
        )
        for group, *flags, is_tracked in rows
    ]
    assert_rows(audit, compute_reference_audit(reference_rows, "wxyz"))
    assert "Cartesian" not in get_physical_plan(
        audit
    ) and "NestedLoop" not in get_physical_plan(audit)


def test_cleaning_filters_handle_threshold_boundaries_and_edge_cases(spark):
    cases = [
        (1, make_distinct_words(200), "en", ""),
        (1, make_distinct_words(200), "en", ""),
        (2, make_distinct_words(200), "de", "E"),
        (3, make_distinct_words(199) + " joined", "en", "A"),
        (4, "\x0b".join([make_distinct_words(100)] * 2), "en", ""),
        (5, "\r".join([make_distinct_words(100)] * 2) + " word0", "en", "B"),
        (6, "ABC" + "\U0001f600" * 97, None, "A"),
        (7, "ABC" + "É" * 96, "", "AC"),
        (8, None, "de", "A"),
        (9, "", "de", "AE"),
        (None, "", "de", "A"),
        (10, make_distinct_words(200_000, "W") + "|", "fr", "CD"),
    ]
    labels = [(2, 1, 0), (2, 1, None), (5, 0, 1), (9, 1, 1), (10, None, 2)]
    labels += [(77, 1, 1), (None, 1, 1)]
    docs = create_local_df(spark, [case[:3] for case in cases], DOCS)
    docs = docs.withColumns(
        {"words": F.lit(1), "is_copy": F.lit(True), "quality": F.lit(1)}
    )
    reference_rows = [
        (lang or "", failed, i in (2, 9), i in (5, 9)) for i, _, lang, failed in cases
    ]
    audit = audit_cleaning_filters(docs, create_local_df(spark, labels, LABELS))
    assert_rows(audit, compute_reference_audit(reference_rows, "ABCDE"))


def test_empty_input_returns_no_rows(spark):
    audit = audit_cleaning_filters(
        create_local_df(spark, [], DOCS), create_local_df(spark, [], LABELS)
    )
    assert (
        audit.columns[-3:] == ["good_lost", "toxic_lost", "shapley"]
        and audit.count() == 0
    )


def test_flags_large_duplicate_group_without_broadcast(spark, no_broadcasts):
    df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 1, -1, id) AS digest",
        "'mine' AS _first_id",
        "0 AS is_copy",
    )
    expected = [
        (i, -1 if i % 3 == 1 else i, "mine", i % 3 == 1 and i > 1) for i in range(6000)
    ]
    assert_rows(with_duplicate_flag(df), expected)


def test_prefix_count_can_exceed_default_spark_recursion_row_limit(spark):
    failures = {
        filter_id: F.col("id") % n == 0 for filter_id, n in zip("abc", (2, 3, 5))
    }
    audit = audit_filters(spark.range(70_000), failures, F.col("id"))
    assert audit.count() == 70_000 * 6 * 3


@pytest.mark.parametrize("letters", [[], ["long"], ["'"], list("abcdefghi")])
def test_rejects_invalid_filter_ids(spark, letters):
    with pytest.raises(ValueError):
        audit_filters(spark.range(1), dict.fromkeys(letters, F.lit(True)), F.lit(""))


def test_orders_are_ranked_by_cost_weighted_input_rows(spark):
    divisors = {"a": 2, "b": 3, "c": 7}
    cost_per_row = {"a": 10, "b": 0.5}
    costs = []
    for order in permutations(divisors):
        remaining, cost = range(100), 0.0
        for filter_id in order:
            cost += cost_per_row.get(filter_id, 0) * len(remaining)
            remaining = [i for i in remaining if i % divisors[filter_id]]
        costs.append((cost, "".join(order)))
    failures = {
        filter_id: F.col("id") % divisor == 0 for filter_id, divisor in divisors.items()
    }
    audit = audit_filters(spark.range(100), failures, F.lit("all"))
    expected = [
        ("all", order, cost, rank)
        for rank, (cost, order) in enumerate(sorted(costs), 1)
    ]
    assert_rows(rank_filter_orders(audit, cost_per_row), expected)
