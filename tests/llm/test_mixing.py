import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm.mixing import MixtureLevel, Mixture
from tests.helpers import assert_rows

SCHEMA = "doc_id long, text string, lang string, source string, size long"


def budgets(spark, available, levels, total):
    rows = [(i, "", *leaf, n) for i, (leaf, n) in enumerate(available.items())]
    budgets_df = Mixture(levels, total, max_epochs=1).budgets(
        create_local_df(spark, rows, SCHEMA), "size"
    )
    return {tuple(path): budget for path, _, budget in budgets_df.collect()}


@pytest.mark.parametrize(
    "total, expected",
    [
        (31, [8, 8, 15]),
        (
            100,
            [10, 40, 50],
        ),  # The sibling source covers the shortfall, so "de" still gets half.
        (
            400,
            [10, 100, 290],
        ),  # All "de" sources are exhausted, so "en" covers the shortfall.
        (9999, [10, 100, 1000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    available = {("de", "a"): 10, ("de", "b"): 100, ("en", "a"): 1000}
    result = budgets(
        spark, available, [MixtureLevel("lang"), MixtureLevel("source")], total
    )
    assert result == dict(zip(available, expected))


def test_budgets_match_token_by_token_allocation(spark):
    rng, names = random.Random(0), "abcde"
    available = {leaf: rng.choice([3, 20, 90, 900]) for leaf in product(names, names)}
    weights = dict(zip(names, [1, 9, 0.5, 4, 2]))
    allocated = Counter()

    def get_priority(leaf):
        return [
            ((allocated[node] + 0.5) / weights[node[-1]], node)
            for node in (leaf[:1], leaf)
        ]

    for _ in range(4000):
        leaf = min(
            (leaf for leaf in available if allocated[leaf] < available[leaf]),
            key=get_priority,
        )
        allocated.update([leaf[:1], leaf])
    result = budgets(
        spark,
        available,
        [MixtureLevel("lang", weights), MixtureLevel("source", weights)],
        4000,
    )
    assert sum(result.values()) == 4000
    assert result == pytest.approx({leaf: allocated[leaf] for leaf in available}, abs=2)


def test_resolves_weights_by_name_path_and_default(spark):
    expected = {
        ("en", "a"): 20,
        ("en", "b"): 60,
        (None, "a"): 10,
        (None, "b"): 10,
        ("xx", "a"): 0,
    }
    levels = [
        MixtureLevel("lang", {"en": 4, None: 1, "absent": 9}, 0),
        MixtureLevel("source", {("en", "b"): 3}),
    ]
    assert budgets(spark, dict.fromkeys(expected, 500), levels, 100) == expected
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})


def test_each_leaf_fills_token_budget_in_epoch_and_shuffle_order(
    spark, many_partitions, no_broadcasts
):
    rows = [(i, "t", "en", "hot" if i % 10 else None, 1 + i % 17) for i in range(900)]
    docs = create_local_df(spark, rows, SCHEMA)
    all_epoch_rows = (
        Mixture([MixtureLevel("source")], 10**9, 4).select(docs, "size").collect()
    )
    assert Counter(row.epoch for row in all_epoch_rows) == dict.fromkeys(range(4), 900)

    cumulative_tokens = Counter()
    expected = []
    order_by_epoch = {}
    for row in sorted(all_epoch_rows, key=lambda row: (row.epoch, row.shuffle_key)):
        if cumulative_tokens[row.source] + row.n_tokens / 2 <= 2000:
            expected.append((row.doc_id, row.epoch))
        cumulative_tokens[row.source] += row.n_tokens
        order_by_epoch.setdefault(row.epoch, []).append(row.doc_id)
    assert order_by_epoch[0] != order_by_epoch[1]
    selected = Mixture([MixtureLevel("source")], 4000, 4).select(
        docs.repartition(5), "size"
    )
    assert_rows(selected.select("doc_id", "epoch"), expected)


def test_handles_edge_cases_and_column_collisions(spark):
    included_rows = [
        (None, "x" * 1_000_000, None, None, 5),
        *[(1, "a", "en", "s", 5)] * 2,
    ]
    excluded_rows = [(2, None, "en", "s", None), (3, "", "en", "s", 0)]
    colliding_columns = {
        "path": F.lit("mine"),
        "doc": F.lit(7),
        "Epoch": F.lit("replaced"),
    }
    docs = create_local_df(spark, included_rows + excluded_rows, SCHEMA).withColumns(
        colliding_columns
    )
    mixture = Mixture([MixtureLevel("lang"), MixtureLevel("source")], max_epochs=1)
    selected = mixture.select(docs, "size").drop("shuffle_key")
    assert_rows(selected, [(*row, "mine", 7, 5, 0) for row in included_rows])
    assert mixture.select(docs.limit(0), "size").count() == 0
