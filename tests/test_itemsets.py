"""Test association rule mining on baskets and wide tables against brute-force counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.features.engineered import FeatureGroups
from holdshort.jobs.wide_rules import RuleThresholds, mine_baskets, mine_labelled_table
from holdshort.operators import itemset_bitmaps, itemsets
from holdshort.operators.itemsets import MINERS, Itemsets
from holdshort.operators.rules import RULE_MEASURES
from holdshort.plans import features_sql, mining, mining_sql
from tests.helpers import (
    assert_rows,
    to_pandas_by_row_id,
    get_data_dir,
    records,
    run_sql,
)

MIN_CONFIDENCE = Fraction(85, 100)


def make_rule_row(lhs, rhs, n, n_lhs, n_rhs, n_rows):
    measures = n, n / n_rows, n / n_lhs, n_lhs / n_rows, n / n_lhs / (n_rhs / n_rows)
    return f"{{{','.join(sorted(lhs))}}} => {{{rhs}}}", *measures


def mine_brute_force(baskets, min_support, max_length):
    """Return the frequent itemsets with their counts, and the rules meeting MIN_CONFIDENCE."""
    counts = Counter()
    for basket in baskets:
        items = sorted(set(basket or ()) - {None})
        counts.update(
            s for size in range(max_length + 1) for s in combinations(items, size)
        )
    frequent = {
        s: n for s, n in counts.items() if s and n >= min_support * len(baskets)
    }
    candidates = [
        (tuple(i for i in s if i != rhs), rhs, n)
        for s, n in frequent.items()
        for rhs in s
    ]
    return frequent, [
        make_rule_row(lhs, rhs, n, counts[lhs], counts[(rhs,)], len(baskets))
        for lhs, rhs, n in candidates
        if n >= MIN_CONFIDENCE * counts[lhs]
    ]


def assert_same_rules(actual: pa.Table, expected: pa.Table):
    """Assert that two rule tables match, comparing by column since there may be a million rules."""
    actual, expected = actual.sort_by("rule"), expected.cast(actual.schema).sort_by(
        "rule"
    )
    for name, col, ref_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        is_equal = (
            np.allclose(col, ref_col, 1e-12, 0)
            if col.type == "double"
            else col == ref_col
        )
        assert is_equal, name


def make_basket_table(spark, baskets):
    return create_local_df(spark, zip(baskets), "items array<string>")


def assert_mined(result, baskets, min_support, max_length):
    frequent, rules = mine_brute_force(baskets, min_support, max_length)
    itemset_rows = records(result.listed().select("items", "itemset_count"))
    assert sorted((tuple(items), n) for items, n in itemset_rows) == sorted(
        frequent.items()
    )
    assert_rows(result.rules().select("rule", *RULE_MEASURES), rules)


@pytest.fixture(scope="module")
def baskets():
    """Generate baskets with edge-case items, nulls and duplicates; a third are identical."""
    rng = random.Random(0)
    catalogue = [*"abcdeAB", "", "a,b", "Ａ", "\U0001f6eb", None]
    random_baskets = [rng.choices(catalogue, k=rng.randint(0, 14)) for _ in range(198)]
    return [*random_baskets, None, [None], *[list("abcdz")] * 100]


@pytest.mark.parametrize("miner", MINERS)
def test_every_miner_matches_brute_force(spark, baskets, miner):
    result = Itemsets.mine(
        make_basket_table(spark, baskets), "items", Fraction(7, 100), 4, miner
    )
    assert_mined(result, baskets, Fraction(7, 100), 4)


def test_bitmap_miner_handles_multiple_blocks_passes_and_reducers(
    spark, baskets, monkeypatch
):
    limits = {"BLOCK_BYTES": 60, "BASKETS_PACKED_AT_ONCE": 17, "WORDS_AT_ONCE": 7}
    for name, value in (
        limits | {"CANDIDATES_PER_PASS": 100, "CANDIDATES_PER_REDUCER": 30}
    ).items():
        monkeypatch.setattr(itemset_bitmaps, f"_{name}", value)
    result = Itemsets.mine(
        make_basket_table(spark, baskets), "items", Fraction(1, 10), 3
    )
    assert_mined(result, baskets, Fraction(1, 10), 3)


@pytest.mark.parametrize("is_large_catalogue", [False, True])
def test_max_length_bounds_search_on_long_identical_baskets(
    spark, monkeypatch, is_large_catalogue
):
    if is_large_catalogue:
        monkeypatch.setattr(itemsets, "_MAX_BITMAP_ITEMS", 0)
    baskets = [[f"item{i}" for i in range(60)]] * 3 + [["other"]]
    result = Itemsets.mine(
        make_basket_table(spark, baskets), "items", Fraction(1, 2), 2
    )
    assert (result.names is None) == is_large_catalogue
    assert_mined(result, baskets, Fraction(1, 2), 2)


def test_handles_thousands_of_frequent_items(spark):
    df = spark.range(9000).selectExpr(
        "array(id % 3000, 5000 + id % 1500, 10000 + id) AS items"
    )
    baskets = [list(map(str, items)) for (items,) in records(df)]
    result = Itemsets.mine(df, "items", Fraction(3, 9000))
    assert result.names is None
    assert_mined(result, baskets, Fraction(3, 9000), 10)


@pytest.mark.parametrize("baskets", [[], [None, []], [["a"], ["a"]]])
def test_handles_empty_and_single_item_inputs(spark, baskets):
    assert_mined(
        Itemsets.mine(make_basket_table(spark, baskets), "items", 1), baskets, 1, 10
    )


def test_mine_baskets_respects_options(spark, baskets, tmp_path, no_broadcasts):
    df = make_basket_table(spark, baskets).select(
        F.col("items").alias("my.list"), F.lit(1).alias("n")
    )
    thresholds = RuleThresholds(Fraction(1, 5), length=3)
    output = mine_baskets(
        df, str(tmp_path), "my.list", thresholds, consequents=["z", "a"]
    )
    frequent, rules = mine_brute_force(baskets, thresholds.support, 3)
    expected = [rule for rule in rules if rule[0].endswith(("{z}", "{a}"))]
    assert output.read("itemsets").count() == len(frequent) and 0 < len(expected) < len(
        rules
    )
    assert_rows(output.read("top_lift").drop("rank"), expected)


def test_mine_labelled_table_bins_numeric_columns_and_exports_per_class(
    spark, tmp_path
):
    df = spark.range(100).selectExpr(
        "IF(id = 0, double('nan'), id) AS `net.weight`",
        "double(NULL) AS unknown",
        "nullif(id % 2, 0) AS kind",
        "CASE WHEN id >= 75 THEN 'a/b' WHEN id % 2 = 0 THEN 'c' END AS outcome",
    )
    output = mine_labelled_table(
        df, str(tmp_path), "outcome", ["net.weight", "unknown"], ["kind"]
    )
    expected = [
        (1, *make_rule_row(["net.weight=Q4"], "outcome=a/b", 25, 25, 25, 100)),
        (
            2,
            *make_rule_row(["net.weight=Q4", "kind=1"], "outcome=a/b", 13, 13, 25, 100),
        ),
    ]
    for name in ("top_lift", "top_lift_a%2Fb", "most_confident"):
        assert_rows(output.read(name).select("rank", "rule", *RULE_MEASURES), expected)
    assert output.read("top_lift_c").count() == 0 and records(
        output.read("rule_count")
    ) == [(2,)]


def test_basket_rules_match_reference_sql(spark, data_dir):
    rules = mining.basket_rules_job(spark, data_dir).toArrow()
    assert max(rules["n_items"].to_pylist()) == 9
    assert_same_rules(rules, run_sql(mining_sql.BASKET_RULES, data_dir))


def test_wide_class_rules_match_depth_first_search(spark):
    data_dir = get_data_dir("sf0.001")
    groups = FeatureGroups()
    pdf = to_pandas_by_row_id(run_sql(features_sql.ENGINEERED_FEATURES, data_dir))
    code_cols = ["airline", "airport_from", "airport_to"]
    pdf[code_cols] = to_pandas_by_row_id(
        run_sql(features_sql.IMPUTE_MISSING, data_dir)
    )[code_cols]
    for name in groups.numeric:
        edges = pdf[name].quantile([0.25, 0.5, 0.75])
        pdf[name] = [
            f"Q{n}" for n in 1 + np.searchsorted(edges, pdf[name] + 1e-9, "right")
        ]
    pdf["Class"] = pdf.pop("is_delayed").map({0: "NotDelayed", 1: "Delayed"})
    item_masks = {
        f"{name}={value}": int.from_bytes(np.packbits(pdf[name] == value))
        for name in pdf
        for value in pdf[name].dropna().unique()
    }
    class_masks = {
        item: item_masks.pop(item) for item in ("Class=Delayed", "Class=NotDelayed")
    }

    def search(lhs, lhs_mask, items):
        for item, class_mask in class_masks.items():
            n = (lhs_mask & class_mask).bit_count()
            if 100 * n >= len(pdf) and 100 * n >= 85 * lhs_mask.bit_count():
                yield make_rule_row(
                    lhs, item, n, lhs_mask.bit_count(), class_mask.bit_count(), len(pdf)
                )
        rule_masks = [lhs_mask & class_mask for class_mask in class_masks.values()]
        counts = {
            i: max((item_masks[i] & mask).bit_count() for mask in rule_masks)
            for i in items
        }
        frequent = sorted(
            (i for i in items if 100 * counts[i] >= len(pdf)), key=counts.get
        )
        for index, item in enumerate(frequent if len(lhs) < 9 else []):
            yield from search(
                [*lhs, item], lhs_mask & item_masks[item], frequent[index + 1 :]
            )

    expected = list(search([], sum(class_masks.values()), list(item_masks)))
    assert len(pdf.columns) == 21 and max(rule.count(",") for rule, *_ in expected) == 8
    actual = (
        mining.wide_class_rules_job(spark, data_dir)
        .select("rule", *RULE_MEASURES)
        .toArrow()
    )
    assert_same_rules(
        actual, pa.table(list(map(list, zip(*expected))), actual.column_names)
    )
