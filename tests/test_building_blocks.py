"""Check quantiles, row numbers, running totals, joins and block sums against reference results."""

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.operators.blocks import pack_blocks
from holdshort.operators.joins import Lookup, find_hot_keys, salted_join
from holdshort.operators.ordering import OrderedGroups, add_row_numbers, top_per_group
from holdshort.operators.quantiles import exact_quantiles
from tests.helpers import assert_rows, records, session_setting

PROBABILITIES = [Fraction(i, 6) for i in range(7)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e200, 1e200) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=40
    )
)
def test_quantiles_match_numpy(spark, values):
    df = create_local_df(spark, zip([*values, None, np.nan, np.inf]), "x double")
    expected = np.quantile(values, [float(p) for p in PROBABILITIES])
    tolerance = 1e-12 * np.abs(values).max()
    actual = exact_quantiles(df, ["x"], PROBABILITIES)["x"]
    assert actual == pytest.approx(expected, rel=1e-9, abs=tolerance)


def test_quantiles_of_tightly_clustered_values_are_exact(spark):
    values = 1e12 + np.random.default_rng(0).lognormal(0, 4, 6001)
    df = create_local_df(
        spark, [(value, None) for value in values], "x double, empty double"
    )
    assert exact_quantiles(df, ["x", "empty"], PROBABILITIES) == {
        "x": sorted(values)[::1000]
    }


def test_row_numbers_continue_across_partitions_and_restart_per_group(
    spark, many_partitions
):
    df = spark.range(1000).selectExpr("id", "int(id % 10 = 0) AS label")
    numbered_df, group_sizes = add_row_numbers(df, [F.desc("id")], within="label")
    assert group_sizes == {0: 900, 1: 100}
    assert numbered_df.rdd.getNumPartitions() > 2
    groups = [
        [i for i in reversed(range(1000)) if (i % 10 == 0) == label] for label in (0, 1)
    ]
    assert_rows(
        numbered_df,
        [
            (i, label, row_number)
            for label, ids in enumerate(groups)
            for row_number, i in enumerate(ids)
        ],
    )


def test_running_totals_continue_across_range_boundaries(spark, many_partitions):
    group_sizes = {"hot": 300, "one": 1, "small": 20}
    rows = [
        (group, key, key % 7) for group, n in group_sizes.items() for key in range(n)
    ]
    ordered_groups = OrderedGroups(["g"], "key")
    ranged_df = ordered_groups.split(
        create_local_df(spark, rows, "g string, key int, n bigint").repartition(3)
    )
    assert ranged_df.filter("g = 'hot'").select("_range").distinct().count() > 2

    expected = []
    for group, size in group_sizes.items():
        counts = [key % 7 for key in range(size)]
        window_values = zip(accumulate(counts), [*counts[1:], None])
        expected += [
            (group, key, sum(counts), *values)
            for key, values in enumerate(window_values)
        ]
    totals_df = ordered_groups.running_totals(ranged_df, ["n"], with_next="n")
    assert_rows(
        totals_df.select("g", "key", "total_n", "running_n", "next_n"), expected
    )


def test_top_per_group_limits_before_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 2
    )
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]
    assert_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 != 0 THEN id END AS key"
    return spark.range(4000).selectExpr("id", key_expr), spark.range(3000).selectExpr(
        "id AS key", "-id"
    )


def test_salts_only_hot_keys_in_proportion_to_frequency(spark):
    key_expr = "CASE WHEN id < 30000 THEN -1 WHEN id < 33000 THEN -2 ELSE id END AS key"
    with session_setting(spark, "spark.sql.shuffle.partitions", "200"):
        assert find_hot_keys(spark.range(100_003), ["id"]) == {}
        salt_counts = find_hot_keys(spark.range(100_000).selectExpr(key_expr), ["key"])
    assert sorted(salt_counts.values()) == [12, 120]


def test_salted_join_spreads_hot_key_across_partitions(
    skewed, no_broadcasts, many_partitions
):
    fact_df, lookup_df = skewed
    joined_df = salted_join(fact_df, lookup_df, ["key"], "id", "left")
    assert_rows(joined_df, records(fact_df.join(lookup_df, "key", "left")))
    hot_key_df = joined_df.withColumn("part", F.spark_partition_id()).filter("key = 7")
    assert hot_key_df.select("part").distinct().count() > 1


def test_lookup_is_broadcast_only_within_size_limit(skewed, no_broadcasts, capsys):
    fact_df, lookup_df = skewed
    lookup = Lookup.of(lookup_df)
    lookup.attach(fact_df, ["key"], "id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan
    Lookup(lookup.table, n_bytes=0).attach(fact_df, ["key"], "id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_lookup_size_accounts_for_long_strings(spark):
    lookup_df = spark.range(10).selectExpr(
        "repeat('x', 5000) AS text", "array(repeat('y', 5000))"
    )
    assert Lookup.of(lookup_df).n_bytes > 100_000


def test_block_sum_with_multilevel_aggregation(spark):
    df = spark.range(30).selectExpr("id", "id / 2 AS half")
    with pack_blocks(df, [["id", "half"]], F.xxhash64("id"), n_parts=40) as blocks:
        assert blocks.sum(lambda x: x.sum(axis=0)).tolist() == [435, 217.5]
