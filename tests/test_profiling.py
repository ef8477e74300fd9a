import math
from statistics import NormalDist

import numpy as np
import pytest

from holdshort.cluster import create_local_df
from holdshort.operators import association, overview
from holdshort.operators.categories import category_frequencies
from holdshort.operators.numeric_profile import NumericProfile
from holdshort.plans.profile_sql import FINITE_FLIGHTS
from tests.helpers import assert_rows, records, run_sql

NORMAL = NormalDist()


@pytest.fixture(scope="module")
def finite_flights(data_dir):
    return run_sql(FINITE_FLIGHTS, data_dir).to_pandas()


@pytest.fixture(scope="module")
def tiny_profile(spark):
    rows = [(x, 0.1, None, 1) for x in (1.0, 2.0, 4.0, 10.0, None, math.nan)]
    df = create_local_df(spark, rows, "x double, constant double, empty double, y int")
    return NumericProfile(df, ["x", "constant", "empty"], "y")


def test_summary_of_varying_constant_and_empty_columns(tiny_profile):
    stats_by_column = {name: stats for name, *stats in records(tiny_profile.summary())}
    sd = math.sqrt(16.25)
    expected = [4, 4.25, 3, 1, 9, 3.75, 16.25, sd, 2.875, sd / 4.25, 0.848321, 2.070769]
    assert stats_by_column["x"] == pytest.approx(expected)
    assert stats_by_column["constant"] == [
        6,
        0.1,
        0.1,
        0.1,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
        None,
    ]
    assert stats_by_column["empty"] == [0, *[None] * 11]


def test_plots_of_constant_and_empty_columns(tiny_profile):
    predicate = "column_name != 'x'"
    assert_rows(
        tiny_profile.histogram().where(predicate),
        [("constant", 1, 0.1, 0.1, 0, 6, 6, None)],
    )
    assert_rows(
        tiny_profile.boxplot().where(predicate),
        [("constant", 6, *[0.1] * 5, 0, 0), ("empty", 0, *[None] * 5, 0, 0)],
    )
    assert tiny_profile.density_curves().where(predicate).isEmpty()


def test_qq_points_use_blom_positions_for_small_samples(tiny_profile):
    points_df = (
        tiny_profile.qq_points()
        .where("column_name = 'x'")
        .select("first_rank", "z_first")
    )
    assert_rows(
        points_df, [(i, NORMAL.inv_cdf((i - 0.375) / 4.25)) for i in range(1, 5)]
    )


def test_literal_others_category_is_ranked_separately_from_others_bucket(spark):
    df = create_local_df(
        spark, zip(["Others"] * 2 + ["b", "a", "c", None]), "code string"
    )
    assert_rows(
        category_frequencies(df, ["code"], n_top=2).drop("column_name"),
        [
            (1, "Others", False, 2, 40.0),
            (2, "a", False, 1, 20.0),
            (3, "Others", True, 2, 40.0),
        ],
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(30_000)
    sample = sorted(records(overview.sample_rows(df, "id", 5000)))
    assert sample == sorted(
        records(overview.sample_rows(df.repartition(7), "id", 5000))
    )
    row_numbers, ids = map(np.array, zip(*sample))
    assert row_numbers.tolist() == list(range(1, 5001)) and len(set(ids)) == 5000
    assert all(400 <= n <= 600 for n in np.bincount(ids // 3000))


@pytest.fixture(scope="module")
def two_by_two(spark):
    rows = (
        [("u", 1)] * 30
        + [("u", 0)] * 10
        + [("v", 1)] * 10
        + [("v", 0)] * 30
        + [(None, None)]
    )
    return create_local_df(spark, rows, "a string, y int").selectExpr(
        "*",
        "'same' AS one_level",
        "double(a = 'u') AS x",
        "-3 * x AS mirror",
        "5D AS constant",
    )


def test_chi_square_of_known_contingency_table(two_by_two):
    chi_square_df = association.chi_square_associations(
        two_by_two, ["a", "y", "one_level"]
    )
    assert_rows(
        chi_square_df.where("column_a = 'y'").drop("column_a"),
        [
            ("a", 80, 20.0, 1, math.erfc(math.sqrt(10)), 0.5, "Strong", 20.0),
            ("y", 80, *[None] * 6),
            ("one_level", 80, *[None] * 6),
        ],
    )


def test_two_group_anova_matches_t_test(two_by_two):
    anova_df = association.one_way_anova(two_by_two, ["a", "one_level"], "y")
    anova = {row.factor: row for row in anova_df.collect()}
    correlations_df = association.correlation_tests(
        two_by_two, ["x", "y", "mirror", "constant"]
    )
    x_correlations = {
        row.column_b: row[3:]
        for row in correlations_df.where("column_a = 'x'").collect()
    }
    assert anova["a"][1:9] == pytest.approx((80, 1, 78, 5, 15, 5, 15 / 78, 26))
    assert anova["one_level"].f_value is None
    assert x_correlations["y"] == pytest.approx(
        (0.5, math.sqrt(26), anova["a"].p_value)
    )
    assert (x_correlations["x"], x_correlations["mirror"]) == (
        (1, None, None),
        (-1, None, None),
    )
    assert x_correlations["constant"] == (None, None, None)


def test_biserial_correlation_is_rescaled_and_clipped(two_by_two):
    df = two_by_two.selectExpr("*", "double(y) AS same_as_y")
    correlations_df = association.biserial_correlations(
        df, ["x", "same_as_y", "constant"], "y"
    )
    biserial = 0.5 * 0.25 / (NORMAL.pdf(0) * math.sqrt(20 / 79))
    assert_rows(
        correlations_df.select("column_name", "biserial", "point_biserial"),
        [("x", biserial, 0.5), ("same_as_y", 1.0, 1.0), ("constant", None, None)],
    )
