import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.functions import probability
from holdshort.functions.clock import with_clock_features
from holdshort.functions.scalars import (
    exact_ratio_sort_key,
    finite,
    format_plain_decimal,
    recode,
)
from tests.helpers import assert_rows, records


def test_finite_turns_nan_and_infinities_into_null(spark):
    df = create_local_df(
        spark, zip([1.5, math.nan, math.inf, -math.inf, None]), "x double"
    )
    assert records(df.select(finite("x"))) == [
        (1.5,),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


def test_recode_returns_null_for_unmapped_codes(spark):
    df = create_local_df(spark, zip([1, 0, 8, None]), "day int")
    recoded_df = df.select(recode("day", {1: "Mon", 2: "Tue"}))
    assert records(recoded_df) == [("Mon",), (None,), (None,), (None,)]


def test_format_plain_decimal_uses_shortest_form_without_exponent(spark):
    expected = {
        57.0: "57",
        57.5: "57.5",
        -0.0: "0",
        1e-5: "0.00001",
        1e20: "1" + "0" * 20,
    }
    expected |= {12345678.1: "12345678.1", -1 / 3: "-0.3333333333333333"}
    df = create_local_df(spark, zip(expected), "x double")
    assert records(df.select(format_plain_decimal("x"))) == list(zip(expected.values()))


def test_exact_ratio_sort_key_orders_fractions_beyond_double_precision(spark):
    large_int = 10**12
    pairs = [
        (large_int, large_int + 1),
        (1, 3),
        (large_int - 1, large_int),
        (2, 6),
        (5, 5),
    ]
    assert pairs[0][0] / pairs[0][1] == pairs[2][0] / pairs[2][1]
    df = create_local_df(spark, pairs, "a bigint, b bigint")
    sorted_df = df.orderBy(exact_ratio_sort_key(["a"], ["b"]), "a")
    assert records(sorted_df) == sorted(
        pairs, key=lambda pair: (Fraction(*pair), pair[0])
    )


@pytest.mark.parametrize(
    ("encoding", "expected"),
    [
        (
            "minutes",
            [
                (59.9, 0, 59, "Night", 0),
                (559.0, 9, 19, "Morning", 1),
                (1259.0, 20, 59, "Evening", 0),
                (1440.0, 0, 0, "Night", 0),
                (-0.5, 23, 59, "Night", 0),
                (1e20, 10, 40, "Morning", 0),
                (math.nan, None, None, None, None),
            ],
        ),
        (
            "hhmm",
            [
                (59.0, 0, 59, None, 0),
                (60.0, 1, 0, "Night", 0),
                (692.0, 7, 32, "Morning", 1),
                (1296.0, 13, 36, "Afternoon", 0),
                (1800.0, 18, 0, "Evening", 1),
                (2360.0, 0, 0, None, 0),
                (-15.0, 0, 25, None, 0),
            ],
        ),
    ],
)
def test_clock_features(spark, encoding, expected):
    df = create_local_df(
        spark, [(t, 6) for t, *_ in expected], "dep_time double, day_of_week int"
    )
    clock_df = with_clock_features(df, encoding=encoding)
    actual_df = clock_df.select(
        "dep_time", "dep_hour", "dep_minute", "time_of_day", "is_rush_hour"
    )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        (probability.chi_square_tail("3.841459", "1"), 0.05),
        (probability.chi_square_tail("200", "2"), math.exp(-100)),
        (probability.chi_square_tail("1400", "2"), 0),
        (probability.chi_square_tail("0", "7"), 1),
        (probability.f_tail("4", "2", "10"), (10 / 18) ** 5),
        (probability.t_two_sided_tail("2.228139", "10"), 0.05),
        (probability.t_two_sided_tail("1.959964", "1000000000"), 0.05),
        (probability.normal_quantile("0.975"), 1.959964),
        (probability.normal_density("3", "1", "2"), 0.12098536),
    ],
    ids=range(9),
)
def test_probability_functions_match_reference_values(spark, sql, expected):
    assert spark.range(1).select(F.expr(sql)).first()[0] == pytest.approx(
        expected, rel=1e-6, abs=0
    )
