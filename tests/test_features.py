import math

import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.features.engineered import FeatureGroups
from holdshort.operators.imputation import fill_missing, learn_fill_values
from holdshort.operators.target_encoding import (
    TargetEncoding,
    encode_out_of_fold,
    smoothing_weight,
)
from holdshort.plans import features, features_sql
from tests.helpers import assert_matches_sql, assert_rows, records


def test_imputes_with_median_and_smallest_mode(spark):
    df = create_local_df(
        spark,
        zip(
            [1.0, 2.0, 4.0, 10.0, math.inf],
            [1, 2, 5, 6, None],
            [*"baba", None],
            [None] * 5,
        ),
        "x double, day int, code string, empty string",
    )
    fill_values = learn_fill_values(df, df.columns)
    assert fill_values == {"x": 3.0, "day": 3, "code": "a", "empty": None}
    imputed_df = fill_missing(df, fill_values)
    assert (
        records(imputed_df)[-1] == (3.0, 3, "a", None)
        and imputed_df.dtypes == df.dtypes
    )


@pytest.mark.parametrize(
    ("n_categories", "weight"), [(1001, 500), (1000, 100), (10, 100), (9, 50)]
)
def test_smoothing_adapts_to_rows_per_category(n_categories, weight):
    assert smoothing_weight(10_000, n_categories) == weight


def test_target_encoding_shrinks_towards_prior_and_uses_it_for_unseen_categories(spark):
    rows = [("a", 1)] * 100 + [("a", 0)] * 50 + [("b", 0)] * 50
    categories = {"c": F.col("c")}
    encoding = TargetEncoding.fit(
        create_local_df(spark, rows, "c string, y int"), categories, "y"
    )
    test_df = create_local_df(
        spark, enumerate(["a", "b", "A", None]), "id int, c string"
    )
    assert_rows(
        encoding.apply(test_df, categories, "id").select("id", "c_smooth", "c_rows"),
        [(0, 101 / 152, 150), (1, 1 / 52, 50), (2, 0.5, 0), (3, 0.5, 0)],
    )


def test_out_of_fold_encoding_has_no_target_leakage(spark):
    def encode_first_fold(label_expr):
        df = spark.range(300).selectExpr(
            "id",
            "int(id % 5) AS fold",
            "string(id % 7) AS c",
            f"int({label_expr}) AS y",
        )
        encoded_df = encode_out_of_fold(df, {"c": F.col("c")}, "y", "id")
        return encoded_df.where("fold = 0").select("id", "c_smooth")

    assert_rows(
        encode_first_fold("id % 3 = 0"),
        records(encode_first_fold("id % 3 = 0 OR fold = 0")),
    )


@pytest.mark.parametrize(
    ("groups", "left_out"),
    [
        (
            FeatureGroups(routes=False),
            {"route_smooth", "is_common_route", "airline_route"},
        ),
        (
            FeatureGroups(interactions=False),
            {"airline_route", "flight_length", "time_length"},
        ),
        (
            FeatureGroups(clock=False),
            {"time_decimal", "dep_hour", "time_of_day", "is_rush_hour", "is_weekend"}
            | {"airline_route", "flight_length", "time_length"},
        ),
    ],
)
def test_feature_groups_can_be_disabled(groups, left_out):
    assert set(FeatureGroups().columns) - set(groups.columns) == left_out


def test_features_with_routes_disabled_and_hhmm_encoding(spark, data_dir):
    groups = FeatureGroups(routes=False, clock_encoding="hhmm")
    features_pdf = (
        features.engineered_features(spark, data_dir, groups).toArrow().to_pandas()
    )
    assert list(features_pdf) == ["row_id", "is_delayed", *groups.columns]
    assert set(features_pdf.query("dep_time == 360")["dep_hour"]) == {4}
    assert set(features_pdf.query("dep_hour == 0")["time_of_day"]) == {"Unnamed"}


def test_features_match_sql_when_encodings_are_too_large_to_broadcast(
    spark, data_dir, no_broadcasts
):
    actual_df = features.scheduled_features(spark, data_dir)
    assert_matches_sql(actual_df, features_sql.SCHEDULED_FEATURES, data_dir)
