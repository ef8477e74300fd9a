"""Queries that test for associations among the flight columns and with the delay label."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.functions.scalars import is_binary
from holdshort.jobs.profile import DELAY_FACTORS
from holdshort.operators import association
from holdshort.sources.tables import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    rename_class_columns,
    read_table,
)


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every pair of categorical columns, including zero-count cells."""
    flights = read_table(spark, data_dir, "flights")
    return association.contingency_tables(flights, CATEGORICAL_COLUMNS)


def chi_square_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise matrix of chi-square tests and Cramer's V for categorical columns."""
    flights = read_table(spark, data_dir, "flights")
    return association.chi_square_associations(flights, CATEGORICAL_COLUMNS).drop(
        "min_expected"
    )


def correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns, with a t-test for each pair."""
    return association.correlation_tests(
        read_table(spark, data_dir, "flights"), NUMERIC_COLUMNS
    )


def biserial_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute biserial correlations between each numeric column and the delay label."""
    flights = read_table(spark, data_dir, "flights")
    return rename_class_columns(
        association.biserial_correlations(flights, NUMERIC_COLUMNS, LABEL)
    )


def delay_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-way ANOVAs of the delay rate by airline and by day of week."""
    labelled = read_table(spark, data_dir, "flights").filter(is_binary(LABEL))
    return association.one_way_anova(labelled, DELAY_FACTORS, LABEL)
