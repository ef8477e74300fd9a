"""Profile flight CSV files: statistics, distributions, associations, delay rates and PCA."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import run_concurrently, create_local_df
from holdshort.features.traffic import delay_rates
from holdshort.functions.scalars import recode
from holdshort.jobs.load import CsvSource, ingest_csv_folder
from holdshort.operators import association
from holdshort.operators.categories import category_frequencies
from holdshort.operators.numeric_profile import NumericProfile
from holdshort.operators.pca import PrincipalComponents, compute_class_ellipses
from holdshort.sources.tables import (
    CATEGORICAL_COLUMNS,
    DELAY_STATUS,
    LABEL,
    NUMERIC_COLUMNS,
    rename_class_columns,
)
from holdshort.sources.versions import Version, VersionedFolder

DELAY_FACTORS = ("airline", "day_of_week")


def profile_deliveries(
    spark: SparkSession, source: CsvSource, output_folder: str
) -> Version:
    """Ingest the CSV files and write the tables for all profile statistics and charts."""
    with VersionedFolder(spark, output_folder).publish() as version:
        flights = ingest_csv_folder(version, source)
        run_concurrently(
            spark,
            [
                lambda: _write_distribution_stats(version, flights),
                lambda: _write_associations(version, flights),
                lambda: _write_pca_results(version, flights),
            ],
        )
    return version


def _write_distribution_stats(version: Version, flights: DataFrame) -> None:
    profile = NumericProfile(flights, NUMERIC_COLUMNS, LABEL)
    version.write_all(
        {
            "numeric_summary": profile.summary,
            "boxplots": profile.boxplot,
            "histograms": lambda: rename_class_columns(profile.histogram()),
            "density_curves": profile.density_curves,
            "qq_points": profile.qq_points,
        }
    )


def _write_associations(version: Version, flights: DataFrame) -> None:
    labelled_df = flights.filter(f"{LABEL} IN (0, 1)")
    version.write_all(
        {
            "category_frequencies": lambda: category_frequencies(
                flights, CATEGORICAL_COLUMNS
            ),
            "chi_square_associations": lambda: association.chi_square_associations(
                flights, CATEGORICAL_COLUMNS
            ),
            "correlation_tests": lambda: association.correlation_tests(
                flights, NUMERIC_COLUMNS
            ),
            "biserial_correlation": lambda: rename_class_columns(
                association.biserial_correlations(flights, NUMERIC_COLUMNS, LABEL)
            ),
            "delay_rates": lambda: delay_rates(flights, DELAY_FACTORS),
            "delay_anova": lambda: association.one_way_anova(
                labelled_df, DELAY_FACTORS, LABEL
            ),
        }
    )


def _write_pca_results(version: Version, flights: DataFrame) -> None:
    status = recode(LABEL, DELAY_STATUS).alias("delay_status")
    pca = PrincipalComponents(flights.select(*NUMERIC_COLUMNS, status), NUMERIC_COLUMNS)
    version.write_all(
        {
            "pca_components": pca.components(),
            "pca_scores": pca.scores(),
            "pca_class_ellipses": compute_class_ellipses(
                pca.scores(), "delay_status", "pc1", "pc2"
            ),
        }
    )


def summarize_profile(version: Version) -> DataFrame:
    """Return the key statistics of a saved profile as (section, subject, statistic, value).

    The set of rows is fixed; statistics that are undefined for the data are null.
    """

    def build_section(
        table_name: str, subject_expr: str, subjects: Sequence[str], stat_cols: list
    ) -> DataFrame:
        stats_df = (
            version.read(table_name)
            .selectExpr(f"{subject_expr} AS subject", *stat_cols)
            .distinct()
        )
        subjects_df = create_local_df(version.spark, zip(subjects), "subject string")
        section_df = subjects_df.join(stats_df, "subject", "left").withColumn(
            "section", F.lit(table_name)
        )
        return section_df.unpivot(
            ["section", "subject"], stat_cols, "statistic", "value"
        )

    summary_cols = version.read("numeric_summary").drop("column_name", "n").columns
    sections = [
        build_section("numeric_summary", "column_name", NUMERIC_COLUMNS, summary_cols),
        build_section(
            "biserial_correlation", "column_name", NUMERIC_COLUMNS, ["biserial"]
        ),
        build_section(
            "chi_square_associations",
            "concat(column_a, '|', column_b)",
            ["|".join(pair) for pair in combinations(CATEGORICAL_COLUMNS, 2)],
            ["chi_square", "p_value", "cramers_v"],
        ),
        build_section("delay_anova", "factor", DELAY_FACTORS, ["f_value", "p_value"]),
        build_section(
            "pca_components",
            "concat('PC', component)",
            [f"PC{number}" for number in range(1, len(NUMERIC_COLUMNS) + 1)],
            ["sd", "variance_share"],
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
