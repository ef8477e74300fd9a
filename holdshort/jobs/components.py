"""Principal component analysis (PCA) jobs for wide tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdshort.cluster import checkpoint, spread
from holdshort.features.plain import PlainFeatures
from holdshort.functions.scalars import recode
from holdshort.jobs.load import FlightSource, read_flights
from holdshort.operators.wide_pca import SparseMatrix, WideComponents
from holdshort.sources.tables import DELAY_STATUS, LABEL, ROW_ID
from holdshort.sources.versions import Version, VersionedFolder


def _write_pca_results(version: Version, matrix: SparseMatrix) -> None:
    pca = WideComponents(matrix)
    version.write_all(
        {
            "components": pca.components,
            "correlations": pca.correlations,
            "loadings": pca.loadings,
            "scores": pca.scores,
        }
    )


def run_table_pca(
    df: DataFrame, output_folder: str, feature_cols: Sequence[str]
) -> Version:
    """Run PCA on any number of numeric columns; write `correlations`, `components` and `loadings`.

    `scores` contains each row's non-feature columns and its projection onto the first two
    components. Rows with a missing feature value are excluded.
    """
    with VersionedFolder(df.sparkSession, output_folder).publish() as version:
        _write_pca_results(version, SparseMatrix.of_columns(df, feature_cols))
    return version


def decompose_flights(
    spark: SparkSession, source: FlightSource, output_folder: str
) -> Version:
    """Run PCA as in `run_table_pca` on the full sparse one-hot matrix of the labelled flights."""
    with VersionedFolder(spark, output_folder).publish() as version:
        plain_features = PlainFeatures.fit(read_flights(version, source))
        sparse_df = plain_features.layout.with_sparse_row(
            spread(plain_features.history)
        )
        status = recode(LABEL, DELAY_STATUS).alias("delay_status")
        matrix_df = checkpoint(sparse_df.select(ROW_ID, status, "_indices", "_values"))
        feature_names = [
            feature.name for feature in plain_features.layout.model_features()
        ]
        _write_pca_results(version, SparseMatrix(matrix_df, feature_names))
    return version
