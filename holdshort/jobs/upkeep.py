"""Incrementally update the flight store and the target encodings derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.features.engineered import get_category_columns
from holdshort.functions.scalars import is_binary
from holdshort.operators.target_encoding import TargetEncoding, category_counts
from holdshort.sources.flight_store import FlightStore
from holdshort.sources.tables import LABEL, rename_class_columns
from holdshort.sources.versions import VersionedFolder


class TargetEncodingStore:
    """Target encodings maintained incrementally from a flight store, without imputation.

    Each encoding version has the same number as the flight store version it reflects. A refresh
    applies the signed counts of the changes since that version, so it avoids a full recompute,
    is idempotent for replayed batches, and can resume after an interruption at any point.
    """

    def __init__(self, spark: SparkSession, folder: str, flights: FlightStore):
        self._versions = VersionedFolder(spark, folder)
        self._flights = flights

    def refresh(self) -> None:
        """Update the stored counts and encodings to the flight store's last completed merge."""
        last_processed = self._versions.last_number()
        current_version = self._flights.version()
        if last_processed >= current_version:
            return
        changes_df = self._flights.changes(last_processed, current_version).filter(
            is_binary(LABEL)
        )
        counts_df = category_counts(
            changes_df, get_category_columns(), LABEL, weight="sign"
        )
        if last_processed >= 0:
            union_df = counts_df.unionByName(
                self._versions.version(last_processed).read("counts")
            )
            sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_positive")]
            counts_df = union_df.groupBy("feature", "category").agg(*sum_exprs)
        with self._versions.publish(current_version) as version:
            encoding = TargetEncoding.from_counts(
                version.write("counts", counts_df.filter("n > 0"))
            )
            version.write("encodings", rename_class_columns(encoding.entries.table))

    def apply(self, reports_df: DataFrame) -> None:
        """Merge a batch of reports into the flight store, then refresh the encodings."""
        self._flights.merge(reports_df)
        self.refresh()

    def read(self) -> DataFrame:
        """Return the encodings as of the last completed refresh."""
        return self._versions.latest().read("encodings")
