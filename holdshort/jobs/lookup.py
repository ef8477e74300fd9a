"""Store flights once for batch lookups by id from any later session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.jobs.load import FlightSource, read_flights
from holdshort.operators.joins import Lookup
from holdshort.sources.hashed_table import HashedTable
from holdshort.sources.tables import FLIGHT_FIELDS, ROW_ID
from holdshort.sources.versions import Version, VersionedFolder


def store_flights(
    spark: SparkSession,
    source: FlightSource,
    store_folder: str,
    rows_per_group: int | None = None,
) -> Version:
    """Write the flights, unmodified, to a table keyed by row_id for `look_up_flights`."""
    with VersionedFolder(spark, store_folder).publish() as version:
        flights = read_flights(version, source).select(ROW_ID, *FLIGHT_FIELDS)
        HashedTable.store(version, flights, ROW_ID, rows_per_group)
    return version


def look_up_flights(batch: DataFrame, store_folder: str, output_folder: str) -> Version:
    """Left join the batch to the stored flights on row_id and write `flights` with a `found` flag.

    `report` contains the distinct requested and matched id counts and the table fraction scanned.
    """
    spark = batch.sparkSession
    requests_df = batch.drop("found", *FLIGHT_FIELDS)
    fetch_result = HashedTable.open(spark, store_folder).fetch(requests_df)
    lookup = Lookup.of(fetch_result.rows.withColumn("found", F.lit(True)))
    joined_df = lookup.attach(requests_df, [ROW_ID])
    report_rows = [
        (fetch_result.n_asked, lookup.table.count(), fetch_result.share_read)
    ]
    with VersionedFolder(spark, output_folder).publish() as version:
        flights = joined_df.fillna({"found": False}).select(
            *requests_df.columns, "found", *FLIGHT_FIELDS
        )
        report = create_local_df(
            spark, report_rows, "n_asked bigint, n_found bigint, share_read double"
        )
        version.write_all({"flights": flights, "report": report})
    return version
