"""Ingest CSV files into a typed table, quarantine invalid records and write a load report."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.operators.ordering import add_row_numbers
from holdshort.operators.overview import (
    class_balance,
    count_missing_values,
    preview_rows,
)
from holdshort.sources import files
from holdshort.sources.any_csv import SOURCE_FILE, CsvFiles
from holdshort.sources.deliveries import Deliveries, read_lines, read_once
from holdshort.sources.spanning_records import merge_multiline_records
from holdshort.sources.tables import FLIGHT_FIELDS, LABEL, ROW_ID, SCHEMAS
from holdshort.sources.versions import Version, VersionedFolder

_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
_ROW_POSITION_COLUMNS = ("_metadata.file_path", "_metadata.row_index")


class HeaderMappedSource(NamedTuple):
    """A folder of CSV files whose columns are resolved by header name rather than position."""

    folder: str


CsvSource = str | HeaderMappedSource
FlightSource = DataFrame | CsvSource


def ingest_csv_folder(version: Version, source: CsvSource) -> DataFrame:
    """Run `ingest_records` on all CSV files in a folder."""
    by_header = isinstance(source, HeaderMappedSource)
    lines = read_lines(version.spark.read, source.folder if by_header else source)
    return ingest_records(version, lines, by_header)


def ingest_records(
    version: Version, lines: DataFrame, by_header: bool = False
) -> DataFrame:
    """Read the files once, write `flights`, `quarantine` and `headers`, and return the flights."""
    with read_once(lines) as cached_lines:
        deliveries = Deliveries(cached_lines)
        records = deliveries.records(by_header)
        version.write_all(
            {
                "flights": records.filter("status = 'ok'").select(
                    "file_name", *FLIGHT_FIELDS
                ),
                "quarantine": records.filter("status != 'ok'").drop(*FLIGHT_FIELDS),
                "headers": deliveries.header_report,
            }
        )
    return version.read("flights")


def write_load_report(
    version: Version, flights: DataFrame, order: Sequence[str]
) -> None:
    """Write table size, types, missing values, class counts and a preview under `load_report/`."""
    version.write_all(
        {
            "load_report/columns": lambda: count_missing_values(
                flights, list(FLIGHT_FIELDS)
            ),
            "load_report/class_counts": lambda: class_balance(flights, LABEL),
            "load_report/first_rows": lambda: preview_rows(flights, order),
        }
    )


def load_deliveries(
    spark: SparkSession, source: CsvSource, output_folder: str
) -> Version:
    """Load all flight CSV files in the source folder.

    The load is idempotent: each run publishes a complete new version, so rerunning a finished or
    interrupted job does not duplicate records in the latest version.
    """
    with VersionedFolder(spark, output_folder).publish() as version:
        flights = ingest_csv_folder(version, source)
        write_load_report(version, flights, order=["file_name", *_ROW_POSITION_COLUMNS])
    return version


def load_any_csv(
    spark: SparkSession, folder: str, output_folder: str, multiline: bool = False
) -> Version:
    """Load CSV files with arbitrary headers into the `records` table, inferring the schema.

    Records whose field count differs from their header's go to `quarantine`. `load_report/`
    contains row counts per file, column types, missing value counts and a preview. Each run
    publishes a complete new version. With `multiline`, quoted fields may contain line breaks, but
    an unmatched quote can then cause other records to be quarantined too.
    """
    with VersionedFolder(spark, output_folder).publish() as version:
        with read_once(read_lines(spark.read, folder)) as lines:
            csv_files = CsvFiles(merge_multiline_records(lines) if multiline else lines)
            version.write_all(
                {"records": csv_files.table, "quarantine": csv_files.quarantine}
            )
        records = version.read("records")
        status_df = records.selectExpr(
            f"{SOURCE_FILE} AS file_name", "true AS is_kept"
        ).union(version.read("quarantine").selectExpr("file_name", "false"))
        count_exprs = (
            "count_if(is_kept) AS n_rows",
            "count_if(NOT is_kept) AS n_quarantined",
        )
        metadata = records.metadataColumn("_metadata")
        version.write_all(
            {
                "load_report/files": status_df.groupBy("file_name").agg(
                    *map(F.expr, count_exprs)
                ),
                "load_report/columns": csv_files.column_report,
                "load_report/first_rows": preview_rows(
                    records, [SOURCE_FILE, metadata["file_path"], metadata["row_index"]]
                ),
            }
        )
    return version


def read_any_table(spark: SparkSession, path: str, output_folder: str) -> DataFrame:
    """Read Parquet or CSV data with any schema. CSV files are first loaded into `output_folder`."""
    if files.first_data_file(spark, path).endswith(_CSV_EXTENSIONS):
        return (
            load_any_csv(spark, path, output_folder).read("records").drop(SOURCE_FILE)
        )
    return spark.read.parquet(path)


def read_flights(version: Version, source: FlightSource) -> DataFrame:
    """Read flights from a DataFrame, a Parquet table, or a CSV file or folder.

    A CSV whose header starts with row_id is treated as a table export and must be well formed. Any
    other CSV is raw input and is ingested into `version`, with invalid records quarantined. Its row
    ids are assigned by sorting on column values, so they do not depend on the input file layout.
    """
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, HeaderMappedSource):
        return _with_row_ids(ingest_csv_folder(version, source))
    spark = version.spark
    if not files.first_data_file(spark, source).endswith(_CSV_EXTENSIONS):
        return spark.read.schema(SCHEMAS["flights"]).parquet(source)
    header = spark.read.text(source, recursiveFileLookup=True).first()
    if header and header.value.lstrip('"').startswith(ROW_ID):
        reader = spark.read.options(
            header=True, escape='"', nullValue="NA", mode="FAILFAST"
        )
        return version.write(
            "flights", reader.csv(source, SCHEMAS["flights"], enforceSchema=False)
        )
    return _with_row_ids(ingest_csv_folder(version, source))


def _with_row_ids(records: DataFrame) -> DataFrame:
    # Break ties by file path and row index so heavily duplicated records can span several tasks.
    positioned_df = records.select(*FLIGHT_FIELDS, *_ROW_POSITION_COLUMNS)
    numbered_df, _ = add_row_numbers(positioned_df, positioned_df.columns)
    return numbered_df.selectExpr(f"position + 1 AS {ROW_ID}", *FLIGHT_FIELDS)
