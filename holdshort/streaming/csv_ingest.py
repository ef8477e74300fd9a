"""Ingest CSV files as they arrive, quarantining bad records and keeping a per-file audit ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdshort.cluster import create_local_df
from holdshort.jobs.load import ingest_records
from holdshort.sources.deliveries import read_lines
from holdshort.sources.tables import FLIGHT_FIELDS, LABEL
from holdshort.sources.versions import VersionedFolder
from holdshort.streaming.running import TriggerConfig

_HAS_NULL = " OR ".join(f"{name} IS NULL" for name in FLIGHT_FIELDS)
_LEDGER_COUNTS = {
    "n_ok": "status = 'ok'",
    "n_bad_shape": "status = 'bad_shape'",
    "n_bad_number": "status = 'bad_number'",
    "n_incomplete": f"status = 'ok' AND ({_HAS_NULL})",
    "n_delayed": f"{LABEL} = 1",
}
_HEADER_COUNT = {"n_bad_header": "status = 'bad_header'"}


class CsvIngest:
    """Appends each batch's flights, quarantined records and ledger entries in a single commit."""

    def __init__(
        self, spark: SparkSession, output_folder: str, by_header: bool = False
    ):
        self._spark = spark
        self._output_folder = output_folder
        self._by_header = by_header
        self._batches = VersionedFolder(spark, f"{output_folder}/batches")
        self._counts = {**_LEDGER_COUNTS, **(_HEADER_COUNT if by_header else {})}

    def start(
        self, csv_folder: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start or resume the streaming query. Ingested files are never reprocessed."""
        lines = read_lines(trigger.reader(self._spark), csv_folder)
        return trigger.start(lines, self._output_folder, self.take_in)

    def take_in(self, lines: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless already committed. Ledger counts reflect the written rows."""
        if batch_id <= self._batches.last_number():
            return
        with self._batches.publish(batch_id) as version:
            flights = ingest_records(version, lines, self._by_header)
            accepted_df = flights.withColumn("status", F.lit("ok"))
            written_df = accepted_df.unionByName(
                version.read("quarantine"), allowMissingColumns=True
            )
            count_exprs = [
                F.expr(f"count_if({sql}) AS {name}")
                for name, sql in self._counts.items()
            ]
            version.write("ledger", written_df.groupBy("file_name").agg(*count_exprs))

    def flights(self) -> DataFrame:
        """Return all accepted records."""
        return self._batches.read_appended("flights")

    def quarantine(self) -> DataFrame:
        """Return all rejected records with their source file, status and raw text."""
        return self._batches.read_appended("quarantine")

    def read(self) -> DataFrame:
        """Return the ledger: per-file counts by status, plus incomplete and delayed counts."""
        if not self._batches.numbers():
            counts_ddl = ", ".join(f"{name} bigint" for name in self._counts)
            return create_local_df(self._spark, [], f"file_name string, {counts_ddl}")
        by_file = self._batches.read_appended("ledger").groupBy("file_name")
        return by_file.agg(*[F.sum(name).alias(name) for name in self._counts])
