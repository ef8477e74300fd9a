"""Stream files from a landing folder to a `foreachBatch` sink in bounded micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from holdshort.sources.tables import SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """The trigger interval, such as '1 minute', and the maximum number of files per micro-batch.

    Without an `interval`, the query processes all available files and then stops.
    """

    interval: str | None = None
    max_files_per_batch: int = 1000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.option("maxFilesPerTrigger", self.max_files_per_batch)

    def read_table(self, spark: SparkSession, folder: str, name: str) -> DataFrame:
        """Read a flight table's Parquet files as a stream, using its declared schema."""
        return self.reader(spark).schema(SCHEMAS[name]).parquet(folder)

    def start(
        self,
        stream: DataFrame,
        output_folder: str,
        sink: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from the checkpoint in the output folder."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_folder}/progress")
            .trigger(**trigger)
            .foreachBatch(sink)
            .start()
        )
