"""Hourly delay rates per airline from the report feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdshort.sources.keyed_table import RunningTotals
from holdshort.sources.tables import LABEL
from holdshort.streaming.running import TriggerConfig

_KEYS = ("dep_date", "dep_hour", "airline")


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, no matter how late its duplicates arrive.

    `dropDuplicates` would shuffle all copies of a row to one task. Partial aggregation combines
    them before the shuffle; a row is new if its first-seen and last-seen batches are the same.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


class HourlyDelayRates:
    """Counts labelled, non-correction reports by departure hour and airline, once per report_id.

    To detect arbitrarily late duplicates, the stream keeps one small state entry per report.
    """

    def __init__(self, spark: SparkSession, output_folder: str):
        self._spark = spark
        self._output_folder = output_folder
        self._rates = RunningTotals(
            spark,
            f"{output_folder}/hourly_rates",
            _KEYS,
            lambda df: df.selectExpr("*", "n_delayed / n_flights AS delay_rate"),
        )

    def start(
        self, reports_folder: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        reports = (
            trigger.read_table(self._spark, reports_folder, "flight_reports")
            .filter(f"NOT is_correction AND {LABEL} IN (0, 1)")
            .selectExpr(
                "report_id",
                "to_date(departed_at) AS dep_date",
                "hour(departed_at) AS dep_hour",
                "airline",
                LABEL,
            )
            .dropna()
        )
        return trigger.start(
            _deduplicate_stream(reports), self._output_folder, self.take_in
        )

    def take_in(self, new_reports: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of deduplicated reports to the totals unless already committed."""
        increments = new_reports.groupBy(*_KEYS).agg(
            F.expr("count(*) AS n_flights"), F.expr(f"sum({LABEL}) AS n_delayed")
        )
        self._rates.add(increments, batch_id)

    def read(self) -> DataFrame:
        """Return the delay rates as of the latest committed batch."""
        return self._rates.read()
