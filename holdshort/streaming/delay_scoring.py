"""Score scheduled flights as they arrive, and aggregate expected delays by day and origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdshort.cluster import checkpoint
from holdshort.jobs.scoring import DelayModel
from holdshort.sources.keyed_table import RunningTotals
from holdshort.streaming.running import TriggerConfig


class DelayScoring:
    """Scores flights with a saved model, committing each batch's scores and totals atomically."""

    def __init__(self, spark: SparkSession, model_folder: str, output_folder: str):
        self._spark = spark
        self._output_folder = output_folder
        self._model = DelayModel.load(spark, model_folder)
        self._totals = RunningTotals(
            spark, f"{output_folder}/expected_delays", ["dep_date", "airport_from"]
        )

    def start(
        self, schedule_folder: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        schedule = trigger.read_table(self._spark, schedule_folder, "scheduled_flights")
        return trigger.start(schedule, self._output_folder, self.take_in)

    def take_in(self, schedule: DataFrame, batch_id: int) -> None:
        """Score a micro-batch and add it to the totals unless already committed."""
        # Copy the origin because the model imputes missing airport_from values.
        input_df = schedule.selectExpr(
            "*", "to_date(departs_at) AS dep_date", "airport_from AS origin"
        )
        scores = checkpoint(
            self._model.score(input_df, "schedule_id", keep=["dep_date", "origin"])
        )
        increments = (
            scores.dropna(subset=["dep_date", "origin"])
            .groupBy("dep_date", F.col("origin").alias("airport_from"))
            .agg(
                F.expr("count(*) AS n_flights"),
                F.expr("count_if(prediction = 1) AS n_predicted_delayed"),
                F.expr("sum(score) AS expected_delays"),
            )
        )
        self._totals.add(increments, batch_id, scores=scores)

    def scores(self) -> DataFrame:
        """Return all scores so far, including those of flights with no date or origin."""
        return self._totals.versions.read_appended("scores")

    def read(self) -> DataFrame:
        """Return the totals as of the latest committed batch."""
        return self._totals.read()
