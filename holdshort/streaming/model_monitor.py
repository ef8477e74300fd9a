"""Track daily quality metrics for each model as its forecasts arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdshort.functions.scalars import is_binary
from holdshort.operators.joins import Lookup
from holdshort.operators.metrics import CONFUSION_CELLS, confusion_counts, with_quality
from holdshort.sources.hashed_table import HashedTable
from holdshort.sources.keyed_table import RunningTotals
from holdshort.sources.tables import LABEL, ROW_ID
from holdshort.streaming.running import TriggerConfig

_KEYS = ("model_name", "issue_date")
_N_ID_RANGES = 32


def _build_id_range_filter(batch: DataFrame) -> Column:
    """Build a pushdown predicate from a few narrow ranges that cover all row IDs in the batch."""
    min_id, max_id = batch.agg(F.min(ROW_ID), F.max(ROW_ID)).fillna(0).first()
    id_bucket = F.expr(f"{ROW_ID} DIV {(max_id - min_id) // _N_ID_RANGES + 1}L")
    bounds = batch.groupBy(id_bucket).agg(F.min(ROW_ID), F.max(ROW_ID)).collect()
    return F.expr(
        " OR ".join(
            ["false", *(f"{ROW_ID} BETWEEN {lo} AND {hi}" for _, lo, hi in bounds)]
        )
    )


class ModelMonitor:
    """Evaluates forecasts against the labels in a static flight table.

    If the forecast row IDs are scattered, only a `HashedTable` avoids a full scan per batch.
    """

    def __init__(self, flights: DataFrame | HashedTable, output_folder: str):
        self._flights = flights
        self._output_folder = output_folder
        self._is_hashed = isinstance(flights, HashedTable)
        self._spark = flights.version.spark if self._is_hashed else flights.sparkSession
        self._metrics = RunningTotals(
            self._spark, f"{output_folder}/daily_metrics", _KEYS, with_quality
        )

    def start(
        self, forecasts_folder: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        forecasts = trigger.read_table(self._spark, forecasts_folder, "delay_forecasts")
        return trigger.start(forecasts, self._output_folder, self.take_in)

    def take_in(self, forecasts: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the metrics unless already committed.

        Duplicate forecasts are aggregated before the join to avoid hot keys. Small batches are
        broadcast, and the flight scan is pruned to the data that may contain the batch's IDs.
        """
        batch = Lookup.of(
            forecasts.filter(is_binary("prediction"))
            .selectExpr(
                ROW_ID, "model_name", "to_date(issued_at) AS issue_date", "prediction"
            )
            .dropna()
            .groupBy(ROW_ID, *_KEYS, "prediction")
            .count()
        )
        if self._is_hashed:
            candidate_flights = self._flights.scan(batch.table)
        else:
            candidate_flights = self._flights.filter(
                _build_id_range_filter(batch.table)
            )
        labels_df = candidate_flights.filter(is_binary(LABEL)).selectExpr(
            ROW_ID, f"{LABEL} AS label"
        )
        joined_df = labels_df.join(batch.hinted(batch.table), ROW_ID)
        self._metrics.add(confusion_counts(joined_df, _KEYS, weight="count"), batch_id)

    def read(self) -> DataFrame:
        """Return the confusion matrix, accuracy and weighted F1 per model and day."""
        return self._metrics.read().select(
            *_KEYS, *CONFUSION_CELLS, "accuracy", "weighted_f1"
        )
