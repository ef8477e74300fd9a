"""Route statistics from the report feed, where corrections supersede earlier reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdshort.features.engineered import route
from holdshort.functions.scalars import finite, is_binary
from holdshort.sources.flight_store import FlightStore
from holdshort.sources.keyed_table import RunningTotals
from holdshort.sources.tables import LABEL
from holdshort.streaming.running import TriggerConfig

_AVERAGED_COLUMNS = ("duration", "dep_time")


def _compute_route_deltas(changes: DataFrame) -> DataFrame:
    """Compute the change in each route's totals from inserted and updated flights.

    Times are summed as decimals so that retracting a flight leaves no rounding error. Values that
    overflow the decimal type are summed separately.
    """
    sum_exprs = ["sum(sign) AS n_flights", f"sum(sign * {LABEL}) AS n_delayed"]
    for name in _AVERAGED_COLUMNS:
        decimal_expr = f"try_cast(sign * {name} AS DECIMAL(28, 15))"
        sum_exprs += [
            f"sum(IF({name} IS NULL, 0, sign)) AS n_{name}",
            f"sum(nvl({decimal_expr}, 0)) AS sum_{name}",
            f"sum(IF({decimal_expr} IS NULL, nvl(sign * {name}, 0), 0)) AS outsized_{name}",
        ]
    return (
        changes.withColumns(
            {"route": route(), **{name: finite(name) for name in _AVERAGED_COLUMNS}}
        )
        .filter(is_binary(LABEL) & F.col("route").isNotNull())
        .groupBy("route")
        .agg(*map(F.expr, sum_exprs))
    )


def _with_averages(sums: DataFrame) -> DataFrame:
    return sums.selectExpr(
        "*",
        "try_divide(n_delayed, n_flights) AS delay_rate",
        *[
            f"try_divide(double(sum_{c}) + outsized_{c}, n_{c}) AS avg_{c}"
            for c in _AVERAGED_COLUMNS
        ],
    )


class LiveRouteProfile:
    """Keeps each flight's latest report and updates the affected route totals when it changes."""

    def __init__(self, spark: SparkSession, output_folder: str):
        self._spark = spark
        self._output_folder = output_folder
        self._flights = FlightStore(spark, f"{output_folder}/flights")
        self._routes = RunningTotals(
            spark, f"{output_folder}/routes", ["route"], _with_averages
        )

    def start(
        self, reports_folder: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        reports = trigger.read_table(self._spark, reports_folder, "flight_reports")
        return trigger.start(reports, self._output_folder, self.take_in)

    def take_in(self, reports: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, then apply pending route deltas. Both steps are idempotent."""
        self._flights.start()
        self._flights.merge(reports)
        applied_version = self._routes.versions.last_number()
        current_version = self._flights.version()
        if applied_version < current_version:
            self._routes.add(
                _compute_route_deltas(
                    self._flights.changes(applied_version, current_version)
                ),
                current_version,
            )

    def read(self) -> DataFrame:
        """Return statistics for routes that have flights, as of the latest committed batch."""
        routes = self._routes.read().filter("n_flights > 0")
        return routes.select(
            "route", "n_flights", "delay_rate", "avg_duration", "avg_dep_time"
        )
