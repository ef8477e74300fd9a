"""Versioned flight table, maintained by upserting reports of new flights and corrections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df
from holdshort.operators.joins import Lookup
from holdshort.operators.ordering import top_per_group
from holdshort.sources.keyed_table import KeyedTable, Slots
from holdshort.sources.tables import FLIGHT_FIELDS, ROW_ID, SCHEMAS

_REPORT_COLUMNS = [ROW_ID, *FLIGHT_FIELDS, "report_id", "reported_at"]
# Range numbers wrap around so that sparse ids do not each create a partition directory.
_MAX_RANGES = 2**14
_SLOTS_PER_GROUP = 16


class FlightStore:
    """Store of the latest report per flight, by highest reported_at and then highest report_id.

    Only a newer report replaces a row, so batches can be replayed or arrive out of order.
    `change` records whether a row was 'kept' from the initial table, 'updated' or 'inserted'.
    A merge compacts only the affected id ranges, and within them reads only the row groups that
    contain its ids. Always open a store with the `ids_per_range` it was initialised with.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        ids_per_range: int = 2**20,
        rows_per_group: int = 2**13,
    ):
        self._spark = spark
        range_expr = F.expr(f"pmod({ROW_ID} DIV {ids_per_range}, {_MAX_RANGES})")
        slots = Slots(
            f"{ROW_ID} DIV {max(1, rows_per_group // _SLOTS_PER_GROUP)}", rows_per_group
        )
        self._table = KeyedTable(
            spark, table_dir, [ROW_ID], range_of=range_expr, slots=slots
        )

    def version(self) -> int:
        """Return the latest committed version number, or -1 if the store is uninitialised."""
        return self._table.versions.last_number()

    def start(self, flights_df: DataFrame | None = None) -> None:
        """Write the initial table, empty by default. No-op if the store is already initialised."""
        if self.version() >= 0:
            return
        if flights_df is None:
            flights_df = create_local_df(self._spark, [], SCHEMAS["flights"])
        initial_df = flights_df.selectExpr(
            ROW_ID,
            *FLIGHT_FIELDS,
            "bigint(NULL) AS report_id",
            "CAST(NULL AS timestamp_ntz) AS reported_at",
            "'kept' AS change",
        )
        self._table.upsert(initial_df)

    def read(self) -> DataFrame:
        """Return the flights as of the latest committed merge."""
        return self._table.read().drop("reported_at")

    def merge(self, reports_df: DataFrame) -> None:
        """Upsert a batch of reports. Only changed rows are written, so a replay is a no-op."""
        newest_first = [F.desc("reported_at"), F.desc("report_id")]
        latest_df = top_per_group(
            reports_df.select(*_REPORT_COLUMNS), [ROW_ID], newest_first, 1
        )
        batch = Lookup.of(latest_df.drop("rank"))
        existing_df = self._table.rows_for(batch).selectExpr(
            ROW_ID, "struct(*) AS stored"
        )
        upserts_df = checkpoint(
            batch.table.join(existing_df, ROW_ID, "left").filter(
                "stored.report_id IS NULL"
                " OR (reported_at, report_id) > (stored.reported_at, stored.report_id)"
            )
        )
        if upserts_df.isEmpty():
            return
        change_type_sql = "IF(nvl(stored.change, 'inserted') = 'inserted', 'inserted', 'updated') AS change"
        self._table.upsert(
            upserts_df.selectExpr(*_REPORT_COLUMNS, change_type_sql),
            replaced=upserts_df.filter("stored IS NOT NULL").select("stored.*"),
        )

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the rows added (`sign` 1) and replaced (`sign` -1) between two versions.

        Adding their signed sum to a total at `from_version` gives the total at `to_version`.
        """
        change_dfs = []
        for version_no in range(from_version + 1, to_version + 1):
            version = self._table.versions.version(version_no)
            signs = {"upserts": 1, "replaced": -1} if version_no else {"upserts": 1}
            change_dfs += [
                version.read(name).selectExpr(*FLIGHT_FIELDS, f"{sign}L AS sign")
                for name, sign in signs.items()
            ]
        return reduce(DataFrame.unionByName, change_dfs)
