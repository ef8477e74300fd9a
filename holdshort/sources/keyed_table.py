"""Keyed tables whose per-batch upsert cost scales with the row groups the batch touches."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.operators.joins import Lookup
from holdshort.operators.ordering import top_per_group
from holdshort.sources import files
from holdshort.sources.hashed_table import (
    GROUP_SIZE_OPTION,
    build_slot_filter,
    collect_pushdown_slots,
)
from holdshort.sources.versions import Version, VersionedFolder

# Compact a range into a snapshot after this many batches to bound read amplification.
SNAPSHOT_EVERY = 32


class Slots(NamedTuple):
    """Data skipping config: SQL mapping a few dozen keys to each slot, and the row group size."""

    sql: str
    rows_per_group: int

    @classmethod
    def of(cls, version: Version) -> "Slots | None":
        """Return the slot config from the version's metadata, or None if it has none."""
        return cls(*version.notes["slots"]) if version.notes.get("slots") else None


class KeyedTable:
    """A table with one row per non-null key, partitioned by the integer key expression `range_of`.

    Each range is stored as layers: a base plus the `upserts` of later versions. The latest manifest
    lists the layers of every range. Omitting `range_of` gives one range, which suits small tables.

    Scattered keys touch every range. With `slots`, each layer is sorted by slot, so a batch reads
    only the row groups containing its slots. The slot config is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
        range_of: Column | None = None,
        slots: Slots | None = None,
    ):
        self.versions = VersionedFolder(spark, folder)
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._range_of = F.lit(0) if range_of is None else range_of
        self._first_slots = slots

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        latest = self.versions.latest()
        return self._combined(latest, latest.notes["layers"].values())

    def rows_for(self, batch: Lookup) -> DataFrame:
        """Return the current rows matching the keys in `batch`, which must be unique."""
        keys_df = batch.table.select(*self.keys)
        return self._newest(
            self.scan(keys_df).join(batch.hinted(keys_df), self.keys, "left_semi")
        )

    def scan(self, keys_df: DataFrame) -> DataFrame:
        """Scan every stored `_layer` for the given keys. The result may include some other keys."""
        latest = self.versions.latest()
        layers = latest.notes["layers"]
        slots = Slots.of(latest)
        range_ids = layers.keys()
        if len(layers) > 1:
            range_ids &= {
                str(row[0])
                for row in keys_df.select(self._range_of).distinct().collect()
            }
        slot_ids = (
            collect_pushdown_slots(keys_df.selectExpr(slots.sql)) if slots else None
        )
        return self._stacked(
            latest, [path for name in range_ids for path in layers[name]], slot_ids
        )

    def upsert(
        self, rows: DataFrame, number: int | None = None, **extra_tables: DataFrame
    ) -> None:
        """Insert or replace `rows` by key, writing `extra_tables` in the same commit."""
        layers, slots = {}, self._first_slots
        if self.versions.numbers():
            latest = self.versions.latest()
            layers, slots = latest.notes["layers"], Slots.of(latest)
        schema_ddl = rows.schema.toNullable().toDDL()
        with self.versions.publish(number) as version:
            version.notes.update(layers=layers, slots=slots, columns=schema_ddl)
            version.write_all(extra_tables)
            for name, path in self._write_layer(version, "upserts", rows).items():
                layers.setdefault(name, []).append(path)
            if to_compact := [
                paths for paths in layers.values() if len(paths) > self._snapshot_every
            ]:
                base_paths = self._write_layer(
                    version, "snapshot", self._combined(version, to_compact)
                )
                layers.update({name: [path] for name, path in base_paths.items()})

    def _write_layer(
        self, version: Version, table: str, rows: DataFrame
    ) -> dict[str, str]:
        """Write `rows` partitioned by range and return each range's path relative to the table."""
        layer_df = rows.withColumns(
            {"_layer": F.lit(version.number), "_range": self._range_of}
        )
        partitioned_df = layer_df.hint("rebalance", "_range")
        options = {}
        if slots := Slots.of(version):
            slotted_df = partitioned_df.selectExpr("*", f"bigint({slots.sql}) AS _slot")
            partitioned_df = slotted_df.sortWithinPartitions("_range", "_slot")
            options[GROUP_SIZE_OPTION] = slots.rows_per_group
        version.write(table, partitioned_df, "_range", **options)
        location = f"{version.path}/{table}"
        return {
            name.removeprefix(
                "_range="
            ): f"{location.removeprefix(self.versions.folder)}/{name}"
            for name in files.list_names(version.spark, location)
            if name.startswith("_range=")
        }

    def _stacked(
        self, version: Version, paths: Sequence[str], slot_ids: list[int] | None = None
    ) -> DataFrame:
        reader = version.spark.read.schema(
            f"{version.notes['columns']}, _layer int, _slot bigint"
        )
        df = reader.parquet(*(self.versions.folder + path for path in paths))
        return (
            df if slot_ids is None else df.filter(build_slot_filter(slot_ids))
        ).drop("_slot")

    def _combined(
        self, version: Version, range_paths: Iterable[Sequence[str]]
    ) -> DataFrame:
        base_df = self._stacked(version, [paths[0] for paths in range_paths]).drop(
            "_layer"
        )
        upsert_paths = [path for paths in range_paths for path in paths[1:]]
        if not upsert_paths:
            return base_df
        upserts_df = self._stacked(version, upsert_paths)
        unchanged_df = base_df.join(
            upserts_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._newest(upserts_df)).select(
            *base_df.columns
        )

    def _newest(self, layers_df: DataFrame) -> DataFrame:
        return top_per_group(layers_df, self.keys, [F.desc("_layer")], 1).drop(
            "_layer", "rank"
        )


class RunningTotals(KeyedTable):
    """Running totals per key, updated idempotently by batch ID.

    `derive` adds columns computed from the totals, such as rates; these are stored as well.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, folder, keys)
        self._derive = derive

    def add(
        self, increments: DataFrame, batch_id: int, **extra_tables: DataFrame
    ) -> None:
        """Apply `increments` (one row per key), writing `extra_tables` in the same commit."""
        # Materialize even replayed batches: a stateful stream only saves its state when consumed.
        totals_df = checkpoint(increments)
        last_batch_id = self.versions.last_number()
        if batch_id <= last_batch_id:
            return
        if last_batch_id >= 0:
            existing_df = self.rows_for(Lookup.of_stored(totals_df)).select(
                *totals_df.columns
            )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in totals_df.columns
                if name not in self.keys
            ]
            totals_df = (
                existing_df.unionByName(totals_df).groupBy(*self.keys).agg(*sum_exprs)
            )
        self.upsert(self._derive(totals_df), batch_id, **extra_tables)
