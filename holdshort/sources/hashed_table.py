"""Hash-bucketed table for point lookups that scan only a small fraction of the data.

Range partitioning cannot prune anything when the requested keys span the key space. Instead, each
key is hashed to a slot (bucket), rows are sorted by slot, and each file holds a contiguous range of
slots, so a key's file can be computed without a stored index. Within a file, Parquet dictionary
filtering skips every row group that contains none of the requested slots.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdshort.cluster import create_local_df, task_count
from holdshort.operators.joins import Lookup
from holdshort.sources.versions import Version, VersionedFolder

# Default target number of row groups, so that a lookup of 1,000 keys reads about 1.5% of them.
_N_GROUPS = 2**16
_SMALLEST_GROUP, _LARGEST_GROUP = 2**8, 2**16
_GROUPS_PER_FILE = 512
_SLOTS_PER_GROUP = 16
# Above this many slots, skip predicate pushdown and scan the matching files in full.
_MAX_LISTED_SLOTS = 20_000
GROUP_SIZE_OPTION = "parquet.block.row.count.limit"
# Page indexes are stored at the end of the file. Seeking to them for each small row group reads
# many times the size of the group itself, and a single-page group has no pages to skip.
_READ_OPTIONS = {"parquet.filter.columnindex.enabled": False}


def _slot(key: str, n_slots: int) -> Column:
    return F.pmod(F.xxhash64(key), n_slots)


def collect_pushdown_slots(slots: DataFrame) -> list[int] | None:
    """Collect a single-column DataFrame's distinct slots, or None if too many to push down."""
    slot_ids = [
        slot for (slot,) in slots.dropna().distinct().take(_MAX_LISTED_SLOTS + 1)
    ]
    return slot_ids if len(slot_ids) <= _MAX_LISTED_SLOTS else None


def build_slot_filter(slot_ids: list[int]) -> Column:
    """Build a `_slot` predicate that Parquet evaluates against each row group's dictionary."""
    return F.expr(f"_slot IN ({', '.join(f'{slot}L' for slot in slot_ids or [0])})")


class LookupResult(NamedTuple):
    """The matching rows, number of distinct keys requested and fraction of row groups read."""

    rows: DataFrame
    n_asked: int
    share_read: float


@dataclass(frozen=True)
class HashedTable:
    """A version's hash-bucketed `rows` table, with its layout metadata in `version.notes`."""

    version: Version
    key: str
    rows_per_group: int
    slots_per_file: int
    groups_in_file: list[int]

    @classmethod
    def store(
        cls,
        version: Version,
        rows: DataFrame,
        key: str,
        rows_per_group: int | None = None,
    ) -> "HashedTable":
        """Write `rows`, which must have unique keys. Rows with a null key are dropped."""
        rows = rows.dropna(subset=key)
        n_rows = rows.count()
        group_size = rows_per_group or min(
            max(n_rows // _N_GROUPS, _SMALLEST_GROUP), _LARGEST_GROUP
        )
        n_files = task_count(version.spark, n_rows, group_size * _GROUPS_PER_FILE)
        slots_per_file = _SLOTS_PER_GROUP * max(
            1, math.ceil(n_rows / group_size / n_files)
        )
        partitioned_df = (
            rows.withColumn("_slot", _slot(key, n_files * slots_per_file))
            .withColumn("file_no", F.expr(f"int(_slot DIV {slots_per_file})"))
            .repartitionById(n_files, "file_no")
            .sortWithinPartitions("file_no", "_slot")
        )
        stored_df = version.write(
            "rows", partitioned_df, "file_no", **{GROUP_SIZE_OPTION: group_size}
        )
        row_counts = dict(stored_df.groupBy("file_no").count().collect())
        group_counts = [
            math.ceil(row_counts.get(file_no, 0) / group_size)
            for file_no in range(n_files)
        ]
        version.notes["hashed_table"] = [key, group_size, slots_per_file, group_counts]
        return cls(version, *version.notes["hashed_table"])

    @classmethod
    def open(cls, spark: SparkSession, table_dir: str) -> "HashedTable":
        """Open the latest version of the table in `table_dir`."""
        version = VersionedFolder(spark, table_dir).latest()
        return cls(version, *version.notes["hashed_table"])

    def fetch(self, batch_df: DataFrame) -> LookupResult:
        """Look up the stored rows whose keys appear in `batch_df`."""
        typed_key = F.col(self.key).try_cast(self._schema[self.key].dataType)
        keys = Lookup.of(batch_df.select(typed_key).dropna().distinct())
        scanned_df = self.scan(keys.table)
        row_group_exprs = (
            "_metadata.file_path",
            f"_metadata.row_index DIV {self.rows_per_group}",
        )
        n_groups_read = (
            scanned_df.selectExpr(*row_group_exprs).distinct().count()
            if scanned_df.inputFiles()
            else 0
        )
        matched_df = scanned_df.join(keys.hinted(keys.table), self.key, "semi").drop(
            "_slot"
        )
        return LookupResult(
            matched_df,
            keys.table.count(),
            n_groups_read / max(sum(self.groups_in_file), 1),
        )

    def scan(self, keys: DataFrame) -> DataFrame:
        """Return a pruned scan containing all rows for `keys`, possibly with false positives."""
        n_slots = len(self.groups_in_file) * self.slots_per_file
        slots = keys.select(_slot(self.key, n_slots).alias("slot"))
        if (slot_ids := collect_pushdown_slots(slots)) is not None:
            candidates_df = self._read(
                {slot // self.slots_per_file for slot in slot_ids}
            )
            return candidates_df.filter(build_slot_filter(slot_ids))
        file_numbers = (
            slots.selectExpr(f"slot DIV {self.slots_per_file}").distinct().collect()
        )
        return self._read({file_no for (file_no,) in file_numbers})

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self.version.tables["rows"]["schema"])[:-1]

    def _read(self, file_numbers: set[int]) -> DataFrame:
        spark = self.version.spark
        rows_dir = f"{self.version.path}/rows"
        paths = [
            f"{rows_dir}/file_no={n}"
            for n in sorted(file_numbers)
            if self.groups_in_file[n]
        ]
        if not paths:
            return create_local_df(spark, [], self._schema.toDDL())
        return spark.read.schema(self._schema).options(**_READ_OPTIONS).parquet(*paths)
