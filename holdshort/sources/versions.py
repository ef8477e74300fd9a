"""Versioned output folders with atomic multi-table commits and immutable data.

Each run writes to a new subfolder and commits by adding a manifest under `_versions`. Readers
resolve tables through the manifests, so they never see partial output from an interrupted run:

    <folder>/_versions/000001.json
    <folder>/v000001-3f9a1c/<table>/...

Each folder supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdshort.cluster import run_concurrently
from holdshort.sources import files

# Standard CSV: a header row, embedded quotes escaped by doubling, and no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass
class Version:
    """The tables written by one run, plus small metadata values (`notes`) stored as JSON."""

    spark: SparkSession
    number: int
    path: str
    tables: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        rows.write.options(**options).parquet(
            f"{self.path}/{name}", partitionBy=partition_by
        )
        self.tables[name] = {"format": "parquet", "schema": rows.schema.jsonValue()}
        return self.read(name)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Write tables concurrently. Each is a DataFrame or a callable that builds one."""

        def write_table(name: str) -> None:
            table = tables[name]
            self.write(name, table if isinstance(table, DataFrame) else table())

        run_concurrently(self.spark, [partial(write_table, name) for name in tables])

    def export_csv(self, name: str, report: DataFrame, sort_column: str) -> None:
        """Write a small report as a single sorted CSV file, with a header even when empty."""
        sorted_df = report.coalesce(1).sortWithinPartitions(sort_column)
        sorted_df.write.options(**CSV_OPTIONS).csv(f"{self.path}/{name}")
        self.tables[name] = {"format": "csv", "schema": report.schema.jsonValue()}

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        metadata = self.tables[name]
        options = CSV_OPTIONS if metadata["format"] == "csv" else {}
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(
            f"{self.path}/{name}", metadata["format"], schema, **options
        )

    def read_together(self, names: Iterable[str]) -> DataFrame:
        """Read tables and union them by column name, filling missing columns with nulls."""
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, map(self.read, names))


class VersionedFolder:
    """Reads the committed versions in a folder and publishes new ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.list_names(self.spark, f"{self.folder}/_versions")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max(self.numbers(), default=-1)

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        manifest = self._manifest(number)
        path = f"{self.folder}/{manifest['subfolder']}"
        return Version(self.spark, number, path, manifest["tables"], manifest["notes"])

    def latest(self) -> Version:
        """Load the latest committed version."""
        numbers = self.numbers()
        if not numbers:
            raise FileNotFoundError(f"{self.folder} holds no complete version.")
        return self.version(numbers[-1])

    def read_appended(self, name: str) -> DataFrame:
        """Read an append-only table across all versions. Every version must contain it."""
        paths = [
            f"{self.folder}/{sub}/{name}" for sub in self._subfolders(self.numbers())
        ]
        return self.spark.read.schema(self.latest().read(name).schema).parquet(*paths)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without error."""
        committed = self.numbers()
        if number is None:
            number = max(committed, default=-1) + 1
        subfolder = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, number, f"{self.folder}/{subfolder}")
        yield version
        manifest = {
            "subfolder": subfolder,
            "tables": version.tables,
            "notes": version.notes,
        }
        manifest["preceding"] = self._subfolders(
            committed, len(committed) & (len(committed) + 1)
        )
        files.create_text(self.spark, self._manifest_path(number), json.dumps(manifest))

    def _subfolders(self, numbers: list[int], offset: int = 0) -> list[str]:
        """Return the subfolders of the given versions, skipping the first `offset`.

        Every second manifest also lists the previous version, every fourth the previous three, and
        so on, so only O(log n) manifests are read for n versions.
        """
        subfolders = []
        while len(numbers) - len(subfolders) > offset:
            manifest = self._manifest(numbers[-1 - len(subfolders)])
            subfolders = [
                *manifest.get("preceding", []),
                manifest["subfolder"],
                *subfolders,
            ]
        return subfolders

    def _manifest(self, number: int) -> dict:
        return json.loads(files.read_text(self.spark, self._manifest_path(number)))

    def _manifest_path(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:06d}.json"
