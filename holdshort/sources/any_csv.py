"""Load CSV files with unknown and differing schemas into one typed table.

Spark's schema inference applies one file's header to all files and lets malformed lines affect
column types. This module parses each file with its own header, merges columns by exact name, and
infers each type from all values in well-formed records. Quotes, nulls and blank lines are handled
as in flight deliveries: each record is one line, so a malformed record cannot corrupt others.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.operators.joins import Lookup
from holdshort.sources.deliveries import (
    FIELD_TYPES,
    NULL_MARKERS,
    build_type_index_sql,
    split_raw_fields,
)

SOURCE_FILE = "_source_file"
# Each headerless file would add its own columns, quickly making the merged table too wide.
MAX_COLUMNS = 10_000


class CsvColumn(NamedTuple):
    """Merged column metadata. An all-null column has no `data_type` and is stored as a string."""

    column_name: str
    stored_as: str
    data_type: str | None
    n_values: int
    n_missing: int
    n_files: int


def _fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        content = F.regexp_extract(field, r'(?s)\A"(.*)" *\z', 1)
        is_quoted = field.rlike(r'\A"(?:[^"]++|"")*+" *\z')
        return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    unquoted_fields = F.transform(split_raw_fields(line), unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _build_header_keys(names: Column) -> Column:
    """Key the nth occurrence of each header name as `<n>:<name>` to disambiguate duplicates."""

    def build_key(name: Column, index: Column) -> Column:
        n_others = F.size(F.array_remove(F.slice(names, 1, index), name))
        return F.concat((index - n_others).cast("string"), F.lit(":"), name)

    return F.transform(names, build_key)


def _make_unique_names(names: Sequence[str]) -> Iterator[str]:
    """Add numeric suffixes to empty or colliding names, ignoring case as Spark does."""
    reserved = {name.lower() for name in names}
    used = {"", "_metadata", SOURCE_FILE}
    for name in names:
        suffixed = (
            f"{name}_{n}" for n in count(2) if f"{name}_{n}".lower() not in reserved
        )
        unique_name = next(
            candidate
            for candidate in chain([name], suffixed)
            if candidate.lower() not in used
        )
        used.add(unique_name.lower())
        yield unique_name


class CsvFiles:
    """CSV parser for `with_header_flag` output. Cache the input, as it is scanned repeatedly."""

    def __init__(self, lines_df: DataFrame):
        is_blank = F.trim("line_text") == ""
        tokenised_df = lines_df.withColumn(
            "fields", F.explode(F.array(_fields(F.col("line_text"))))
        )
        keys = F.when(~is_blank, _build_header_keys(F.col("fields"))).alias("keys")
        self._headers = Lookup.of(
            tokenised_df.filter("is_header").select("file_path", "file_name", keys)
        )
        self._records = tokenised_df.filter(~F.col("is_header") & ~is_blank)

    @cached_property
    def columns(self) -> dict[str, CsvColumn]:
        """The merged columns by key, in order of first appearance with files sorted by name."""
        column_rows = (
            self._headers.table.selectExpr(
                "file_name", "posexplode(keys) AS (place, key)"
            )
            .groupBy("key")
            .agg(
                F.expr("min(struct(file_name, place)) AS first"),
                F.count_distinct("file_name"),
            )
            .orderBy("first", "key")
            .take(MAX_COLUMNS + 1)
        )
        if len(column_rows) > MAX_COLUMNS:
            raise ValueError(
                f"There are over {MAX_COLUMNS} columns. Do all files have headers?"
            )
        # Append a (null, null) sentinel to each record so that the null key yields the row count.
        cells_df = self._kept("keys").selectExpr(
            "inline(arrays_zip(array_append(keys, NULL), fields)) AS (key, field)"
        )
        stats_df = (
            cells_df.filter(~F.col("field").isin(*NULL_MARKERS) | F.col("key").isNull())
            .groupBy("key")
            .agg(
                F.get(
                    F.lit(list(FIELD_TYPES)),
                    F.max(F.expr(build_type_index_sql("field"))),
                ),
                F.count("*"),
            )
        )
        stats_by_key = {key: (data_type, n) for key, data_type, n in stats_df.collect()}
        _, n_rows = stats_by_key.get(None, (None, 0))
        names = [row.key.partition(":")[2] for row in column_rows]
        columns = {}
        for (key, _, n_files), name, stored_as in zip(
            column_rows, names, _make_unique_names(names)
        ):
            data_type, n = stats_by_key.get(key, (None, 0))
            columns[key] = CsvColumn(name, stored_as, data_type, n, n_rows - n, n_files)
        return columns

    def column_report(self) -> DataFrame:
        """Report each column's name, inferred type, missing value count and file count."""
        report_df = create_local_df(
            self._records.sparkSession,
            [
                (column_no, *column)
                for column_no, column in enumerate(self.columns.values(), start=1)
            ],
            "column_no int, column_name string, stored_as string, data_type string,"
            " n_values bigint, n_missing bigint, n_files bigint",
        )
        return report_df.selectExpr("*", "n_values + n_missing AS n_rows")

    def table(self) -> DataFrame:
        """Return well-formed records with their source file. Columns a file lacks are null."""
        typed_cols = []
        for index, column in enumerate(self.columns.values()):
            raw_value = F.expr(f"get(fields, places[{index}])")
            value = F.when(~raw_value.isin(*NULL_MARKERS), raw_value).cast(
                column.data_type or "string"
            )
            typed_cols.append(value.alias(column.stored_as))
        merged_keys = F.lit(list(self.columns)).cast("array<string>")
        positions = F.transform(
            merged_keys, lambda key: F.array_position("keys", key).cast("int") - 1
        )
        valid_df = self._kept(positions.alias("places"))
        return valid_df.select(F.col("file_name").alias(SOURCE_FILE), *typed_cols)

    def quarantine(self) -> DataFrame:
        """Return rejected records: 'bad_header' if the header is blank, otherwise 'bad_shape'."""
        rejected_df = self._with_headers().filter("NOT size(fields) <=> n_columns")
        status_sql = "IF(n_columns IS NULL, 'bad_header', 'bad_shape') AS status"
        return rejected_df.selectExpr("file_name", status_sql, "line_text AS raw_text")

    def _with_headers(self, *header_cols: Column | str) -> DataFrame:
        n_columns = F.array_size("keys").alias("n_columns")
        headers_df = self._headers.table.select("file_path", n_columns, *header_cols)
        return Lookup.of_stored(headers_df).attach(
            self._records, ["file_path"], "block_start"
        )

    def _kept(self, header_col: Column | str) -> DataFrame:
        return self._with_headers(header_col).filter("size(fields) = n_columns")
