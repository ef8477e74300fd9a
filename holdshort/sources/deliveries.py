"""Read delivered flight CSV files, in which any line may be malformed.

Files are read in two steps so that rejected records keep their raw text: Spark's text source reads
each line, then `from_csv` parses it into the declared fields. Files remain splittable, and a
malformed line cannot corrupt adjacent records.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from holdshort.operators.joins import Lookup
from holdshort.sources.tables import FLIGHT_FIELDS

# The expected header of a delivery, and the strings that represent null.
HEADER = "Flight,Time,Length,Airline,AirportFrom,AirportTo,DayOfWeek,Class"
NULL_MARKERS = ("", "NA")
# Candidate types for schema inference, from narrowest to widest.
FIELD_TYPES = ("bigint", "double", "string")

_DECIMAL = r"r'\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z'"
_INTEGER = r"r'\A[+-]?[0-9]++\z'"
_BIGINT = r"r'\A[+-]?[0-9]{1,18}\z'"

# Match a raw field after its leading comma. An unterminated quote extends to the end of the line.
_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f',({_QUOTED_PREFIX_PATTERN}"?[^,]*+|[^,]*+)'


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read the lines of all files as input for `Deliveries`, in batch or streaming mode.

    A large delivery may be a `file_name=<name>` directory of part files, each with its own header.
    """
    lines_df = reader.option("recursiveFileLookup", True).text(input_dir)

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    delivery_name = F.when(
        parent_dir.startswith("file_name="),
        percent_decode(percent_decode(F.substring_index(parent_dir, "=", -1))),
    ).otherwise(percent_decode(F.substring_index(path, "/", -1)))
    return lines_df.select(
        delivery_name.alias("file_name"),
        path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def with_header_flag(lines_df: DataFrame) -> DataFrame:
    """Add `is_header` to a `read_lines` batch, marking the first physical line of each file.

    A task reads each file split from its start, so the header is the first row of the split at
    offset 0. The flag therefore does not depend on how splits are assigned to tasks.
    """
    if "is_header" in lines_df.columns:
        return lines_df

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.append(split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    is_split_start = differs_from_previous.asNondeterministic()(
        F.xxhash64("file_path", "block_start")
    )
    return lines_df.withColumn(
        "is_header", is_split_start & (F.col("block_start") == 0)
    )


@contextmanager
def read_once(lines_df: DataFrame) -> Iterator[DataFrame]:
    """Apply `with_header_flag` and cache the result for the duration of the context."""
    cached_df = with_header_flag(lines_df).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


class Deliveries:
    """Parser for a `read_lines` batch that treats each file's first physical line as its header."""

    def __init__(self, lines_df: DataFrame):
        flagged_df = with_header_flag(lines_df)
        self._lines = flagged_df.filter("NOT is_header")
        headers_df = flagged_df.filter("is_header").withColumnRenamed(
            "line_text", "header"
        )
        self._headers = Lookup.of(
            headers_df.withColumns(_build_header_checks(F.col("header")))
        )

    def header_report(self) -> DataFrame:
        """Report each delivery's header and its missing, duplicate, extra and reordered columns."""
        check_cols = "missing", "repeated", "extra", "reordered"
        return self._headers.table.select("file_name", "header", *check_cols).distinct()

    def records(self, by_header: bool = False) -> DataFrame:
        """Parse the data lines with `parse_records`, mapping fields by position or by header name.

        With `by_header`, extra columns are ignored. A record is 'bad_header' unless its header has
        each expected name exactly once, and 'bad_shape' if its field count differs from the header.
        """
        if not by_header:
            return parse_records(self._lines)
        header_lookup = self._headers.view(
            lambda df: df.select("file_path", "places", "n_columns")
        )
        lines_df = header_lookup.attach(self._lines, ["file_path"], "block_start")
        tokenised_df = lines_df.withColumn(
            "written", F.explode(F.array(split_raw_fields(F.col("line_text"))))
        )
        error_status_sql = (
            "CASE WHEN places IS NULL THEN 'bad_header'"
            " WHEN size(written) != n_columns THEN 'bad_shape' END"
        )
        reordered_line = F.expr(
            "array_join(transform(places, i -> get(written, i)), ',')"
        )
        return parse_records(tokenised_df, reordered_line, error_status_sql)


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes and closing any unterminated quote."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        fields,
        lambda field: F.regexp_replace(field, rf"\A{_QUOTED_PREFIX_PATTERN}\z", '$0"'),
    )


def _build_header_checks(header: Column) -> dict[str, Column]:
    def unquote(field: Column) -> Column:
        return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")

    actual = F.transform(split_raw_fields(header), unquote)
    expected = F.lit(HEADER.split(","))

    def count_occurrences(name: Column) -> Column:
        return F.size(actual) - F.size(F.array_remove(actual, name))

    actual_order = F.array_intersect(actual, expected)
    expected_order = F.array_intersect(expected, actual)
    positions = F.transform(
        expected, lambda name: F.array_position(actual, name).cast("int") - 1
    )
    return {
        "n_columns": F.size(actual),
        "places": F.when(
            F.forall(expected, lambda name: count_occurrences(name) == 1), positions
        ),
        "missing": F.array_except(expected, actual),
        "repeated": F.filter(expected, lambda name: count_occurrences(name) > 1),
        "extra": F.array_except(actual, expected),
        "reordered": F.filter(
            actual_order, lambda name, i: name != F.get(expected_order, i)
        ),
    }


def _tokenise_lines(
    lines_df: DataFrame, record_col: Column | str = "line_text"
) -> DataFrame:
    """Parse `record_col` of non-blank lines into string fields and flag rows with exactly eight."""
    schema = ", ".join(f"{name} string" for name in [*FLIGHT_FIELDS, "misshapen"])
    fields = F.from_csv(
        record_col, schema, {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}
    )
    cleaned_cols = {
        name: F.when(~F.col(name).isin(*NULL_MARKERS), F.col(name))
        for name in FLIGHT_FIELDS
    }
    return (
        lines_df.filter("trim(line_text) != ''")
        # Use a generator instead of a projection so downstream filters do not reparse the line.
        .select("*", F.inline(F.array(fields))).withColumns(
            {"has_all_fields": F.col("misshapen").isNull(), **cleaned_cols}
        )
    )


def parse_records(
    lines_df: DataFrame,
    record_col: Column | str = "line_text",
    error_status_sql: str = "NULL",
) -> DataFrame:
    """Parse each non-blank line into file_name, status, raw_text and the typed flight fields.

    `status` is 'bad_shape' if the field count is not eight, 'bad_number' if a numeric field is not
    a plain literal of its type, and 'ok' otherwise. A non-null result from `error_status_sql` takes
    precedence. Flight fields are set only for valid records, and raw_text only for rejected ones.
    """
    numeric_patterns = {"double": _DECIMAL, "int": _INTEGER}
    numeric_check_sql = " AND ".join(
        f"({name} IS NULL OR {name} RLIKE {numeric_patterns[data_type]}"
        + (f" AND try_cast({name} AS int) IS NOT NULL)" if data_type == "int" else ")")
        for name, data_type in FLIGHT_FIELDS.items()
        if data_type in numeric_patterns
    )
    validated_df = _tokenise_lines(lines_df, record_col).selectExpr(
        "*",
        f"nvl({error_status_sql}, CASE WHEN NOT has_all_fields THEN 'bad_shape'"
        f" WHEN {numeric_check_sql} THEN 'ok' ELSE 'bad_number' END) AS status",
    )
    return validated_df.selectExpr(
        "file_name",
        "status",
        "IF(status = 'ok', NULL, line_text) AS raw_text",
        *[
            f"IF(status = 'ok', try_cast({name} AS {data_type}), NULL) AS {name}"
            for name, data_type in FLIGHT_FIELDS.items()
        ],
    )


def build_type_index_sql(value_sql: str) -> str:
    """Build SQL for the FIELD_TYPES index of the narrowest type that fits a non-null string."""
    return (
        f"CASE WHEN {value_sql} RLIKE {_BIGINT} THEN 0 WHEN {value_sql} RLIKE {_DECIMAL} THEN 1"
        f" WHEN {value_sql} IS NOT NULL THEN 2 END"
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values per file and field.

    Only records with eight fields are considered. Files with only blank lines are still listed.
    """

    def build_field_stats_sql(field_no: int, name: str) -> str:
        return (
            f"named_struct('field_no', {field_no},"
            f" 'inferred_type', get(array{FIELD_TYPES!r}, max({build_type_index_sql(name)})),"
            f" 'n_values', count({name}), 'n_null', count(has_all_fields) - count({name}))"
        )

    stats_sql = ", ".join(
        build_field_stats_sql(i, name) for i, name in enumerate(FLIGHT_FIELDS, start=1)
    )
    records_df = _tokenise_lines(lines_df).filter("has_all_fields")
    all_files_df = records_df.unionByName(
        lines_df.select("file_name"), allowMissingColumns=True
    )
    file_stats_df = all_files_df.groupBy("file_name").agg(
        F.expr(f"array({stats_sql}) AS fields")
    )
    return file_stats_df.select("file_name", F.inline("fields"))
