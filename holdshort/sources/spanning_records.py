"""Reassemble CSV records with line breaks in quoted fields, without whole-file reads.

Spark's multiLine reader assigns each file to a single task. In standard CSV, however, a line starts
a record if and only if an even number of quotes precede it, which only needs a running total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.operators.joins import Lookup
from holdshort.operators.ordering import OrderedGroups

MAX_RECORD_BYTES = 16 * 2**20

_RECORD_KEYS = ["file_path", "record_no"]


def merge_multiline_records(
    lines: DataFrame, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Concatenate the lines of each multiline record, separated by line feeds.

    Expects the cached output of `with_header_flag`. Only files containing a line with an odd number
    of quotes are shuffled. An unmatched quote would consume the rest of its file, so lines are left
    unmerged if the quote is not closed within `max_bytes`.
    """
    parity_df = lines.withColumns(
        {
            "place": F.struct("block_start", F.monotonically_increasing_id()),
            "turns": F.regexp_count("line_text", F.lit('"')) % 2,
        }
    )
    affected_files = Lookup.of(
        parity_df.filter("turns = 1").select("file_path").distinct()
    )
    if not affected_files.n_bytes:
        return lines
    numbered_df = _with_record_numbers(
        affected_files.attach(parity_df, ["file_path"], "place", "semi")
    )
    mergeable_sql = (
        f"sum(turns) % 2 = 0 AND sum(octet_length(line_text) + 1) <= {max_bytes}"
    )
    spans_df = numbered_df.groupBy(*_RECORD_KEYS).agg(
        F.expr(f"count(*) > 1 AND {mergeable_sql} AS is_joined")
    )
    flagged_df = Lookup.of(spans_df.filter("is_joined")).attach(
        numbered_df, _RECORD_KEYS, "place"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line_text")))
    merged_df = (
        flagged_df.filter("is_joined")
        .groupBy("file_name", *_RECORD_KEYS)
        .agg(
            F.min("block_start").alias("block_start"),
            F.array_join(sorted_lines["line_text"], "\n").alias("line_text"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    unaffected_df = affected_files.attach(lines, ["file_path"], how="anti").select(
        *lines.columns
    )
    unmerged_df = flagged_df.filter("is_joined IS NULL")
    return unaffected_df.union(unmerged_df.select(*lines.columns)).union(
        merged_df.select(*lines.columns)
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    file_groups = OrderedGroups(["file_path"], "place")
    quotes_df = file_groups.running_totals(file_groups.split(lines), ["turns"])
    starts_df = checkpoint(
        quotes_df.selectExpr("*", "1 - (running_turns - turns) % 2 AS starts")
    )
    numbered_df = file_groups.running_totals(starts_df, ["starts"])
    return checkpoint(
        numbered_df.selectExpr(*lines.columns, "running_starts AS record_no")
    )
