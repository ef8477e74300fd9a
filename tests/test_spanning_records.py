"""Tests for multiline records as written by Python's CSV module. All test files are synthetic."""

import csv
import random

from holdshort.jobs.load import load_any_csv
from holdshort.sources.deliveries import read_lines, read_once
from holdshort.sources.spanning_records import merge_multiline_records
from tests.helpers import assert_rows, session_setting


def test_multiline_records_are_reassembled_across_file_splits(
    spark, tmp_path, many_partitions
):
    rng = random.Random(0)
    notes = ["".join(rng.choices('ab,"\n ', k=rng.randint(1, 12))) for _ in range(1000)]
    rows = list(enumerate([*notes, "over several splits\n" * 800]))
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in/notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "long\nnote"), *rows])
    (tmp_path / "in/plain.csv").write_text("id\n-1\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        run = load_any_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out", multiline=True)
    assert run.read("records").dtypes[1:] == [
        ("id", "bigint"),
        ("long\nnote", "string"),
    ]
    assert_rows(
        run.read("records"),
        [("plain.csv", -1, None), *(("notes.csv", *r) for r in rows)],
    )
    assert run.read("quarantine").isEmpty()


def test_oversized_or_unterminated_quoted_records_are_not_merged(
    spark, tmp_path, no_broadcasts
):
    expected = ["id,note", '1,"a\nb"', '2,"long', "x" * 40, 'end"', '3,"open', "4,next"]
    (tmp_path / "broken.csv").write_text("\n".join(expected))
    with read_once(read_lines(spark.read, str(tmp_path))) as lines_df:
        actual_df = merge_multiline_records(lines_df, max_bytes=40).select(
            "line_text", "is_header"
        )
        assert_rows(actual_df, [(text, text == "id,note") for text in expected])
