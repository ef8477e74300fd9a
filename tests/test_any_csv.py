"""Tests for CSV loading with schema inference. Files are synthetic, some deliberately malformed."""

import csv
import gzip
import random

from holdshort.jobs.load import load_any_csv
from tests.helpers import assert_rows, records, session_setting


def load(spark, base_dir, files):
    (base_dir / "inbox").mkdir(exist_ok=True)
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (base_dir / "inbox" / name).write_bytes(
            gzip.compress(content) if ".gz" in name else content
        )
    return load_any_csv(spark, f"{base_dir}/inbox", f"{base_dir}/output")


def test_merges_columns_by_name_and_infers_types_from_all_valid_rows(spark, tmp_path):
    files = {
        "a.csv": [
            "id,price,code",
            "1,5,007",
            '"2",NA,8',
            "",
            "  ",
            "oops,1,2,3",
            '3,"open,4',
        ],
        "b.csv.gz": ['code,"id",note,price', "X1,+3,,1e2", ",4,NA,.5"],
        "c.csv": ["id,unused"],
        "d.csv": ["", "5,6"],
        "e.csv": ["\ufeffbig,id\r", "1234567890123456789,6\r"],
    }
    run = load(spark, tmp_path, files)
    assert records(
        run.read("load_report/columns").drop("stored_as").orderBy("column_no")
    ) == [
        (1, "id", "bigint", 5, 0, 4, 5),
        (2, "price", "double", 3, 2, 2, 5),
        (3, "code", "string", 3, 2, 2, 5),
        (4, "note", None, 0, 5, 1, 5),
        (5, "unused", None, 0, 5, 1, 5),
        (6, "big", "double", 1, 4, 1, 5),
    ]
    expected = [
        ("a.csv", 1, 5.0, "007", None, None, None),
        ("a.csv", 2, None, "8", None, None, None),
        ("b.csv.gz", 3, 100.0, "X1", None, None, None),
        ("b.csv.gz", 4, 0.5, None, None, None, None),
        ("e.csv", 6, None, None, None, None, 1.234567890123456789e18),
    ]
    assert_rows(run.read("records"), expected)
    assert records(run.read("load_report/first_rows")) == expected
    rejected = [("a.csv", "bad_shape", line) for line in files["a.csv"][-2:]]
    assert_rows(run.read("quarantine"), [*rejected, ("d.csv", "bad_header", "5,6")])
    counts_per_file = [
        ("a.csv", 2, 2),
        ("b.csv.gz", 2, 0),
        ("d.csv", 0, 1),
        ("e.csv", 1, 0),
    ]
    assert_rows(run.read("load_report/files"), counts_per_file)


def test_headers_map_to_unique_column_names(spark, tmp_path):
    header = 'id,ID,id,id_2,,NA,"a.b `c`, d",_source_file,fields,_metadata'
    run = load(
        spark,
        tmp_path,
        {"a.csv": [header, "0,1,2,3,4,5,6,7,8,9"], "b.csv": ["ID", "11"]},
    )
    expected_columns = [
        "id",
        "ID_3",
        "id_4",
        "id_2",
        "_2",
        "NA",
        "a.b `c`, d",
        "_source_file_2",
        "fields",
    ]
    assert run.read("records").columns == [
        "_source_file",
        *expected_columns,
        "_metadata_2",
    ]
    assert_rows(
        run.read("records"), [("a.csv", *range(10)), ("b.csv", None, 11, *[None] * 8)]
    )
    original_names_df = (
        run.read("load_report/columns").orderBy("column_no").select("column_name")
    )
    assert records(original_names_df) == list(zip(*csv.reader([header])))


def test_csv_writer_output_round_trips_across_file_splits(
    spark, tmp_path, no_broadcasts
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(' ,"\\#NA\té;', k=rng.randint(0, 6))) for _ in range(2000)
    ]
    rows = [(i, text, "late" if i == 1999 else str(i)) for i, text in enumerate(texts)]
    (tmp_path / "inbox").mkdir()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        with open(tmp_path / "inbox" / f"{quoting}.csv", "w", newline="") as file:
            csv.writer(file, quoting=quoting).writerows([("id", "text", "code"), *rows])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        run = load(spark, tmp_path, {})
    expected = [
        (i, None if text in ("", "NA") else text, code) for i, text, code in rows
    ]
    assert_rows(run.read("records").drop("_source_file"), expected * 2)
    assert run.read("quarantine").count() == 0


def test_empty_input_produces_empty_tables(spark, tmp_path):
    run = load(spark, tmp_path, {"nothing.csv": []})
    assert [run.read(name).count() for name in run.tables] == [0] * 5
