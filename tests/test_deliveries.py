import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdshort.cluster import create_local_df
from holdshort.jobs.load import HeaderMappedSource, load_deliveries
from holdshort.sources.deliveries import (
    HEADER,
    Deliveries,
    parse_records,
    read_lines,
    read_once,
)
from holdshort.streaming.csv_ingest import CsvIngest
from tests.helpers import assert_rows, records, session_setting, write_delivery

# Synthetic CSV lines, most of them deliberately malformed.
EXPECTED_STATUS_BY_LINE = {
    '57,+.5,1e2,"a, ""b""", x ,"",NA,"1"': "ok",
    ",,,,,,,": "ok",
    '1,2,3,A,B,C,4,"1': "ok",
    '1,2,3,"A,B,C,4,1': "bad_shape",
    "1,2,3,A,B,C,4,1,": "bad_shape",
    "1;2;3;A;B;C;4;1": "bad_shape",
    "# " + "error " * 2000: "bad_shape",
    "Flight,Time,Length,Airline,AirportFrom,AirportTo,DayOfWeek,Class": "bad_number",
    "1,17:05,3,A,B,C,4,1": "bad_number",
    "1, 2,3,A,B,C,4,1": "bad_number",
    "NaN,2,3,A,B,C,4,1": "bad_number",
    "1d,2,3,A,B,C,4,1": "bad_number",
    "1,2,3,A,B,C,4.0,1": "bad_number",
    "1,2,3,A,B,C,2147483648,1": "bad_number",
    "1,2,3,A,B,C,\u0664,1": "bad_number",
}


def test_validates_lines_independently_and_keeps_raw_text_of_rejects(spark, tmp_path):
    write_delivery(
        tmp_path / "a b+%.csv", [*EXPECTED_STATUS_BY_LINE, "", "  "], line_end="\r\n"
    )
    parsed_df = Deliveries(read_lines(spark.read, str(tmp_path))).records()
    assert_rows(
        parsed_df.select("file_name", "status", "raw_text"),
        [
            ("a b+%.csv", s, None if s == "ok" else line)
            for line, s in EXPECTED_STATUS_BY_LINE.items()
        ],
    )
    typed_values = records(parsed_df.filter("flight = 57"))[0][3:]
    assert typed_values == (57.0, 0.5, 100.0, 'a, "b"', " x ", None, None, 1)


def test_skips_only_the_header_when_file_spans_partitions(spark, tmp_path):
    write_delivery(tmp_path / "large.csv", [f"{i},2,3,A,B,C,4,1" for i in range(1000)])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        parsed_df = Deliveries(read_lines(spark.read, str(tmp_path))).records()
        assert parsed_df.rdd.getNumPartitions() > 3
        assert_rows(parsed_df.select("flight"), zip(map(float, range(1000))))


@pytest.mark.parametrize("by_header", [False, True])
def test_skips_headers_when_parallelism_changes_mid_job(spark, tmp_path, by_header):
    for i in range(12):
        write_delivery(tmp_path / f"{i}.csv", [f"{i},2,3,A,B,C,4,1"] * (i + 1))
    with session_setting(spark, "spark.sql.leafNodeDefaultParallelism", "4"):
        deliveries = Deliveries(read_lines(spark.read, str(tmp_path)))
    with (
        session_setting(spark, "spark.sql.leafNodeDefaultParallelism", "3"),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"),
    ):
        expected = [("ok", float(i)) for i in range(12) for _ in range(i + 1)]
        assert_rows(deliveries.records(by_header).select("status", "flight"), expected)


def test_headers_and_records_come_from_the_same_snapshot(spark, tmp_path):
    write_delivery(tmp_path / "a.csv", ["1,2,3,A,B,C,4,1"])
    with read_once(read_lines(spark.read, str(tmp_path))) as lines_df:
        deliveries = Deliveries(lines_df)
        write_delivery(tmp_path / "a.csv", ["9,2,3,A,B,C,4,1"])
        assert records(deliveries.records().select("flight")) == [(1.0,)]


def test_batch_and_streaming_ingestion_lose_no_records(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_delivery(input_dir / "controls.csv", ["\t", "\x1a", "1,2,3,A\ufdd0,B,C,4,1"])
    (input_dir / "blank_first.csv").write_text("\n2,2,3,first,B,C,4,1\n")
    output = load_deliveries(spark, str(input_dir), str(tmp_path / "batch"))
    stream = CsvIngest(spark, str(tmp_path / "stream"))
    stream.start(str(input_dir)).awaitTermination()
    for flights_df in (output.read("flights"), stream.flights()):
        assert_rows(flights_df.select("airline"), [("A\ufdd0",), ("first",)])
    for quarantine_df in (output.read("quarantine"), stream.quarantine()):
        assert_rows(
            quarantine_df.drop("file_name"),
            [("bad_shape", "\t"), ("bad_shape", "\x1a")],
        )


def test_maps_columns_by_name_and_reports_header_mismatches(spark, tmp_path):
    files = {
        "moved": [
            'Flight,"Length",Time,x,AirportFrom,AirportTo,DayOfWeek,Class,Airline',
            '1,2,3,"a,b",B,C,4,1,"open, ""quote',
            "1,2,3,,B,C,4,1",
            "1,2,Tue,,B,C,4,1,A",
        ],
        "twice": [f"{HEADER},Time", "1,2,3,A,B,C,4,1,2"],
        "misnamed": [HEADER.replace("Time", "time"), "1,2,3,A,B,C,4,1"],
    }
    (tmp_path / "inbox").mkdir()
    for name, lines in files.items():
        (tmp_path / "inbox" / name).write_text("\n".join(lines))
    output = load_deliveries(
        spark, HeaderMappedSource(f"{tmp_path}/inbox"), f"{tmp_path}/output"
    )
    assert_rows(
        output.read("flights"),
        [("moved", 1.0, 3.0, 2.0, 'open, "quote', "B", "C", 4, 1)],
    )
    expected_errors = [("moved", "bad_shape"), ("moved", "bad_number")]
    expected_errors += [("twice", "bad_header"), ("misnamed", "bad_header")]
    assert_rows(output.read("quarantine").drop("raw_text"), expected_errors)
    reordered_cols = [
        "Length",
        "Time",
        "AirportFrom",
        "AirportTo",
        "DayOfWeek",
        "Class",
        "Airline",
    ]
    assert_rows(
        output.read("headers").drop("header"),
        [
            ("moved", [], [], ["x"], reordered_cols),
            ("twice", [], ["Time"], [], []),
            ("misnamed", ["Time"], [], ["time"], []),
        ],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.text(' ,"\\;#NA\t\u00e9', max_size=6)] * 3), min_size=100)
)
def test_csv_writer_output_round_trips(spark, texts):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(
            [1, 2, 3, *row, 4, 1] for row in texts
        )
    lines = [("f", line) for line in buffer.getvalue().splitlines()]
    parsed_df = parse_records(
        create_local_df(spark, lines, "file_name string, line_text string")
    )
    expected = [
        tuple(None if text in ("", "NA") else text for text in row) for row in texts
    ]
    assert_rows(parsed_df.select("airline", "airport_from", "airport_to"), expected * 2)
