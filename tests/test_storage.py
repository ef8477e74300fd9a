"""Tests for versioned folders, keyed tables and the flight store, including interrupted writes."""

import math
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.jobs.upkeep import TargetEncodingStore
from holdshort.operators.joins import Lookup
from holdshort.sources import files, hashed_table
from holdshort.sources.flight_store import FlightStore
from holdshort.sources.keyed_table import KeyedTable, RunningTotals, Slots
from holdshort.sources.versions import VersionedFolder
from tests.helpers import (
    Stopped,
    assert_rows,
    records,
    get_scan_metrics,
    stop_at_commit,
    make_table,
)
from tests.odd_rows import NOON, make_flight, report


def test_publish_is_atomic_and_never_overwrites_a_version(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.latest()
    with folder.publish() as first_version:
        first_version.write("numbers", spark.range(3))
    with pytest.raises(Stopped), folder.publish() as second_version:
        second_version.write("numbers", spark.range(9))
        raise Stopped
    with pytest.raises(FileExistsError), folder.publish(first_version.number):
        pass
    assert folder.numbers() == [0] and folder.latest().read("numbers").count() == 3


def test_csv_export_round_trips_text(spark, tmp_path):
    rows = list(
        enumerate([' {a,"b"} ', "back\\slash", '\\"', "two\nlines", "\U0001f6eb"])
    )
    df = create_local_df(spark, rows, "rank int, rule string")
    with VersionedFolder(spark, tmp_path).publish() as version:
        version.export_csv("full", df, "rank")
        version.export_csv("empty", df.filter("rank < 0"), "rank")
    assert records(version.read("full")) == rows
    assert [file.read_text() for file in tmp_path.glob("*/empty/*.csv")] == [
        "rank,rule\n"
    ]


def test_snapshot_compaction_preserves_upserts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], snapshot_every=2)
    for i in range(4):
        table.upsert(spark.range(i, i + 2).selectExpr("id AS key", f"{i} AS value"))
    assert "snapshot" in table.versions.version(2).tables
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])


def test_batch_reads_and_compacts_only_affected_range_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, ["id"], snapshot_every=1, range_of=F.expr("id DIV 1000")
    )
    table.upsert(spark.range(20_000).selectExpr("id", "0 AS value"))
    batch_df = spark.range(4950, 5050).selectExpr("id", "1 AS value")
    matched_df = table.rows_for(Lookup.of(batch_df))
    assert matched_df.count() == 100
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        "_range=4",
        "_range=5",
    }
    assert table.rows_for(Lookup.of(spark.range(50_000, 50_001))).count() == 0
    table.upsert(batch_df)
    assert {path.name for path in tmp_path.glob("*/snapshot/_range=*")} == {
        "_range=4",
        "_range=5",
    }
    assert_rows(table.read().groupBy("value").count(), [(0, 19_900), (1, 100)])


@pytest.mark.parametrize("first_slots", [None, Slots("id DIV 4", 8)])
def test_reopened_table_keeps_original_slot_config(spark, tmp_path, first_slots):
    df = spark.range(-50, 50).selectExpr("id", "0 AS value")
    KeyedTable(spark, tmp_path, ["id"], slots=first_slots).upsert(df)
    reopened = KeyedTable(
        spark, tmp_path, ["id"], snapshot_every=2, slots=Slots("id DIV 7", 8)
    )
    lookup = Lookup.of(spark.range(-30, 90, 30))
    for value in (1, 2):
        reopened.upsert(spark.range(30, 31).selectExpr("id", f"{value} AS value"))
        assert_rows(reopened.rows_for(lookup), [(-30, 0), (0, 0), (30, value)])
    with patch.object(hashed_table, "_MAX_LISTED_SLOTS", 1):
        assert_rows(reopened.rows_for(lookup), [(-30, 0), (0, 0), (30, 2)])


def test_merge_of_sparse_ids_prunes_row_groups(spark, tmp_path):
    def replicate_with_ids(table_name, row, step):
        ids = F.explode(
            F.sequence(F.lit(0), F.lit(199_999), F.lit(step)).cast("array<bigint>")
        )
        return make_table(spark, table_name, [row]).withColumn("row_id", ids)

    store = FlightStore(spark, tmp_path, ids_per_range=50_000, rows_per_group=128)
    store.start(replicate_with_ids("flights", make_flight(row_id=0), 1))
    reports_df = replicate_with_ids("flight_reports", report(1, row_id=0), 2000)
    n_files, n_rows_read = get_scan_metrics(store._table.scan(reports_df))
    assert n_files == 4 and n_rows_read == 100 * 128
    store.merge(reports_df)
    assert_rows(
        store.read().groupBy("change").count(), [("kept", 199_900), ("updated", 100)]
    )


def test_read_appended_opens_few_manifests(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    for i in range(11):
        with folder.publish() as version:
            version.write("numbers", spark.range(i, i + 1, numPartitions=1))
    with patch.object(files, "read_text", wraps=files.read_text) as read_text_spy:
        assert_rows(folder.read_appended("numbers"), zip(range(11)))
    assert read_text_spy.call_count <= 4


def test_running_totals_ignore_replayed_batches(spark, tmp_path, no_broadcasts):
    totals = RunningTotals(spark, tmp_path, ["id"])
    for batch_id in (0, 1, 1, 0):
        totals.add(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
    assert_rows(totals.read(), [(0, 2), (1, 1)])


LATER = NOON + timedelta(hours=1)
HISTORY = [
    make_flight(row_id=1, airline="old"),
    make_flight(row_id=2, airline="kept", is_delayed=1),
]
BATCHES = [
    [report(5, row_id=1, airline="stale"), report(1, row_id=3, airline="first")] * 2,
    [
        report(2, row_id=1, reported_at=LATER, airline=None, duration=math.nan),
        report(3, row_id=3, airline="tied"),
        report(4, row_id=3, airline="kept"),
    ],
]


@pytest.fixture
def store(spark, tmp_path):
    flight_store = FlightStore(spark, tmp_path / "flights")
    flight_store.start(make_table(spark, "flights", HISTORY))
    return flight_store


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_keeps_latest_report_regardless_of_batch_order(spark, store, order):
    for batch_id in order:
        store.merge(make_table(spark, "flight_reports", BATCHES[batch_id]))
    assert_rows(
        store.read().select("row_id", "airline", "duration", "report_id", "change"),
        [
            (1, None, math.nan, 2, "updated"),
            (2, "kept", 60.0, None, "kept"),
            (3, "kept", 60.0, 4, "inserted"),
        ],
    )
    version = store.version()
    store.merge(make_table(spark, "flight_reports", BATCHES[0] + BATCHES[1]))
    assert store.version() == version


@pytest.mark.parametrize("stopped_in", ["flights", "encodings"])
def test_encodings_recover_after_interrupted_batch(spark, store, tmp_path, stopped_in):
    def read_airline_counts():
        encodings_df = TargetEncodingStore(spark, tmp_path / "encodings", store).read()
        return encodings_df.filter("feature = 'airline'").select(
            "category", "n", "n_delayed"
        )

    first_df, second_df = (
        make_table(spark, "flight_reports", batch) for batch in BATCHES
    )
    encodings = TargetEncodingStore(spark, tmp_path / "encodings", store)
    encodings.apply(first_df)
    with pytest.raises(Stopped), stop_at_commit(stopped_in):
        encodings.apply(second_df)
    assert store.read().count() == 3
    assert_rows(
        read_airline_counts(), [("stale", 1, 0), ("kept", 1, 1), ("first", 1, 0)]
    )
    encodings.apply(second_df)
    assert_rows(read_airline_counts(), [("kept", 2, 1)])
