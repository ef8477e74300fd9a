"""Test point lookups on a hashed table, using Spark scan metrics to check how much is read."""

from pathlib import Path

import pytest

from holdshort.cluster import create_local_df
from holdshort.jobs.lookup import look_up_flights, store_flights
from holdshort.sources import hashed_table
from holdshort.sources.hashed_table import HashedTable
from holdshort.sources.tables import read_table
from holdshort.sources.versions import VersionedFolder
from holdshort.streaming.model_monitor import ModelMonitor
from tests.helpers import assert_rows, records, get_scan_metrics, make_table
from tests.odd_rows import HOT_KEY_SERVICE, make_flight

N_ROWS = 2_000_000


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hashed"))
    with VersionedFolder(spark, folder).publish() as version:
        HashedTable.store(
            version, spark.range(N_ROWS).selectExpr("id", "-id AS x"), "id", 128
        )
    return HashedTable.open(spark, folder)


def test_fetching_scattered_ids_scans_small_fraction_of_table(spark, large):
    ids_df = spark.range(7, N_ROWS, N_ROWS // 1000)
    result = large.fetch(ids_df.union(ids_df).selectExpr("int(id) AS id"))
    assert_rows(result.rows, [(i, -i) for (i,) in records(ids_df)])
    _, n_read = get_scan_metrics(large.scan(ids_df))
    assert result.n_asked == 1000 and result.share_read < 0.07
    assert n_read / N_ROWS == pytest.approx(result.share_read, rel=0.01)


def test_single_id_lookup_scans_one_file(spark, large):
    n_files, n_read = get_scan_metrics(large.scan(spark.range(1)))
    assert (
        len(large.groups_in_file) > 30
        and n_files == 1
        and n_read <= 2 * large.rows_per_group
    )


def test_fetch_handles_batch_exceeding_slot_limit(
    spark, large, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(hashed_table, "_MAX_LISTED_SLOTS", 2)
    assert_rows(large.fetch(spark.range(-2, 3)).rows, [(0, 0), (1, -1), (2, -2)])


@pytest.mark.parametrize("is_empty", [False, True])
def test_lookup_returns_one_row_per_input_row(spark, tmp_path, is_empty):
    stored_rows = [] if is_empty else [make_flight(row_id=1), {"row_id": 2}]
    store_flights(spark, make_table(spark, "flights", stored_rows), f"{tmp_path}/store")
    requests = [(1, "x"), (1, "x"), (2, "y"), (3, "y"), (None, "z")]
    batch_df = create_local_df(spark, requests, "row_id long, note string").selectExpr(
        "*", "0 AS airline"
    )
    output = look_up_flights(batch_df, f"{tmp_path}/store", f"{tmp_path}/found")
    matches = {} if is_empty else {1: HOT_KEY_SERVICE, 2: [None] * 8}
    expected = [
        (i, note, i in matches, *matches.get(i, [None] * 8)) for i, note in requests
    ]
    assert_rows(output.read("flights"), expected)
    assert records(output.read("report").drop("share_read")) == [(3, len(matches))]


def test_monitor_counts_match_for_dataframe_and_hashed_table(
    spark, flights, data_dir, tmp_path
):
    store_flights(spark, flights, f"{tmp_path}/store")
    store = HashedTable.open(spark, f"{tmp_path}/store")
    monitors = [
        ModelMonitor(table, f"{tmp_path}/{i}")
        for i, table in enumerate([flights, store])
    ]
    for monitor in monitors:
        monitor.take_in(read_table(spark, data_dir, "delay_forecasts"), 0)
    assert monitors[0].read().count() > 0
    assert_rows(monitors[1].read(), records(monitors[0].read()))


def test_filtered_scan_avoids_read_amplification(spark, large, monkeypatch):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    monkeypatch.setattr(hashed_table, "_MAX_LISTED_SLOTS", 2)
    table_bytes = sum(
        file.stat().st_size for file in Path(large.version.path).rglob("*.parquet")
    )
    scan_df = large.scan(spark.range(5000)).filter("id % 2 = 0")
    bytes_before = get_bytes_read()
    assert scan_df.count() == N_ROWS // 2
    assert 0 < get_bytes_read() - bytes_before < 2 * table_bytes
