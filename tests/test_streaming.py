"""Tests that interrupt each stream just before it commits its second batch, then restart it."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from holdshort.jobs.scoring import DelayModel, train_model
from holdshort.streaming.csv_ingest import CsvIngest
from holdshort.streaming.delay_scoring import DelayScoring
from holdshort.streaming.hourly_rates import HourlyDelayRates
from holdshort.streaming.model_monitor import ModelMonitor
from holdshort.streaming.route_profile import LiveRouteProfile
from tests.helpers import (
    assert_rows,
    records,
    stop_at_commit,
    make_table,
    write_delivery,
)
from tests.odd_rows import NOON, make_flight, report

DAY = NOON.date()
LONG_AGO = NOON - timedelta(days=400)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def land(spark, inbox):
    return (
        lambda name, rows: make_table(spark, name, rows)
        .write.mode("append")
        .parquet(str(inbox))
    )


def run(job, input_dir):
    job.start(str(input_dir)).awaitTermination()


def run_with_interruptions(job, input_dir, table_name):
    """Interrupt the job twice, then run it to completion.

    The first failure occurs before the batch is committed to `table_name`. The second occurs
    after that commit, but before Spark records it in the checkpoint.
    """
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
        table_name
    ):
        run(job, input_dir)
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
        table_name, after=True
    ):
        run(job, input_dir)
    run(job, input_dir)


def test_csv_files_are_ingested_exactly_once(spark, inbox, output):
    job = CsvIngest(spark, output)
    # Synthetic lines; the last two are deliberately malformed.
    lines = [
        "1,2,3,A,B,C,4,1",
        "1,2,3,A,B,C,4,1",
        "1,NA,3,A,B,C,4,0",
        "cut,off",
        "x,2,3,A,B,C,4,1",
    ]
    write_delivery(inbox / "first.csv", lines)
    write_delivery(inbox / "only_header.csv", [])
    run(job, inbox)
    write_delivery(inbox / "second.csv", lines[:1])
    run_with_interruptions(job, inbox, "batches")
    assert_rows(
        job.read(), [("first.csv", 3, 1, 1, 1, 2), ("second.csv", 1, 0, 0, 0, 1)]
    )
    assert job.flights().count() == 4
    assert_rows(job.quarantine().select("raw_text"), zip(lines[3:]))


def test_hourly_rates_deduplicate_reports_and_include_late_data(
    spark, inbox, output, land
):
    job = HourlyDelayRates(spark, output)
    delayed = report(1, is_delayed=1)
    excluded = [
        report(7, is_correction=True),
        report(8, is_delayed=2),
        report(9, departed_at=None),
    ]
    land("flight_reports", [delayed] * 50 + excluded)
    run(job, inbox)
    land("flight_reports", [delayed, report(2), report(3, departed_at=LONG_AGO)])
    run_with_interruptions(job, inbox, "hourly_rates")
    assert_rows(
        job.read(),
        [(DAY, 12, "HW4", 2, 1, 0.5), (LONG_AGO.date(), 12, "HW4", 1, 0, 0.0)],
    )


def test_corrections_move_flights_between_routes(spark, inbox, output, land):
    job = LiveRouteProfile(spark, output)
    land(
        "flight_reports",
        [
            report(1, row_id=1, airport_to="GONE"),
            report(2, row_id=2, duration=1e300),
            report(3, row_id=3, duration=0.1, is_delayed=1),
            report(4, row_id=4, airport_to="VAGUE", duration=math.nan),
        ],
    )
    run(job, inbox)
    land(
        "flight_reports",
        [
            report(5, row_id=1, duration=0.2),
            report(6, row_id=2, is_delayed=None),
            report(7, row_id=3, reported_at=LONG_AGO, airport_to="STALE"),
        ],
    )
    run_with_interruptions(job, inbox, "routes")
    expected = [("XANO_QALI", 2, 0.5, 0.15, 360.0), ("XANO_VAGUE", 1, 0.0, None, 360.0)]
    assert_rows(job.read(), expected)


def test_streaming_scores_match_batch_scores(
    spark, flights, inbox, output, land, tmp_path
):
    model_folder = str(tmp_path / "model")
    train_model(spark, flights, model_folder, "naive_bayes")
    schedule = [
        make_flight(schedule_id=1, departs_at=NOON),
        make_flight(schedule_id=2, departs_at=None),
        make_flight(schedule_id=3, departs_at=NOON, airport_from=None),
        make_flight(schedule_id=4, departs_at=NOON, airline="new", dep_time=1300.0),
    ]
    job = DelayScoring(spark, model_folder, output)
    land("scheduled_flights", schedule[:2])
    run(job, inbox)
    land("scheduled_flights", schedule[2:])
    run_with_interruptions(job, inbox, "expected_delays")

    batch_df = make_table(spark, "scheduled_flights", schedule)
    scores = sorted(
        records(DelayModel.load(spark, model_folder).score(batch_df, "schedule_id"))
    )
    assert_rows(job.scores().select("schedule_id", "score", "prediction"), scores)
    _, expected_delays, n_predicted = map(sum, zip(scores[0], scores[3]))
    assert_rows(job.read(), [(DAY, "XANO", 2, n_predicted, expected_delays)])


def test_monitor_counts_duplicate_and_late_forecasts(spark, inbox, output, land):
    def make_forecast(row_id, prediction, time=NOON):
        return {
            "row_id": row_id,
            "model_name": "m",
            "issued_at": time,
            "prediction": prediction,
        }

    outcomes = [make_flight(row_id=label, is_delayed=label) for label in (0, 1, 2)]
    job = ModelMonitor(make_table(spark, "flights", outcomes), output)
    excluded = [
        make_forecast(2, 1),
        make_forecast(99, 1),
        make_forecast(1, -1),
        make_forecast(1, 1, None),
    ]
    land("delay_forecasts", [make_forecast(1, 1), make_forecast(1, 1), *excluded])
    run(job, inbox)
    land(
        "delay_forecasts",
        [make_forecast(0, 1), make_forecast(0, 0), make_forecast(1, 0, LONG_AGO)],
    )
    run_with_interruptions(job, inbox, "daily_metrics")
    assert_rows(
        job.read(),
        [
            ("m", DAY, 1, 1, 0, 2, 0.75, 11 / 15),
            ("m", LONG_AGO.date(), 0, 0, 1, 0, 0.0, 0.0),
        ],
    )
