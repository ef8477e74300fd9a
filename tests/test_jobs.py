"""End-to-end tests for the batch jobs, from the CLI to the published tables."""

import csv
import math

import pytest

from holdshort.cli import main
from holdshort.jobs.load import read_flights
from holdshort.jobs.profile import summarize_profile
from holdshort.jobs.scoring import DelayModel
from holdshort.plans import mining_sql, profile_sql
from holdshort.sources.flight_store import FlightStore
from holdshort.sources.tables import FLIGHT_FIELDS
from holdshort.sources.versions import VersionedFolder
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    records,
    run_sql,
    stop_at_commit,
    make_table,
    write_delivery,
)
from tests.odd_rows import make_flight


@pytest.fixture(scope="module")
def flight_records(data_dir):
    return records(
        run_sql(profile_sql.FINITE_FLIGHTS, data_dir).select(list(FLIGHT_FIELDS))
    )


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory, flight_records):
    """Write the flight history to two CSV files, plus a third file with a truncated line."""
    folder = tmp_path_factory.mktemp("deliveries")
    for file_index in range(2):
        write_delivery(folder / f"{file_index}.csv", [])
        with open(
            folder / f"{file_index}.csv", "a", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(flight_records[file_index::2])
    write_delivery(folder / "broken.csv", ['1,2,3,"cut'])
    return str(folder)


def test_load_is_idempotent_after_interrupted_commit(
    spark, deliveries, flight_records, tmp_path
):
    command = ["load", deliveries, str(tmp_path / "loaded")]
    main(command)
    with pytest.raises(Stopped), stop_at_commit("loaded"):
        main(command)
    main(command)
    version = VersionedFolder(spark, tmp_path / "loaded").latest()
    expected = [
        [None if value in ("", "NA") else value for value in row]
        for row in flight_records
    ]
    assert_rows(version.read("flights").drop("file_name"), expected)
    assert records(version.read("quarantine")) == [
        ("broken.csv", "bad_shape", '1,2,3,"cut')
    ]
    assert version.read("load_report/columns").first().n_rows == len(flight_records)
    assert version.read("load_report/first_rows").count() == 5


def test_read_flights_preserves_row_ids_from_csv_export(spark, tmp_path):
    rows = [
        make_flight(row_id=7, airline='a, "b"'),
        make_flight(row_id=3, airline="", duration=math.nan),
    ]
    flights_df = make_table(
        spark, "flights", [*rows, {"row_id": 5, "dep_time": math.inf}]
    )
    flights_df.write.csv(str(tmp_path / "export"), header=True, escape='"')
    with VersionedFolder(spark, tmp_path / "run").publish() as version:
        assert_rows(
            read_flights(version, str(tmp_path / "export")), records(flights_df)
        )


def test_merge_command_updates_flights_and_encodings(spark, data_dir, tmp_path):
    reports_path, history_path = (
        f"{data_dir}/{name}.parquet" for name in ("flight_reports", "flights")
    )
    main(["merge", reports_path, str(tmp_path), "--start-from", history_path])
    labelled_df = (
        FlightStore(spark, tmp_path / "flights").read().filter("is_delayed IN (0, 1)")
    )
    encodings_df = (
        VersionedFolder(spark, tmp_path / "encodings").latest().read("encodings")
    )
    assert_rows(
        encodings_df.filter("feature = 'airline'").select("category", "n"),
        records(labelled_df.dropna(subset="airline").groupBy("airline").count()),
    )


def test_profile_of_empty_input_lists_all_statistics_as_null(spark, tmp_path):
    write_delivery(tmp_path / "empty.csv", [])
    main(["profile", str(tmp_path / "empty.csv"), str(tmp_path / "report")])
    summary_df = summarize_profile(VersionedFolder(spark, tmp_path / "report").latest())
    assert records(summary_df.select("value")) == [(None,)] * 76


def test_mining_exports_rules_for_best_binning_scheme(
    spark, deliveries, data_dir, tmp_path
):
    main(["rules", deliveries, str(tmp_path)])
    version = VersionedFolder(spark, tmp_path).latest()
    top_lift_sql = f"""
        SELECT scheme, rule, lift FROM ({mining_sql.RULES_BY_SCHEME})
        JOIN ({mining_sql.BINNING_SCHEME_COMPARISON}) USING (scheme)
        WHERE is_best ORDER BY lift DESC, rule_count DESC, rule LIMIT 150"""
    assert_matches_sql(
        version.read("top_lift").select("scheme", "rule", "lift"),
        top_lift_sql,
        data_dir,
    )
    assert version.read("top_lift_Delayed").count() == 6
    (header_only_csv,) = tmp_path.glob("*/top_lift_NotDelayed/*.csv")
    assert (
        header_only_csv.read_text()
        == "rank,rule,rule_count,support,confidence,coverage,lift\n"
    )


def test_classify_on_csv_publishes_report_and_usable_model(
    spark, deliveries, data_dir, tmp_path
):
    run_dir = str(tmp_path / "run")
    scores_dir = str(tmp_path / "scores")
    main(
        [
            "classify",
            deliveries,
            run_dir,
            "--models",
            "decision_tree",
            "naive_bayes",
            "--balance",
        ]
    )
    report = VersionedFolder(spark, run_dir).latest()
    expected = {
        "load_report/columns",
        "extreme_routes",
        "delay_rates",
        "selected_features",
    }
    expected |= {f"decision_tree/{name}" for name in ("winner", "nodes", "roc_curve")}
    assert expected <= set(report.tables)
    assert report.read("most_important_features").count() == 15
    assert [auc > 0.6 for (auc,) in records(report.read("metrics").select("auc"))] == [
        True,
        True,
    ]
    root = report.read("decision_tree/nodes").filter("node_id = 1").first()
    assert root.n_on_time == root.n_delayed

    schedule_path = f"{data_dir}/scheduled_flights.parquet"
    main(
        [
            "score",
            schedule_path,
            scores_dir,
            "--model-folder",
            run_dir,
            "--model",
            "decision_tree",
        ]
    )
    scores_df = VersionedFolder(spark, scores_dir).latest().read("scores")
    assert (
        scores_df.filter("score BETWEEN 0 AND 1").count()
        == spark.read.parquet(schedule_path).count()
    )


def test_classify_supports_by_header_and_refit_per_fold(
    spark, deliveries, flights, tmp_path
):
    options = [
        "--models",
        "naive_bayes",
        "--by-header",
        "--refit-per-fold",
        "--smoothing",
        "0.02",
    ]
    main(["classify", deliveries, str(tmp_path), *options])
    metrics = (
        VersionedFolder(spark, tmp_path).latest().read("naive_bayes/metrics").first()
    )
    assert (
        metrics.n == flights.filter("is_delayed IN (0, 1)").count()
        and metrics.auc > 0.55
    )
    scores_df = DelayModel.load(spark, str(tmp_path)).score(flights, "row_id")
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == flights.count()


def test_one_hot_tree_scores_unseen_airlines(spark, tmp_path):
    label_by_airline = {"A": 0, "B": 0, "late": 1}
    history = [
        make_flight(row_id=i, airline=airline, is_delayed=label_by_airline[airline])
        for i, airline in enumerate([*label_by_airline] * 10)
    ]
    source_dir = str(tmp_path / "flights")
    run_dir = str(tmp_path / "run")
    make_table(spark, "flights", history).write.parquet(source_dir)
    main(["one-hot-tree", source_dir, run_dir])
    report = VersionedFolder(spark, run_dir).latest()
    importances_df = report.read("one_hot_tree/importances")
    assert_rows(importances_df.filter("importance > 0"), [("airline_late", 1.0)])
    assert_rows(
        report.read("one_hot_tree/nodes").drop("depth", "gini"),
        [
            (1, "airline_late", 0.5, 20, 10),
            (2, None, None, 20, 0),
            (3, None, None, 0, 10),
        ],
    )
    new_flights = [
        make_flight(schedule_id=i, airline=name)
        for i, name in enumerate(["late", "new", None])
    ]
    schedule_df = make_table(spark, "scheduled_flights", new_flights)
    scores_df = DelayModel.load(spark, run_dir).score(schedule_df, "schedule_id")
    assert_rows(scores_df, [(0, 1.0, 1), (1, 0.0, 0), (2, 0.0, 0)])
