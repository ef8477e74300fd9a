"""End-to-end tests for CLI commands, from input files to published reports."""

import pytest

from holdshort.cli import main
from holdshort.jobs.scoring import DelayModel
from holdshort.sources.versions import VersionedFolder
from tests.helpers import assert_rows, records, make_table
from tests.odd_rows import make_flight


@pytest.fixture
def run(spark, tmp_path):
    """Run a command with an output folder named after it and return the published version."""

    def run_command(command, source, *options):
        main([command, str(source), f"{tmp_path}/{command}", *options])
        return VersionedFolder(spark, tmp_path / command).latest()

    return run_command


@pytest.fixture
def parcels(tmp_path):
    """Write a synthetic CSV file in which parcels in the top weight quartile are late."""
    lines = [f"{i},{i},{-2 * i},{'ab'[i % 2]},{int(i >= 30)}" for i in range(40)]
    (tmp_path / "parcels.csv").write_text(
        "\n".join(["row_id,weight,rest,depot,late", *lines])
    )
    return tmp_path / "parcels.csv"


def test_wide_rules_and_components_accept_csv_without_schema(run, parcels):
    options = "--label", "late", "--ignore", "row_id", "rest", "--length", "2"
    rules_df = run("wide-rules", parcels, *options).read("top_lift_1")
    assert records(rules_df.select("rule", "lift")) == [
        ("{weight=Q4} => {late=1}", 4.0)
    ]
    components_df = run("components", parcels, "--ignore", "row_id", "late").read(
        "components"
    )
    assert_rows(
        components_df.select("component", "variance_share"), [(1, 1.0), (2, 0.0)]
    )


def test_stores_flights_and_looks_up_ids_from_csv(spark, run, parcels, tmp_path):
    make_table(spark, "flights", [make_flight(row_id=7)]).write.parquet(
        f"{tmp_path}/flights"
    )
    run("store", tmp_path / "flights")
    output = run("look-up", parcels, "--store", f"{tmp_path}/store")
    assert records(output.read("report")) == [(40, 1, 1.0)]
    assert_rows(
        output.read("flights").filter("found").select("depot", "airline"),
        [("b", "HW4")],
    )


def test_training_commands_apply_tree_and_network_options(spark, run, tmp_path):
    history = [
        make_flight(row_id=i, duration=i, is_delayed=int(100 < i < 131))
        for i in range(400)
    ]
    make_table(spark, "flights", history).write.parquet(f"{tmp_path}/flights")
    tree = run("one-hot-tree", tmp_path / "flights", "--exact", "--max-bins", "16")
    assert_rows(
        tree.read("one_hot_tree/nodes").select("threshold").dropna(),
        [(100.5,), (130.5,)],
    )
    network = run(
        "train-network", tmp_path / "flights", "--hidden", "3", "2", "--passes", "2"
    )
    assert network.read("weights").count() == 9 * 3 + 4 * 2 + 3
    (saved_setting,) = DelayModel.load(
        spark, f"{tmp_path}/train-network"
    ).classifier.settings
    assert saved_setting.max_passes == 2
