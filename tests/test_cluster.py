from types import SimpleNamespace

import pytest

from holdshort.cluster import run_concurrently, get_checkpoint_dir


def make_stub_session(master, checkpoint_dir=None):
    """Build a minimal SparkSession stub that records `setCheckpointDir` calls in `chosen`."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.checkpoint.dir": checkpoint_dir},
        chosen=recorded_dirs,
    )


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///scratch")
    assert get_checkpoint_dir(session) == "hdfs:///scratch"
    assert session.chosen == ["hdfs:///scratch"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master))


def test_local_session_gets_default_checkpoint_dir():
    session = make_stub_session("local[2]")
    assert [get_checkpoint_dir(session)] == session.chosen


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
