"""Tests that temporary data is deleted from disk as soon as it is no longer needed."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from holdshort.cluster import (
    SHUFFLE_CLEANUP_SETTING,
    checkpoint,
    run_concurrently,
    scratch_tables,
)
from holdshort.sources.files import temporary_folder
from tests.helpers import assert_rows


def list_shuffle_files(spark):
    block_manager = spark._jsc.sc().env().blockManager()
    local_dirs = block_manager.diskBlockManager().localDirsString()
    return {
        file for folder in local_dirs for file in Path(folder).rglob("shuffle_*.data")
    }


def test_materializing_removes_shuffle_files_and_restores_session_config(spark):
    df = spark.range(100).repartition(3)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    files_before = list_shuffle_files(spark)
    with scratch_tables(spark) as materialize:
        stored_dfs = run_concurrently(
            spark, [lambda: checkpoint(df), lambda: materialize(df)]
        )
        deadline = time.monotonic() + 10
        while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert list_shuffle_files(spark) <= files_before
        for stored_df in stored_dfs:
            assert_rows(stored_df, [(i,) for i in range(100)])
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    assert len(df.collect()) == 100 and list_shuffle_files(spark) - files_before


def test_scratch_tables_are_deleted_when_context_exits_with_error(spark):
    with pytest.raises(KeyError), scratch_tables(spark) as materialize:
        paths = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(5)).inputFiles()
        ]
        assert paths and all(path.exists() for path in paths)
        raise KeyError
    assert not any(path.exists() for path in paths)


def test_temporary_folder_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with temporary_folder(spark, str(tmp_path)) as folder:
        Path(folder, "draft").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
