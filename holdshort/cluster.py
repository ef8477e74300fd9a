"""Cluster utilities for shared scratch space, checkpointing and parallelism."""

import math
import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdshort.sources.files import temporary_folder

# Materializes a DataFrame and returns one that can be reused without recomputation.
MaterializeFn = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_ACTIONS = 10
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCRATCH_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}

_folder_lock = threading.Lock()
_settings_lock = threading.Lock()
_steps_under_way, _settings_before = Counter(), {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Uses `spark.checkpoint.dir`, or else the SparkContext's checkpoint directory. If neither is
    set, a local session falls back to a temporary directory and any other raises RuntimeError.
    """
    sc = spark.sparkContext
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder shared by all executors."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="holdshort-")
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Concurrent callers must use the same value.

    Overrides are reference-counted: the original value is restored when the last context exits.
    """
    with _settings_lock:
        if not _steps_under_way[spark, name]:
            _settings_before[spark, name] = spark.conf.get(name)
            spark.conf.set(name, value)
        _steps_under_way[spark, name] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _steps_under_way[spark, name] -= 1
            if not _steps_under_way[spark, name]:
                del _steps_under_way[spark, name]
                spark.conf.set(name, _settings_before.pop((spark, name)))


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    return held_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    # A DataFrame captures the shuffle cleanup config when it is created.
    with _enable_shuffle_cleanup(rows.sparkSession):
        df_with_cleanup = rows.select("*")
    return df_with_cleanup.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames as temporary Parquet tables in shared storage.

    Columnar compression makes them smaller than checkpoints and cheaper to read selectively.
    They are deleted when the context exits, so write anything needed afterwards elsewhere.
    """
    with temporary_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            with _enable_shuffle_cleanup(spark):
                rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize


def task_count(spark: SparkSession, n_rows: int = 0, rows_per_task: int = 1) -> int:
    """Return the task count for `rows_per_task`, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_rows / rows_per_task / cores))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores, shuffling only if it has too few partitions."""
    n_tasks = task_count(df.sparkSession)
    return df.repartition(n_tasks) if df.rdd.getNumPartitions() < n_tasks / 2 else df


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a small dataset, which Spark reads without Python tasks."""
    struct = StructType.fromDDL(schema)
    records = list(records)
    columns = {
        name: [record[i] for record in records] for i, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
