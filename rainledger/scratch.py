"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.files import ManagedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_process_temp_dir_lock = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{get_process_temp_dir()}"


def get_process_temp_dir() -> str:
    """Return a local temporary directory that is deleted when the Python process exits."""
    with _process_temp_dir_lock:
        return _create_process_temp_dir().name


@cache
def _create_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rainledger-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active :func:`scratch_scope`, or else the shared root."""
    return (
        f"{_scope.get() or shared_root(spark)}/rainledger-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads it back.

    The table survives executor loss and truncates lineage. Unlike a checkpoint, it also has
    accurate size statistics, which Spark uses to plan broadcasts, and supports column pruning.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(df: DataFrame, path: str | None = None) -> DataFrame:
    """Call :func:`materialize` on a large step of a long job, then free its shuffle files.

    Spark deletes shuffle files only after their plan is garbage collected, and a driver that
    mostly waits for its executors may go half an hour without running GC.
    """
    materialized_df = materialize(df, path)
    df.sparkSession._jvm.System.gc()
    return materialized_df


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Each step inherits the caller's job group and scratch scope. Errors are raised only after all
    steps have finished.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a dedicated directory and delete it on exit.

    DataFrames that were materialized inside the block cannot be used outside it.
    """
    scratch_dir = ManagedFolder(spark, shared_root(spark), "rainledger-scratch")
    token = _scope.set(str(scratch_dir))
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()
