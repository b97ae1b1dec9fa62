"""SparkSession setup tuned for these jobs. The settings affect performance only, not results."""

from __future__ import annotations

import shutil
import threading
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rainledger.scratch import get_process_temp_dir

SETTINGS = {
    # Settlement passes and micro-batches reuse a few hundred generated classes. The default cache
    # size of 100 causes thrashing, so each class is recompiled and warmed up again every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Appended batches are small files. At the default open cost of 4 MB, a task would read only 32.
    "spark.sql.files.openCostInBytes": "256k",
}

_ship_package_lock = threading.Lock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of ``SETTINGS``."""
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it without installing it."""
    with _ship_package_lock:
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    # A package loaded from an archive was passed with --py-files, so executors already have it.
    if package_dir.is_dir():
        archive_base = (
            f"{get_process_temp_dir()}/{package_dir.name}-{context.applicationId}"
        )
        context.addPyFile(
            shutil.make_archive(
                archive_base, "zip", package_dir.parent, package_dir.name
            )
        )
