"""Spark session setup and cluster utilities shared by all operators."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression dominates planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the library defaults; if ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tabmill").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    with _setup_lock:
        shared_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if shared_dir:
            return shared_dir
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabmill-"))
        return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tabmill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def compute_task_count(
    spark: SparkSession, row_count: float, rows_per_task: int
) -> int:
    """Return a task count that fills every slot without exceeding ``rows_per_task``."""
    return max(get_task_slots(spark), math.ceil(row_count / rows_per_task))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            staging_dir = (
                Path(SparkFiles.getRootDirectory()) / f"staging-{uuid.uuid4().hex}"
            )
            staging_dir.mkdir()
            zip_path = staging_dir / f"{package_dir.name}-tasks.zip"
            with zipfile.ZipFile(zip_path, "w") as zf:
                for module in sorted(package_dir.rglob("*.py")):
                    zf.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            sc.addPyFile(str(zip_path))
        _contexts_with_package.add(sc)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
