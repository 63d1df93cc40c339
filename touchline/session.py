"""Spark session setup and shared scratch storage for intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh overflows the default codegen cache, and streaming jobs run it repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams accept arbitrarily late data, so their state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_step_folders: ContextVar[list[str]] = ContextVar("step_folders")
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("touchline").config(
        map=_DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM and share its files and memory."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `spark.checkpoint.dir` that all executors can access."""
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_folder = tempfile.mkdtemp(prefix="touchline-")
        spark.sparkContext.setCheckpointDir(shared_folder)
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder.rstrip('/')}/touchline-{app_id}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the task count for small but compute-heavy inputs that Spark would coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        package_path = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_path.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_path.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'library')}.zip"
        HadoopFileSystem(spark).write_bytes(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read the result back.

    This truncates lineage, and the result survives executor loss. Parquet gives each reader column
    pruning and lets Spark choose broadcast joins from the actual size rather than an estimate.
    The `partition_by` columns come last in the schema, and filters on them prune partitions.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    _step_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `materialize` created within this context."""
    created_folders: list[str] = []
    token = _step_folders.set(created_folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        fs = HadoopFileSystem(spark)
        for folder in created_folders:
            fs.remove(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
