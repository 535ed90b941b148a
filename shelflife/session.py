"""Spark session defaults and scratch storage shared by all executors."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelflife.sources.files import ManagedFolders, write_new_file

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Multi-day runs reuse more generated stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Two streams keep a state row per product, which is too much to hold on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shelflife",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session. Without ``local_cores``, the master and resource sizing are left to ``spark-submit``.

    Both ``settings`` and ``spark-submit`` configuration take precedence over :data:`SESSION_DEFAULTS`.
    """
    local_conf = {
        "spark.master": f"local[{local_cores}]",
        "spark.sql.shuffle.partitions": str(local_cores),
        # Opening a local file is nearly free, so files of a few megabytes are still worth splitting.
        "spark.sql.files.openCostInBytes": "512k",
    }
    overrides = (local_conf if local_cores else {}) | dict(settings or {})
    # The spark-submit configuration is only visible once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides.items()))
    defaults = {
        key: value
        for key, value in SESSION_DEFAULTS.items()
        if not SparkConf().contains(key)
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | overrides)
        .getOrCreate()
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently on independent ``items`` to improve cluster utilization."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap the job separately for each item so that threads do not share Spark local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelflife-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root."""
    parent = _temporary_root.get() or f"{get_shared_root(spark).rstrip('/')}/shelflife"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under a temporary directory that is deleted on exit."""
    managed_folders = ManagedFolders(spark)
    scratch_dir = new_scratch_path(spark, "job")
    managed_folders.create(scratch_dir)
    token = _temporary_root.set(scratch_dir)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        managed_folders.remove_own([scratch_dir])


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so that executors can import it without installing it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    archive_name = f"{package_dir.name}-modules.zip"
    if any(path.endswith(f"/{archive_name}") for path in sc.listFiles):
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Avoid a temporary directory: executors added later also fetch the archive from this path.
    path = f"{get_shared_root(spark).rstrip('/')}/shelflife/modules-{uuid.uuid4().hex}/{archive_name}"
    write_new_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to allow column pruning and join planning based on actual size."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
