"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.files import Location

T = TypeVar("T")

# None of these settings affects results, so the library also works in a session without them.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing call sites and rendering full plans make query planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # The JVM does not JIT-compile methods above this size, so prefer several smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates more classes than the default cache holds, and streams should share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # 1 MB of Parquet holds about 100,000 order lines, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
}

# Tasks read whole row groups, so row groups must be small for a large file to split finely.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "500000"}

_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
# Order lines take about 15x more space in a sort than in Parquet.
_SORTED_SPLIT_BYTES = 16 * 1024 * 1024

_COALESCE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
# A hash table cannot spill, and is several times larger than the same rows in a shuffle file.
_HASH_JOIN_PARTITION_BYTES = 8 * 1024 * 1024

_scratch_folders: dict[tuple[str, str], Location] = {}
_scratch_folder_lock = threading.Lock()
_scoped_folder: ContextVar[Location | None] = ContextVar("scoped_folder", default=None)
_active_split_overrides: dict[SparkSession, tuple[int, str | None]] = {}
_split_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("smeltery")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size so that each task can sort in memory.

    Contexts may overlap across threads. The last one to exit restores the original split size.
    """
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    max_bytes = int(
        spark.conf.get("spark.smeltery.sort.splitBytes", str(_SORTED_SPLIT_BYTES))
    )
    with _split_lock:
        ref_count, original_size = _active_split_overrides.get(spark) or (
            0,
            spark.conf.get(_SPLIT_SIZE_SETTING, None),
        )
        current_bytes = java_utils.byteStringAsBytes(
            spark.conf.get(_SPLIT_SIZE_SETTING)
        )
        spark.conf.set(_SPLIT_SIZE_SETTING, min(current_bytes, max_bytes))
        _active_split_overrides[spark] = ref_count + 1, original_size
    try:
        yield
    finally:
        with _split_lock:
            ref_count, original_size = _active_split_overrides.pop(spark)
            if ref_count > 1:
                _active_split_overrides[spark] = ref_count - 1, original_size
            elif original_size is None:
                spark.conf.unset(_SPLIT_SIZE_SETTING)
            else:
                spark.conf.set(_SPLIT_SIZE_SETTING, original_size)


def with_hash_joins(spark: SparkSession) -> SparkSession:
    """Return a clone of the session that prefers shuffled hash joins to sort-merge joins.

    Spark picks each join strategy from runtime shuffle statistics. It still broadcasts a small
    table, uses a hash join only if every build-side partition is small, and otherwise falls back
    to sort-merge. The clone inherits the session's settings, functions and temporary views, and
    changes to it do not affect the original.
    """
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    max_bytes = int(
        spark.conf.get(
            "spark.smeltery.hashJoin.maxBytes", str(_HASH_JOIN_PARTITION_BYTES)
        )
    )
    current_bytes = java_utils.byteStringAsBytes(spark.conf.get(_COALESCE_SETTING))
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(_HASH_JOIN_SETTING, max_bytes)
    # AQE never picks a hash join if the advisory partition size exceeds the threshold.
    session.conf.set(_COALESCE_SETTING, min(current_bytes, max_bytes))
    return session


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that every executor can access.

    The path is inside this application's folder under ``spark.checkpoint.dir``. It is deleted
    when the application exits, or earlier by an enclosing ``scratch_scope``.
    """
    return (
        f"{_scoped_folder.get() or scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they don't accumulate in long runs."""
    with scratch_folder(spark).temporary_folder("scope") as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def scratch_folder(spark: SparkSession) -> Location:
    """Get or create this application's scratch folder, which is deleted on application exit."""
    with _scratch_folder_lock:
        checkpoint_dir = _checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _scratch_folders:
            _scratch_folders[key] = Location(
                spark, checkpoint_dir
            ).new_folder_until_exit("smeltery")
        return _scratch_folders[key]


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back in ``reader`` (default: their session).

    This truncates the lineage in a way that tolerates executor loss.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_only(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_df`` and delete its intermediate results."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def started(
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions concurrently, so small jobs don't leave the cluster idle.

    Yields their futures. Jobs still running when the context exits are cancelled.
    """
    tag = f"smeltery-{uuid.uuid4().hex}"

    def run_with_tag(task: Callable[[], T]) -> T:
        spark.sparkContext.addJobTag(tag)
        return task()

    tasks = list(tasks)
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_with_tag), task
            )
            for task in tasks
        ]
        try:
            yield futures
        finally:
            while not all(future.done() for future in futures):
                spark.sparkContext.cancelJobsWithTag(tag)
                wait(futures, timeout=0.2)


def in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first failure cancels the remaining jobs.
    """
    with started(spark, tasks) as futures:
        results = {future: future.result() for future in as_completed(futures)}
        return [results[future] for future in futures]
