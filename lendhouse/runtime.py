"""Helpers for scratch storage, lineage truncation and concurrent Spark actions."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendhouse.sources.paths import ManagedFolder, StoragePath

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_SESSION_SETTINGS_LOCK = threading.Lock()
_MATERIALIZED: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder accessible to all executors. It is removed when the application exits."""
    return str(_create_managed_folder(spark, label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder that is removed when the context exits."""
    folder = _create_managed_folder(spark, label)
    try:
        yield str(folder)
    finally:
        folder.remove()


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(
        StoragePath(spark, _shared_root(spark)), f"lendhouse-{label}"
    )
    folder.remove_at_exit()
    return folder


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, passing `options` to the Parquet writer.

    The result survives executor loss, has a truncated lineage and gives the optimizer accurate size statistics.
    """
    folder = _create_managed_folder(rows.sparkSession, "step")
    rows.write.options(**options).parquet(f"{folder}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/rows"
    )
    _MATERIALIZED[materialized_df] = folder
    return materialized_df


def discard(materialized_df: DataFrame) -> None:
    """Delete the scratch table backing a result of `materialize`. The DataFrame must not be read afterwards."""
    _MATERIALIZED.pop(materialized_df).remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the context finishes, without waiting for garbage collection.

    Use this for results that are written or collected once. Re-evaluating a DataFrame repeats its shuffles.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost cache blocks are recomputed."""
    _persist_in_sized_partitions(rows)
    try:
        yield rows
    finally:
        rows.unpersist()


def _persist_in_sized_partitions(rows: DataFrame) -> None:
    """Persist with AQE partition coalescing. By default a cache keeps every shuffle partition, causing small files."""
    conf = rows.sparkSession.conf
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with _SESSION_SETTINGS_LOCK:
        previous_value = conf.get(conf_key)
        conf.set(conf_key, "true")
        try:
            rows.persist()
        finally:
            conf.set(conf_key, previous_value)


def current_stream_id(spark: SparkSession) -> str | None:
    """Return the streaming query ID when inside a micro-batch. The ID is stable for the lifetime of the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
