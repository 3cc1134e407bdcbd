"""Spark session setup and tuning defaults for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late events are never dropped, so streaming state is retained indefinitely and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Batch writes bypass the catalog, so a cached file listing would miss new files.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Every micro-batch reuses the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Session config key for the target task size. Steps with a known row count add tasks rather than exceed it.
ROWS_PER_TASK_SETTING = "spark.lendhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
_MIN_TASK_ROWS = 50_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS` and any `overrides`. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("lendhouse").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows per sort or aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return enough tasks to average at most `rows_per_task` rows each, using all cores if there is enough data."""
    return max(
        -(-row_count // rows_per_task(spark)),
        min(row_count // _MIN_TASK_ROWS, spark.sparkContext.defaultParallelism),
        1,
    )
