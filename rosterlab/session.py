"""Spark session configuration, and the task-size and broadcast limits used to plan jobs."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_TASK_ROWS = "spark.rosterlab.maxRowsPerTask"
MAX_BROADCAST_BYTES = "spark.rosterlab.maxBroadcastBytes"

# Partitions below this fraction of `get_max_task_rows` do not justify a separate task.
_MIN_TASK_FRACTION = 1 / 16

_JOB_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition fits this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # 1 MB of a feed is about 200,000 rows, enough to justify a task if a core is idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Reports are usually empty, so previews should not start by scanning a single partition.
    "spark.sql.limit.initialNumPartitions": "32",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The Spark UI is disabled, so skip the verbose plan description generated after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("rosterlab")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**_SESSION_SETTINGS, **(config or {})}).getOrCreate()
    )


def configure_session(
    spark: SparkSession, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the SQL settings the jobs rely on, without overriding values that are already set."""
    for key, value in {**_JOB_SETTINGS, **(extra_config or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task may process. Larger groups are split."""
    return int(spark.conf.get(MAX_TASK_ROWS, "500000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which applies to a table's measured, uncompressed size."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose the number of shuffle partitions for `n_rows`.

    Uses the session setting unless the resulting partitions would be too large or too small.
    """
    min_partitions = n_rows / get_max_task_rows(spark)
    preferred_partitions = min(
        get_shuffle_partitions(spark), min_partitions / _MIN_TASK_FRACTION
    )
    return math.ceil(max(min_partitions, preferred_partitions, 1))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
