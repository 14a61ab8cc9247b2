"""A Spark session tuned for these jobs. Results do not depend on any of these settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Limit Python worker memory: each buffers one or two Arrow batches, up to 64 MB each by default.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

SETTINGS = {
    **SMALL_BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The report and streaming jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# File creation dominates the cost of small writes, so spread even small outputs over many tasks.
SMALL_FILE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_override_ref_counts = Counter()
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("jobmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_machine(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all of the session's executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap partition discovery tasks, which default to one per directory."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings that are not explicitly set on the session.

    Settings are reference-counted, so contexts may nest or overlap across threads: the first to
    enter sets a value and the last to exit unsets it.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _overrides_lock:
        acquired_keys = [
            key for key in settings if _override_ref_counts[session_id, key]
        ]
        for key in settings.keys() - acquired_keys:
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, settings[key])
                acquired_keys.append(key)
        _override_ref_counts.update((session_id, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in acquired_keys:
                _override_ref_counts[session_id, key] -= 1
                if not _override_ref_counts[session_id, key]:
                    del _override_ref_counts[session_id, key]
                    spark.conf.unset(key)
