"""Shared storage for intermediate results, with checkpointing, caching and concurrency helpers."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jobmart.session import is_single_machine, listing_settings, preferring

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        sc.setCheckpointDir(configured_dir or _single_machine_folder(spark))
    return sc.getCheckpointDir()


def _single_machine_folder(spark: SparkSession) -> str:
    if not is_single_machine(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="jobmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Checkpoint `rows` to shared storage so that executor loss does not trigger recomputation.

    `settings` are applied as preferred session settings during the computation.
    """
    shared_folder(rows.sparkSession)
    with preferring(rows.sparkSession, settings or {}):
        return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Leaves no files behind, which suits micro-batches."""
    with preferring(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    settings: Mapping[str, str] | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave executors idle.

    Preferred `settings` are applied once for all actions, so no thread mutates the session config.
    """
    shared_settings = {**listing_settings(spark), **(settings or {})}
    with preferring(spark, shared_settings), ThreadPoolExecutor(
        CONCURRENT_JOBS
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
