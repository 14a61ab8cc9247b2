"""Shared streaming utilities: checkpointing, triggers and an idempotent sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobmart.operators.dedup import keep_first_per_key
from jobmart.session import SMALL_BATCH_SETTINGS, preferring
from jobmart.sources.files import write_files
from jobmart.sources.versions import compact_versions, new_version, read_versions
from jobmart.workspace import cached

# Without a watermark, state outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and a reader for the output table.

    Spark commits a batch to the checkpoint in `OUTPUT/progress` only after `store_batch` returns,
    and replays uncommitted batches after a failure, so every `store_batch` must be idempotent.
    """

    rows: DataFrame
    output: str
    store_batch: Callable[[DataFrame], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. "5 minutes"), or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.foreachBatch(lambda batch_df, _: self.store_batch(batch_df))
        with preferring(self.rows.sparkSession, _STATE_SETTINGS | SMALL_BATCH_SETTINGS):
            return writer.start(checkpointLocation=f"{self.output}/progress")

    def catch_up(self) -> DataFrame:
        """Process all data available since the last checkpoint and return the output table."""
        self.start().awaitTermination()
        return self.read()


def materialize_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], output: str
) -> StreamJob:
    """Materialize a streaming aggregate as a versioned table.

    Each micro-batch writes only its updated rows; reads return the latest version of each key.
    """
    spark = aggregate_df.sparkSession
    table_dir = f"{output}/table"

    def read_latest(paths: Sequence[str] | None = None) -> DataFrame:
        versions_df = read_versions(spark, table_dir, aggregate_df.schema, paths=paths)
        return keep_first_per_key(versions_df, keys, ["-version"]).drop("version")

    def store_batch(batch_df: DataFrame) -> None:
        with cached(batch_df), new_version(spark, table_dir) as path:
            if batch_df.count():
                write_files(batch_df.hint("rebalance"), path)
        compact_versions(
            spark, table_dir, lambda paths, path: write_files(read_latest(paths), path)
        )

    return StreamJob(
        aggregate_df, output, store_batch, read_latest, output_mode="update"
    )
