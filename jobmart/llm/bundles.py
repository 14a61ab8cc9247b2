"""Look up every word or window in a corpus-wide table without exploding them into rows.

Documents are grouped into bundles of a few megabytes, and the table is hash-partitioned into
shards. Each bundle sends its distinct keys in one message per shard, and a cogroup joins the
responses back to it. As with partial aggregation, even a hot key reaches its shard only once per
bundle. Spark shuffles the texts once, regardless of how often the bundles are read.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.llm.arrays import find_run_starts, split_text_batches
from jobmart.llm.corpus import get_shuffle_partitions, measure_text_bytes, select_texts

BUNDLE_BYTES = 8 << 20

MESSAGE_SCHEMA = pa.schema(
    {"sender": pa.int32(), "receiver": pa.int32(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class Bundles:
    """`rows` with a `bundle` ID in [0, `count`). The shard count equals the bundle count."""

    rows: DataFrame
    count: int

    def ask(self, build_requests: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply `build_requests` to each bundle and return the resulting messages."""
        by_bundle = self.rows.groupBy("bundle")
        # Wrap in a plain lambda because Spark inspects the signature to decide what to pass.
        return by_bundle.applyInArrow(
            lambda bundle: build_requests(bundle), from_arrow_schema(MESSAGE_SCHEMA)
        )

    def receive(
        self,
        messages: DataFrame,
        handler: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply `handler` to each bundle and the messages addressed to it, if any."""
        cogrouped = self.rows.groupBy("bundle").cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda bundle, responses: handler(bundle, responses),
            from_arrow_schema(schema),
        )


def reply_to_messages(
    messages: DataFrame, handler: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `handler` to each shard's incoming messages and return the responses."""
    by_shard = messages.groupBy("receiver")
    return by_shard.applyInArrow(
        lambda requests: handler(requests), from_arrow_schema(MESSAGE_SCHEMA)
    )


def compute_bundle_count(
    spark: SparkSession, total_bytes: int, bundle_bytes: int = BUNDLE_BYTES
) -> int:
    """Return the bundle count for the target size, with at least one per shuffle partition."""
    return max(math.ceil(total_bytes / bundle_bytes), get_shuffle_partitions(spark))


def bundle_texts(docs: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> Bundles:
    """Distribute documents evenly across bundles, compressing their texts for the shuffle.

    Duplicate rows are spread across bundles. The assignment depends on a partition's rows but not
    on their order, so it is deterministic across task retries.
    """
    num_bundles = compute_bundle_count(
        docs.sparkSession, measure_text_bytes(docs), bundle_bytes
    )

    def assign_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        partition_id = TaskContext.get().partitionId()
        hash_counts = Counter()
        for batch in split_text_batches(batches):
            bundle_ids = []
            for row_hash in batch["row_hash"].to_pylist():
                hash_counts[row_hash] += 1
                bundle_ids.append(
                    hash((row_hash, partition_id, hash_counts[row_hash])) % num_bundles
                )
            compressed = [
                compress(text) for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            columns = [
                pa.array(bundle_ids, pa.int32()),
                batch["doc_id"],
                pa.array(compressed),
            ]
            yield pa.record_batch(columns, ["bundle", "doc_id", "packed"])

    hashed = select_texts(docs).withColumn("row_hash", xxhash64("doc_id", "text"))
    return Bundles(
        hashed.mapInArrow(assign_bundles, "bundle int, doc_id long, packed binary"),
        num_bundles,
    )


def iter_bundle_texts(bundle: pa.Table) -> Iterator[bytes]:
    """Iterate over the decompressed UTF-8 texts of a bundle created by `bundle_texts`."""
    return map(zstandard.ZstdDecompressor().decompress, bundle["packed"].to_pylist())


def get_group_id(group: pa.Table) -> int:
    """Return the ID of a bundle, or of the shard that received a group of messages."""
    return group["bundle" if "bundle" in group.column_names else "receiver"][0].as_py()


def build_messages(
    sender: int, receivers: Sequence[int], payloads: Sequence[bytes]
) -> pa.Table:
    """Build one message per receiver."""
    return pa.table(
        [np.full(len(receivers), sender), receivers, payloads], schema=MESSAGE_SCHEMA
    )


def scatter(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialize fixed-size records into one message per receiver, preserving their order."""
    order = np.argsort(receivers, kind="stable")
    starts = find_run_starts(receivers[order])
    payloads = [chunk.tobytes() for chunk in np.split(records[order], starts)[1:]]
    return build_messages(sender, receivers[order[starts]], payloads)


def gather(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages created by `scatter` into senders and records, sorted by sender."""
    messages = messages.sort_by("sender")
    payloads = messages["payload"].to_pylist()
    counts = (
        np.array([len(payload) for payload in payloads], np.int64)
        // np.dtype(dtype).itemsize
    )
    return np.repeat(messages["sender"].to_numpy(), counts), np.frombuffer(
        b"".join(payloads), dtype
    )
