"""Exact deduplication against a persistent index of text digests, using only native Spark."""

import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    sha2,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from jobmart.functions.expressions import literal
from jobmart.llm.corpus import (
    doc_id,
    salted_join,
    semi_join_deduplicated,
    materialize,
    get_shuffle_partitions,
    text_or_empty,
)
from jobmart.session import preferring
from jobmart.sources.files import resolve_hadoop_path, read_files
from jobmart.sources.versions import complete_versions, compact_versions, new_version

_INDEX_SCHEMA = StructType().add("digest", "binary").add("keep_id", "long")

# Without this, Spark re-sorts each bucket file even though the table is declared as sorted.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def text_digest() -> Column:
    """Return the 32-byte SHA-256 of `text`, lowercasing only A-Z and treating null as empty."""
    text = text_or_empty()
    is_ascii = octet_length(text) == length(text)
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return unhex(sha2(when(is_ascii, lower(text)).otherwise(lowercased), 256))


class DigestIndex:
    """Maps each `digest` to its retained document's `keep_id`, bucketed and sorted by digest.

    The index is stored in `index_dir`, and any later session can open it, with or without a
    metastore. The number of `buckets` is fixed at creation and defaults to the session's shuffle
    partition count. Joins shuffle and sort only the incoming batch, once, and never the index.

    Each append atomically publishes a version with one file per bucket. Every eight versions in the
    same size tier are compacted into one. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, index_dir: str, buckets: int | None = None):
        file_system, pattern = resolve_hadoop_path(spark, f"{index_dir}/buckets-*")
        existing_dirs = [
            entry.getPath().getName() for entry in file_system.globStatus(pattern)
        ]
        self.buckets = (
            int(existing_dirs[0].split("-")[1])
            if existing_dirs
            else buckets or get_shuffle_partitions(spark)
        )
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index in {index_dir} has {self.buckets} buckets, not {buckets}"
            )
        location = file_system.makeQualified(
            resolve_hadoop_path(spark, f"{index_dir}/buckets-{self.buckets}")[1]
        )
        file_system.mkdirs(location)
        self._spark = spark
        self._folder = location.toString()

    def read(self) -> DataFrame:
        """Read the current index entries."""
        return self._entries(complete_versions(self._spark, self._folder))

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the `entries` whose digest is not indexed, using a bucketed sort-merge anti-join."""
        df = entries.repartition(self.buckets, "digest")
        for version in self._versions():
            df = df.join(version.hint("merge"), "digest", "left_anti")
        return df

    def look_up(self, entries: DataFrame) -> DataFrame:
        """Add `keep_id`, or null if the digest is not indexed. Expects one entry per digest."""
        df = entries.repartition(self.buckets, "digest")
        df = df.withColumn("keep_id", lit(None).cast("long"))
        for version in self._versions():
            joined = df.join(
                version.toDF("digest", "_found").hint("merge"), "digest", "left"
            )
            df = joined.withColumn("keep_id", coalesce("keep_id", "_found")).drop(
                "_found"
            )
        with preferring(self._spark, _SORTED_BUCKET_SCAN_CONF):
            return materialize(df, "index-answers")

    def append(self, entries: DataFrame) -> None:
        """Idempotently insert the `entries` not yet indexed. Expects one entry per digest."""
        # Materialize first, or Spark would push the join below the aggregate that collapses hot keys.
        unique_entries = materialize(
            entries.select(*_INDEX_SCHEMA.names), "index-entries"
        )
        with preferring(self._spark, _SORTED_BUCKET_SCAN_CONF):
            with new_version(self._spark, self._folder) as path:
                self._write(self.unseen(unique_entries), path)
        compact_versions(self._spark, self._folder, self._merge)

    def _versions(self) -> list[DataFrame]:
        return [
            self._scan(path) for path in complete_versions(self._spark, self._folder)
        ]

    def _entries(self, paths: Sequence[str]) -> DataFrame:
        return read_files(self._spark, self._folder, _INDEX_SCHEMA, subfolders=paths)

    def _merge(self, source_paths: Sequence[str], target_path: str) -> None:
        self._write(
            self._entries(source_paths).repartition(self.buckets, "digest"), target_path
        )

    def _scan(self, path: str) -> DataFrame:
        with self._as_table(path) as table:
            return self._spark.table(table)

    def _write(self, entries: DataFrame, path: str) -> None:
        with self._as_table(path) as table:
            entries.write.insertInto(table)

    @contextmanager
    def _as_table(self, path: str) -> Iterator[str]:
        """Temporarily register `path` as a table, since Spark reads bucketing from the catalog.

        The table is external, so dropping it does not delete its files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {table} ({_INDEX_SCHEMA.toDDL()}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION {literal(path)}"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, loads: int = 1
) -> DataFrame:
    """Add the new texts in `docs` to `index` and flag whether each row is kept.

    Returns `doc_id`, `keep_id`, `group_size` (rows of `docs` with that text), `kept` and `digest`.
    An indexed document is always kept. Among new duplicates, the largest ID is kept, with null
    ranked lowest. Identical rows get the same result, and rerunning a batch is idempotent.

    A large backlog can be appended in several `loads`, split by descending ID range. The result is
    the same, but each load shuffles only its own rows, and completed loads survive a failure.
    """
    digests = materialize(
        docs.select(doc_id(), text_digest().alias("digest")), "digests"
    )
    for in_range in _build_descending_id_ranges(digests, loads):
        batch = digests.filter(in_range)
        index.append(batch.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
    group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return salted_join(digests, index.look_up(group_sizes), "digest", "doc_id").select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, loads: int = 1
) -> DataFrame:
    """Return each row that `find_exact_duplicates` keeps exactly once, with all its columns."""
    retained = find_exact_duplicates(docs, index, loads).filter("kept")
    return semi_join_deduplicated(docs, retained, doc_id=doc_id(), digest=text_digest())


def _build_descending_id_ranges(digests: DataFrame, num_ranges: int) -> list[Column]:
    """Build predicates splitting all rows into about `num_ranges` equal ID ranges, highest first."""
    if num_ranges <= 1:
        return [lit(True)]
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = digests.select(percentile_approx("doc_id", quantiles)).first()[0] or []
    above_bounds = [
        coalesce(col("doc_id") > bound, lit(False))
        for bound in sorted(set(bounds))[::-1]
    ]
    return [
        above_lower & ~above_upper
        for above_upper, above_lower in pairwise([lit(False), *above_bounds, lit(True)])
    ]
