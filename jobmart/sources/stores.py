"""Incrementally loaded tables with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from jobmart.functions.expressions import struct_of
from jobmart.operators.dedup import keep_first_per_key
from jobmart.operators.joins import fits_broadcast, prefilter_by_keys
from jobmart.operators.shaping import conform_to_schema
from jobmart.sources.files import empty_dataframe, write_files
from jobmart.sources.versions import (
    complete_versions,
    latest_version,
    compact_versions,
    new_version,
    read_versions,
)
from jobmart.workspace import cached

_INDEX = "_index/keys"
_LONGEST_VALUE_LIST = 1000


@dataclass(frozen=True)
class InsertOnlyStore:
    """A table whose existing rows are never updated. Each batch adds a version with its new keys.

    Files are immutable, so replaying a batch is idempotent and a failed batch leaves the store
    unchanged. A batch reads only the keys of the partitions that it touches. Keys must not be
    null. Each batch is deduplicated by key, keeping the first row by `order`.

    A CSV or JSON store also maintains a Parquet key index, which includes the `index_only` columns
    omitted from its data files. `file_of` is an expression on the keys; rows with the same value go
    to the same file. When it is set, a single shuffle handles both deduplication and file layout.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    partition_by: Sequence[str]
    file_format: str = "parquet"
    index_only: Sequence[str] = ()
    byte_order_mark: bool = False
    file_of: str | None = None

    def is_empty(self) -> bool:
        """Return whether the store has no complete versions."""
        return latest_version(self.spark, self.folder) is None

    def read(self) -> DataFrame:
        """Return one row per key, or an empty DataFrame if the store does not exist yet."""
        return self._settled_rows(complete_versions(self.spark, self.folder))

    def rivals_of(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored keys that match `batch`, without shuffling the store."""
        paths = complete_versions(self.spark, self.folder)
        stored = (
            self._file_rows(paths)
            if self.file_format == "parquet"
            else self._index(paths)
        )
        for name in set(self.partition_by) & set(self.keys):
            stored = stored.filter(_pruning_filter(batch, name))
        return prefilter_by_keys(self._standing(stored), batch.select(*self.keys))

    def add(self, batch: DataFrame) -> None:
        """Insert the new rows from `batch`, filling missing columns with null."""
        deduped = self._firsts(conform_to_schema(batch, self.schema))
        if self.is_empty():
            if not batch.isEmpty():
                self._publish(deduped)
            return
        with cached(deduped), cached(self.rivals_of(deduped)) as existing:
            new_rows = self._unbeaten(
                deduped, broadcast(existing) if fits_broadcast(existing) else existing
            )
            if not new_rows.isEmpty():
                self._publish(new_rows)
        compact_versions(self.spark, self.folder, self._rewrite)

    def _firsts(self, rows: DataFrame) -> DataFrame:
        if not self.file_of:
            return keep_first_per_key(rows, self.keys, self.order)
        rows = rows.withColumn("_file", expr(self.file_of))
        repartitioned = rows.repartition(*self.partition_by, "_file")
        return keep_first_per_key(
            repartitioned, [*self.keys, "_file"], self.order
        ).drop("_file")

    def _standing(self, stored: DataFrame) -> DataFrame:
        return stored.select(*self.keys)

    def _unbeaten(self, rows: DataFrame, existing: DataFrame) -> DataFrame:
        return rows.join(existing, list(self.keys), "left_anti")

    def _settled_rows(self, paths: Sequence[str]) -> DataFrame:
        rows = self._file_rows(paths)
        if self.index_only:
            rows = rows.join(self._index(paths), list(self.keys), "left")
        return rows.select(*self.schema.names)

    def _file_rows(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [field for field in self.schema if field.name not in self.index_only]
        )
        rows = read_versions(self.spark, self.folder, schema, self.file_format, paths)
        # Spark reads empty-string partition values back as null.
        string_columns = [
            name for name in self.partition_by if (name, "string") in rows.dtypes
        ]
        return rows.drop("version").fillna("", string_columns)

    def _index(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [self.schema[name] for name in (*self.keys, *self.index_only)]
        )
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{path}/{_INDEX}" for path in paths)
        )

    def _publish(self, rows: DataFrame) -> None:
        with new_version(self.spark, self.folder) as path:
            self._write(rows, path, rebalance=not self.file_of)

    def _rewrite(self, paths: Sequence[str], output_path: str) -> None:
        self._write(self._settled_rows(paths), output_path, rebalance=True)

    def _write(self, rows: DataFrame, path: str, rebalance: bool) -> None:
        rows = rows.selectExpr(*self.schema.names)
        write_args = (
            self.file_format,
            self.partition_by,
            self.byte_order_mark,
            rebalance,
        )
        write_rows = partial(
            write_files, rows.drop(*self.index_only), path, *write_args
        )
        if self.file_format == "parquet":
            write_rows()
            return
        with cached(rows):
            write_rows()
            index = rows.select(*self.keys, *self.index_only).sortWithinPartitions(
                *self.keys
            )
            write_files(index, f"{path}/{_INDEX}")


class OrderedUpsertStore(InsertOnlyStore):
    """A store that keeps the first row per key by `order`, even if it arrives in a later batch.

    The result is independent of batch boundaries. A late row that sorts earlier is appended
    alongside the row it supersedes, and they are deduplicated on read or during compaction.
    """

    def _settled_rows(self, paths: Sequence[str]) -> DataFrame:
        rows = super()._settled_rows(paths)
        return (
            rows if len(paths) < 2 else keep_first_per_key(rows, self.keys, self.order)
        )

    def _standing(self, stored: DataFrame) -> DataFrame:
        return stored.selectExpr(*self.keys, f"{struct_of(self.order)} AS rank")

    def _unbeaten(self, rows: DataFrame, existing: DataFrame) -> DataFrame:
        renamed = existing.toDF(*(f"_{name}" for name in existing.columns))
        same_key = " AND ".join(f"{key} = _{key}" for key in self.keys)
        is_superseded = expr(f"{same_key} AND _rank <= {struct_of(self.order)}")
        return rows.join(renamed, is_superseded, "left_anti")


def _pruning_filter(batch: DataFrame, name: str) -> Column:
    """Build a partition filter from a column's distinct values, or their range if too many."""
    values = [
        row[0] for row in batch.select(name).distinct().take(_LONGEST_VALUE_LIST + 1)
    ]
    if len(values) <= _LONGEST_VALUE_LIST:
        return col(name).isin(values)
    return col(name).between(*batch.select(F.min(name), F.max(name)).first())
