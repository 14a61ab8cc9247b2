"""Versioned output directories, so a job never overwrites data that readers may be using.

A job writes to `FOLDER/version=N` and adds a completion marker last. Readers see only complete
versions, so a failed job does not affect them. Each directory supports one writer at a time.

Tables with one version per batch use tiered compaction: every eight versions in a tier are merged
into one that supersedes them. Readers open at most seven directories per tier, and each row is
rewritten once per tier.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from jobmart.schemas import INT
from jobmart.sources.files import resolve_hadoop_path, read_files

MERGE_EVERY = 8

_PREFIX = "version="
_COMPLETE = "_COMPLETE"
_MERGED = "_MERGED_FROM_{}_TIER_{}"


class Version(NamedTuple):
    """A complete version at compaction level `tier`, covering versions from `first` to itself."""

    path: str
    first: int
    tier: int


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return f",{listing[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = _list_names(spark, folder)
    return sorted(
        int(name.removeprefix(_PREFIX)) for name in names if name.startswith(_PREFIX)
    )


def _iter_versions_newest_first(spark: SparkSession, folder: str) -> Iterator[Version]:
    numbers = _list_version_numbers(spark, folder)
    while numbers:
        number = numbers.pop()
        path = f"{folder}/{_PREFIX}{number}"
        names = _list_names(spark, path)
        if _COMPLETE in names:
            merge_marker = re.search(
                _MERGED.format("([0-9]+)", "([0-9]+)"), " ".join(names)
            )
            first, tier = (
                map(int, merge_marker.groups()) if merge_marker else (number, 0)
            )
            yield Version(path, first, tier)
            numbers = [n for n in numbers if n < first]


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of complete versions not superseded by compaction, oldest first."""
    return [version.path for version in _iter_versions_newest_first(spark, folder)][
        ::-1
    ]


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    return next(
        (version.path for version in _iter_versions_newest_first(spark, folder)), None
    )


def _mark(spark: SparkSession, path: str) -> None:
    file_system, marker_path = resolve_hadoop_path(spark, path)
    file_system.create(marker_path, False).close()


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused version path, and publish it if the block succeeds and writes any data."""
    path = (
        f"{folder}/{_PREFIX}{max(_list_version_numbers(spark, folder), default=0) + 1}"
    )
    yield path
    if any(not name.startswith(("_", ".")) for name in _list_names(spark, path)):
        _mark(spark, f"{path}/{_COMPLETE}")


def compact_versions(
    spark: SparkSession, folder: str, rewrite: Callable[[Sequence[str], str], None]
) -> None:
    """Compact all full tiers. `rewrite` writes the rows of the given versions to a new path."""
    while len(_list_version_numbers(spark, folder)) >= MERGE_EVERY:
        active_versions = list(_iter_versions_newest_first(spark, folder))
        tiers = [version.tier for version in active_versions]
        full_tiers = [tier for tier in tiers if tiers.count(tier) >= MERGE_EVERY]
        if not full_tiers:
            return
        to_compact = [
            version for version in active_versions if version.tier <= full_tiers[0]
        ]
        with new_version(spark, folder) as path:
            rewrite([version.path for version in to_compact], path)
            _mark(
                spark,
                f"{path}/{_MERGED.format(to_compact[-1].first, full_tiers[0] + 1)}",
            )


def read_versions(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read all complete versions, or only those in `paths`, with an added `version` column."""
    versioned_schema = StructType([*schema, StructField("version", INT)])
    paths = complete_versions(spark, folder) if paths is None else paths
    return read_files(spark, folder, versioned_schema, file_format, paths)
