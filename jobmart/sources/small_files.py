"""A CSV writer optimized for large numbers of small files.

On a local or mounted disk, Hadoop without its native library spawns a `chmod` process for each
file and directory, which takes far longer than writing a small file. On such disks, Spark only
formats and partitions the records, and each task writes its files directly.
"""

import json
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, struct, to_csv, to_json

from jobmart.session import SMALL_FILE_SETTINGS, SMALL_BATCH_SETTINGS, preferring
from jobmart.sources.files import (
    FORMAT_OPTIONS,
    format_for_csv,
    resolve_hadoop_path,
    empty_dataframe,
    write_files,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Match the encoding that Spark's readers expect for values in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_small_csv_files(
    df: DataFrame, path: str, partition_by: Sequence[str], byte_order_mark: bool = False
) -> None:
    """Write the same partitioned CSV output as `write_files`. Column names must not need escaping.

    Files are renamed into place once complete, and a retried task writes the same file names. A
    failed job's files are not cleaned up, so write to a version that is published afterwards.
    """
    spark = df.sparkSession
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.getUri().getScheme() != "file":
        write_files(df, path, "csv", partition_by, byte_order_mark)
        return
    # Let Spark create the output directory and fail if it already exists.
    write_files(empty_dataframe(spark, df.schema), path, "csv", partition_by)
    root = file_system.makeQualified(hadoop_path).toUri().getPath()
    columns = [name for name in df.columns if name not in partition_by]
    header = (
        "\N{BYTE ORDER MARK}" * byte_order_mark + ",".join(columns) + "\n"
    ).encode()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for values, chunks in groupby(_iter_partition_chunks(batches), itemgetter(0)):
            folder = Path(
                root, *map(_partition_folder_name, partition_by, json.loads(values))
            )
            folder.mkdir(parents=True, exist_ok=True)
            temp_path = folder / f".attempt-{task.taskAttemptId()}"
            with temp_path.open("wb") as file:
                file.write(header)
                file.writelines(data for _, data in chunks)
            temp_path.replace(folder / f"part-{task.partitionId():05}.csv")
        return iter(())

    records = format_for_csv(df).select(
        to_json(array(*(col(name).cast("string") for name in partition_by))).alias(
            "folder"
        ),
        concat(to_csv(struct(*columns), FORMAT_OPTIONS["csv"]), lit("\n"))
        .cast("binary")
        .alias("record"),
    )
    with preferring(spark, SMALL_FILE_SETTINGS | SMALL_BATCH_SETTINGS):
        sorted_records = records.hint("rebalance", "folder").sortWithinPartitions(
            "folder"
        )
        sorted_records.mapInArrow(write_batches, "nothing int").collect()


def _iter_partition_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield the partition key and concatenated records for each run of equal keys in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        ends = runs.run_ends.to_pylist()
        records = batch["record"].to_numpy(zero_copy_only=False)
        for partition_key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield partition_key, b"".join(records[start:end])


def _partition_folder_name(name: str, value: str | None) -> str:
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _DEFAULT_PARTITION
    )
    return f"{name}={escaped}"
