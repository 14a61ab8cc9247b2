"""Read input tables, each stored as a `NAME.parquet` file or directory in the data directory."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.shaping import ensure_parallelism
from jobmart.schemas import TABLES
from jobmart.sources.files import exists, empty_dataframe
from jobmart.workspace import run_concurrently

_LOG = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of large text values with enough partitions to parse on all cores."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        return empty_dataframe(spark, TABLES[name])
    return read_table(spark, data_dir, name)


def empty_if_unreadable(scan: DataFrame) -> DataFrame:
    """Return a Parquet scan if it is fully readable, or an empty DataFrame otherwise.

    Unreadable files are logged in a warning. Skipping only those files would return partial data
    that could be mistaken for the full table.
    """
    spark = scan.sparkSession
    if _is_readable(scan):
        return scan
    files = scan.inputFiles()
    checks = [
        partial(_is_readable, spark.read.schema(scan.schema).parquet(f)) for f in files
    ]
    corrupt = [
        file
        for file, readable in zip(files, run_concurrently(spark, checks))
        if not readable
    ]
    _LOG.warning(
        "Taking a table as empty, as these files are unreadable: %s", ", ".join(corrupt)
    )
    return empty_dataframe(spark, scan.schema)


def _is_readable(scan: DataFrame) -> bool:
    try:
        scan.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return False
    return True


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source path must be a directory or a glob; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
