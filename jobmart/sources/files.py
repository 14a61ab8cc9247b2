"""Read and write Parquet, CSV and JSON files with lossless round trips."""

from collections.abc import Mapping, Sequence
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from jobmart.operators.shaping import conform_to_schema, flatten_lists
from jobmart.session import SMALL_FILE_SETTINGS, listing_settings, preferring
from jobmart.workspace import run_concurrently

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"encoding": "UTF-8", "lineSep": "\n", "ignoreNullFields": True},
    "csv": {
        "encoding": "UTF-8",
        "lineSep": "\n",
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# On a local disk, Hadoop writes a checksum file next to each data file. That doubles the file
# count and makes an export unreadable after a manual edit.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Enough decimal places to represent the smallest double.
_MAX_DECIMAL_PLACES = 340


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    byte_order_mark: bool = False,
    rebalance: bool = True,
) -> None:
    """Write `rows` to a path that does not exist yet, partitioned by `partition_by`.

    Partitioned writes are rebalanced so that small partitions get one file and large ones are split
    across tasks. Pass `rebalance=False` if the rows are already repartitioned. In CSV, arrays are
    joined with commas and doubles avoid scientific notation. Excel needs a `byte_order_mark` to
    detect that a CSV file is UTF-8.
    """
    if file_format == "csv":
        rows = format_for_csv(rows)
        if byte_order_mark:
            first_column = next(
                name for name in rows.columns if name not in partition_by
            )
            rows = rows.withColumnRenamed(
                first_column, f"\N{BYTE ORDER MARK}{first_column}"
            )
    options = FORMAT_OPTIONS[file_format] | _NO_LOCAL_CHECKSUMS
    if not partition_by:
        rows.write.save(path, file_format, **options)
        return
    with preferring(rows.sparkSession, SMALL_FILE_SETTINGS):
        output_df = rows.hint("rebalance", *partition_by) if rebalance else rows
        output_df.write.partitionBy(*partition_by).save(path, file_format, **options)


def format_for_csv(rows: DataFrame) -> DataFrame:
    def format_double(name: str) -> Column:
        fixed_point = f"format_number({name}, '0.0{'#' * _MAX_DECIMAL_PLACES}')"
        return expr(f"if(contains(string({name}), 'E'), {fixed_point}, string({name}))")

    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    return flatten_lists(rows).withColumns(
        {name: format_double(name) for name in double_columns}
    )


def folder_name(key: str, label: str) -> Column:
    """Build an ASCII directory name `KEY_LABEL`, URL-encoding the label with `~` in place of `%`.

    Labels too long for a file system are replaced by their MD5, so list full labels in a manifest.
    """
    encoded = f"replace(replace(url_encode({label}), '*', '%2A'), '%', '~')"
    return expr(
        f"concat({key}, '_', if(length({encoded}) > 200, md5({label}), {encoded}))"
    )


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    subfolders: Sequence[str] | None = None,
) -> DataFrame:
    """Read `write_files` output under `path`, optionally limited to the paths in `subfolders`."""
    paths = [path] if subfolders is None else list(subfolders)
    if not paths:
        return empty_dataframe(spark, schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
    )
    with preferring(spark, listing_settings(spark)):
        return reader.load(paths, basePath=path).selectExpr(*schema.names)


def write_table(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `rows` and return a DataFrame that reads the written files."""
    write_files(rows, path, file_format)
    return read_files(rows.sparkSession, path, rows.schema, file_format)


def write_tables(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write the tables concurrently as Parquet, each to a subdirectory named after it."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        [partial(write_files, df, f"{path}/{name}") for name, df in tables.items()],
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.sql("SELECT 1 WHERE false"), schema)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for any location that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)
