"""CSV and JSON exports for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.functions.salary import finite_or_null
from jobmart.functions.text import category_code, fill_missing_with_na, output_name
from jobmart.operators.dedup import drop_duplicate_records, keep_first_per_key
from jobmart.operators.shaping import flatten_lists
from jobmart.schemas import (
    DATE,
    NUMERIC_COLUMNS,
    LIST_COLUMNS,
    RECORD_COLUMNS,
    TEXT,
    job_column_types,
    schema,
)
from jobmart.sources.files import read_files, write_files, write_table
from jobmart.sources.versions import new_version, read_versions

BASE_NAME = "job_data"
CATEGORY_EXPORT_SCHEMA = schema(
    **job_column_types(LIST_COLUMNS), jobcat_short=TEXT, run_date=DATE
)

_EXPORT_KEYS = ["jobcat_short", "run_date"]


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return drop_duplicate_records(
        records.selectExpr("record_id", *RECORD_COLUMNS), "record_id"
    )


def export_csv(
    records: DataFrame, output: str, byte_order_mark: bool = False
) -> DataFrame:
    """Write deduplicated records as CSV, joining arrays into strings, and return the written rows."""
    rows = flatten_lists(_deduplicate_records(records))
    with new_version(records.sparkSession, output) as path:
        write_files(rows, path, "csv", byte_order_mark=byte_order_mark)
    return read_files(records.sparkSession, path, rows.schema, "csv")


def export_json(records: DataFrame, output: str) -> DataFrame:
    """Write deduplicated records as JSON Lines, and return the written rows with a `field_count`.

    Arrays are preserved. Null fields are omitted, as are NaN and infinity, which are invalid JSON.
    """
    rows = _deduplicate_records(records).withColumns(
        {name: finite_or_null(name) for name in NUMERIC_COLUMNS}
    )
    with new_version(records.sparkSession, output) as path:
        exported = write_table(rows, path, "json")
    field_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in exported.columns
    )
    return exported.selectExpr(
        "record_id", f"{field_count_expr} AS field_count", *RECORD_COLUMNS
    )


def export_by_category(
    postings: DataFrame,
    output: str,
    base_name: str = BASE_NAME,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Write postings as CSV partitioned by category and run date, and return the manifest.

    Jobs are deduplicated within each partition. The new version of `output` contains only the
    partitions in `postings`; others are unchanged. `read_category_exports` reads the latest of each.
    """
    spark = postings.sparkSession
    keyed_postings = postings.withColumns(
        {
            "jobcat_short": category_code("source_url"),
            "job_key": fill_missing_with_na("job_id"),
        }
    )
    deduplicated = keep_first_per_key(
        keyed_postings, ["job_key", *_EXPORT_KEYS], ["row_id"]
    )
    deduplicated = deduplicated.selectExpr(*CATEGORY_EXPORT_SCHEMA.names)
    with new_version(spark, output) as path:
        write_files(deduplicated, path, "csv", _EXPORT_KEYS, byte_order_mark)
    exported = read_files(spark, path, CATEGORY_EXPORT_SCHEMA, "csv")
    return (
        exported.groupBy(*_EXPORT_KEYS)
        .agg(*aliased_exprs(rows_written="count(*)"))
        .join(keyed_postings.groupBy(*_EXPORT_KEYS).count(), _EXPORT_KEYS)
        .withColumn("output_name", output_name(literal(base_name)))
        .selectExpr(
            *_EXPORT_KEYS,
            "output_name",
            "rows_written",
            "count - rows_written AS rows_dropped",
        )
    )


def read_category_exports(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest export for each category and run date."""
    rows = read_versions(spark, output, CATEGORY_EXPORT_SCHEMA, "csv")
    latest_versions = rows.groupBy(*_EXPORT_KEYS).agg(
        *aliased_exprs(version="max(version)")
    )
    return rows.join(latest_versions, [*_EXPORT_KEYS, "version"], "left_semi").drop(
        "version"
    )
