"""Read CSV category stores from files named `BASE_jobcat_CODE.csv` or from crawl output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.expressions import literal
from jobmart.functions.salary import finite_or_null
from jobmart.functions.text import MISSING_VALUES
from jobmart.operators.joins import lookup_join
from jobmart.schemas import ENRICHED_COLUMNS, NUMERIC_COLUMNS, TABLES
from jobmart.sources.files import exists, empty_dataframe, write_tables
from jobmart.sources.posting_csv import (
    MISSING_TOKENS,
    read_posting_files,
    split_records,
)
from jobmart.sources.versions import complete_versions, new_version
from jobmart.workspace import checkpoint

_LOG = logging.getLogger(__name__)

_CATEGORY_FROM_FOLDER = (
    f"regexp_extract(file_name, {literal(r'/jobcat_short=([^/]+)/[^/]+$')})"
)
_CATEGORY_FROM_FILE_NAME = (
    f"regexp_extract(file_name, {literal(r'_jobcat_([^/_.]+)[^/]*$')})"
)
_CATEGORY = f"""
    CASE {_CATEGORY_FROM_FOLDER} WHEN '' THEN nullif({_CATEGORY_FROM_FILE_NAME}, '')
                      WHEN '__HIVE_DEFAULT_PARTITION__' THEN ''
                      ELSE try_url_decode(replace({_CATEGORY_FROM_FOLDER}, '+', '%2B'))
    END AS jobcat_short"""


def read_store_files(
    spark: SparkSession, path: str, report_to: str | None = None
) -> DataFrame:
    """Read the store files at or under `path` as a `stored_jobs` table.

    A missing path is treated as an empty store. Column names are case-insensitive. Malformed
    records are kept if their id is readable, and invalid numeric values become null. A warning logs
    the counts of malformed records and of files with no category or no job records. If `report_to`
    is set, they are written to a new version as `bad_records` (with raw text) and `skipped_files`.
    """
    if exists(spark, f"{path}/stores/version=1") or exists(spark, f"{path}/state"):
        path = f"{path}/stores"
    versions = complete_versions(spark, path)
    if not versions and (not exists(spark, path) or exists(spark, f"{path}/version=1")):
        return empty_dataframe(spark, TABLES["stored_jobs"])

    files = read_posting_files(spark, *(versions or [path])).selectExpr("*", _CATEGORY)
    file_metadata = checkpoint(
        files.select("file_id", "file_name", "jobcat_short").distinct()
    )
    # In crawl output, a token such as "None" is a literal value, not a null.
    missing = MISSING_VALUES if versions else MISSING_TOKENS
    stores = files.filter("jobcat_short IS NOT NULL")
    records = checkpoint(
        split_records(stores, ENRICHED_COLUMNS, ignore_case=True, missing=missing)
    )
    records = lookup_join(records, file_metadata, "file_id", ["record_no"])
    _report_problems(file_metadata, records, report_to)
    return (
        records.filter("job_id IS NOT NULL OR reason IS NULL OR reason = 'bad_figure'")
        .withColumns({name: finite_or_null(name) for name in NUMERIC_COLUMNS})
        .selectExpr(
            "shiftleft(file_id, 31) + record_no AS stored_id",
            "jobcat_short",
            *ENRICHED_COLUMNS,
        )
    )


def _report_problems(
    files: DataFrame, records: DataFrame, report_dir: str | None
) -> None:
    malformed = records.filter("reason IS NOT NULL")
    skipped = files.join(records.select("file_id").distinct(), "file_id", "left_anti")
    reports = {
        "bad_records": malformed.select(
            "file_name", "record_no", "job_id", "reason", "record"
        ),
        "skipped_files": skipped.selectExpr(
            "file_name",
            "if(jobcat_short IS NULL, 'no_category', 'no_job_records') AS reason",
        ),
    }
    if any(counts := [df.count() for df in reports.values()]):
        _LOG.warning(
            "The stores have %d damaged records, and %d files were skipped", *counts
        )
    if report_dir:
        with new_version(files.sparkSession, report_dir) as path:
            write_tables(reports, path)
