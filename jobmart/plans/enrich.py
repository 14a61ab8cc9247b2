"""Enrichment job: join postings files with stored detail pages and write CSV and JSON."""

from datetime import date

from pyspark.sql import DataFrame

from jobmart.extract.detail_pages import (
    find_failed_jobs,
    prefilter_pages,
    summarize_fetch_outcomes,
    with_details,
)
from jobmart.functions.skills import skills_anywhere
from jobmart.operators.dedup import drop_duplicate_records
from jobmart.operators.joins import lookup_join
from jobmart.operators.ranking import with_row_index
from jobmart.operators.shaping import ensure_parallelism, union_all
from jobmart.plans.load import load_records
from jobmart.schemas import DETAIL_COLUMNS, ENRICHED_COLUMNS
from jobmart.session import SMALL_BATCH_SETTINGS
from jobmart.sources.files import write_files, write_table
from jobmart.sources.versions import new_version
from jobmart.workspace import checkpoint, run_concurrently

SLICE_SIZE = 1000


def enrich(
    files: DataFrame,
    detail_pages: DataFrame,
    output: str,
    run_date: date,
    start_idx: int = 0,
    end_idx: int | None = None,
    byte_order_mark: bool = False,
    csv_per_file: bool = False,
) -> DataFrame:
    """Enrich each posting with the details and skills from its job's first successful fetch.

    `start_idx` and `end_idx` select a half-open range of each file's records. Writes a new version
    of `output` with the enriched rows as CSV and JSON, both named by `run_date`. Rows without a
    successful fetch go to `quarantine`, with the reason and the last fetched HTML. If
    `csv_per_file` is set, the CSV is partitioned by `file_id`.
    """
    spark = files.sparkSession
    row_keys = ["file_id", "record_no"]
    with new_version(spark, output) as path:
        postings = load_records(files, path).filter(f"record_no >= {start_idx}")
        if end_idx is not None:
            postings = postings.filter(f"record_no < {end_idx}")

        outcomes = summarize_fetch_outcomes(
            prefilter_pages(detail_pages, postings.select("job_id").distinct())
        )
        details = _parse_successful_details(detail_pages, outcomes)
        failures = find_failed_jobs(detail_pages, outcomes)
        job_lookup = checkpoint(union_all([details, failures]), SMALL_BATCH_SETTINGS)
        joined = checkpoint(
            lookup_join(postings, job_lookup, "job_id", row_keys, "left")
        )

        enriched = joined.filter("job_description IS NOT NULL")
        json_rows = enriched.selectExpr(*ENRICHED_COLUMNS)
        partition_columns = ["file_id"] if csv_per_file else []
        csv_rows = enriched.selectExpr(*ENRICHED_COLUMNS, *partition_columns)
        reason_expr = "coalesce(reason, if(job_id IS NULL, 'no_job_id', 'never_fetched')) AS reason"
        quarantined = joined.filter("job_description IS NULL")
        quarantined = quarantined.selectExpr(
            *row_keys, "job_id", reason_expr, "fetch_id", "url", "html"
        )
        base_path = enriched_path(path, run_date)
        run_concurrently(
            spark,
            [
                lambda: write_files(
                    csv_rows,
                    f"{base_path}.csv",
                    "csv",
                    partition_columns,
                    byte_order_mark,
                ),
                lambda: write_files(json_rows, f"{base_path}.json", "json"),
                lambda: write_files(quarantined, f"{path}/quarantine"),
            ],
        )
    return enriched.selectExpr(*row_keys, "fetch_id", *ENRICHED_COLUMNS)


def enriched_path(version_path: str, run_date: date) -> str:
    """Return the path of a version's enriched output, without the `.csv` or `.json` extension."""
    return f"{version_path}/detailed_jobs_{run_date:%Y%m%d}"


def _parse_successful_details(
    detail_pages: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return `job_id`, `fetch_id` and the detail columns from each job's first successful fetch."""
    selected_fetches = outcomes.filter("good_id IS NOT NULL").selectExpr(
        "good_id AS fetch_id"
    )
    details = with_details(prefilter_pages(detail_pages, selected_fetches))
    details = details.withColumn(
        "skills", skills_anywhere("job_description", "other_conditions")
    )
    parsed_pages = details.select("job_id", "fetch_id", *DETAIL_COLUMNS)
    return drop_duplicate_records(parsed_pages, "fetch_id").join(
        selected_fetches, "fetch_id"
    )


def quarantine_details(detail_pages: DataFrame, output: str) -> DataFrame:
    """Write the jobs with no successful fetch to a new version of `output`, and return them."""
    failed_jobs = find_failed_jobs(
        detail_pages, summarize_fetch_outcomes(ensure_parallelism(detail_pages))
    )
    with new_version(detail_pages.sparkSession, output) as path:
        return write_table(failed_jobs, path)


def assign_work_slices(postings: DataFrame, slice_size: int = SLICE_SIZE) -> DataFrame:
    """Index postings in file order and assign each to a half-open `[start_idx, end_idx)` slice."""
    return with_row_index(postings.select("row_id", "job_id"), ["row_id"]).selectExpr(
        "row_id",
        "job_id",
        "row_idx",
        f"row_idx - row_idx % {slice_size} AS start_idx",
        f"least(start_idx + {slice_size}, row_count) AS end_idx",
    )
