"""Queries that load, audit, merge and export posting files and category stores."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.extract.cards import get_stored_job_ids
from jobmart.plans import exports
from jobmart.plans.enrich import assign_work_slices
from jobmart.plans.load import load_postings
from jobmart.plans.upsert import upsert
from jobmart.queries.shared_sql import (
    DETAIL_TEXTS_SQL,
    LIST_TEXTS_SQL,
    category,
    format_columns,
    join_non_null,
    null_if_missing,
)
from jobmart.sources.posting_csv import audit_files, bad_records, split_records
from jobmart.sources.tables import (
    read_for_parsing,
    read_optional_table,
    read_table,
    empty_if_unreadable,
)
from jobmart.workspace import scratch_folder

_TEXTS_SQL = f"{LIST_TEXTS_SQL}, {DETAIL_TEXTS_SQL}"
_FIGURES_SQL = "salary_min, salary_max, salary_avg"
_FLAT_RECORDS_SQL = f"""flat_records AS (
    SELECT DISTINCT ON (record_id) * EXCLUDE (saved_at)
           REPLACE ({format_columns(join_non_null("{0}") + " AS {0}", "job_categories, tools, work_skills")})
    FROM job_records)"""


def read_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings CSV files into a typed table and quarantine bad records."""
    files = read_for_parsing(spark, data_dir, "posting_files")
    return load_postings(files, scratch_folder(spark, "load"))


def audit_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each postings file's readability, header and record counts before loading."""
    return audit_files(read_for_parsing(spark, data_dir, "posting_files"))


def bad_posting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a load would quarantine, with the reason and raw text for repair."""
    return bad_records(
        split_records(read_for_parsing(spark, data_dir, "posting_files"))
    )


def posting_work_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index postings in file order and split them into slices of 1000 for separate detail runs."""
    return assign_work_slices(read_table(spark, data_dir, "postings"))


POSTING_WORK_SLICES_SQL = """
SELECT row_id, job_id, row_number() OVER (ORDER BY row_id) - 1 AS row_idx,
       row_idx // 1000 * 1000 AS start_idx, least(start_idx + 1000, count(*) OVER ()) AS end_idx
FROM postings"""


def seen_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category store's job IDs, treating a missing or unreadable store as empty."""
    keys = read_optional_table(spark, data_dir, "stored_jobs").select(
        "jobcat_short", "job_id"
    )
    return get_stored_job_ids(empty_if_unreadable(keys))


SEEN_JOB_IDS_SQL = """
SELECT DISTINCT jobcat_short, job_id FROM stored_jobs WHERE job_id NOT IN ('', 'N/A')"""


def upsert_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge enriched records into the category stores, keeping the existing row on conflict."""
    stores = upsert(
        read_table(spark, data_dir, "job_records"),
        scratch_folder(spark, "stores"),
        read_optional_table(spark, data_dir, "stored_jobs"),
    )
    return stores.drop("skills")


UPSERT_KEEP_FIRST_SQL = f"""WITH {_FLAT_RECORDS_SQL},
offered AS (
    SELECT jobcat_short, 'stored' AS origin, stored_id AS source_id,
           * EXCLUDE (jobcat_short, stored_id) FROM stored_jobs
    UNION ALL BY NAME
    SELECT 'new' AS origin, record_id AS source_id, * EXCLUDE (record_id) FROM flat_records),
cleaned AS (
    SELECT * REPLACE (coalesce({null_if_missing("job_id")}, 'N/A') AS job_id,
                      {format_columns(null_if_missing("{0}") + " AS {0}", _TEXTS_SQL)})
    FROM offered)
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY jobcat_short, job_id ORDER BY origin DESC, source_id) = 1"""


def export_jobs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export enriched records to CSV with arrays joined into strings, then read them back."""
    records = read_table(spark, data_dir, "job_records")
    return exports.export_csv(records, scratch_folder(spark, "csv"))


EXPORT_JOBS_CSV_SQL = f"""WITH {_FLAT_RECORDS_SQL}
SELECT * EXCLUDE (jobcat_short) REPLACE ({format_columns("nullif({0}, '') AS {0}", "job_id," + _TEXTS_SQL)})
FROM flat_records"""


def export_jobs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export enriched records to JSON with null fields omitted, then read them back."""
    records = read_table(spark, data_dir, "job_records")
    return exports.export_json(records, scratch_folder(spark, "json"))


EXPORT_JOBS_JSON_SQL = f"""WITH written AS (
    SELECT DISTINCT ON (record_id) * EXCLUDE (saved_at, jobcat_short)
           REPLACE ({format_columns("if(isfinite({0}), {0}, NULL) AS {0}", _FIGURES_SQL)})
    FROM job_records)
SELECT record_id,
       list_count([{format_columns("{0}::TEXT", f"record_id, job_id, {_FIGURES_SQL}, {_TEXTS_SQL}")}])::INT
           AS field_count,
       * EXCLUDE (record_id)
FROM written"""


def export_postings_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings as one CSV output per category and day, and return the manifest."""
    postings = read_table(spark, data_dir, "postings")
    return exports.export_by_category(postings, scratch_folder(spark, "categories"))


EXPORT_POSTINGS_BY_CATEGORY_SQL = f"""
SELECT jobcat_short, run_date,
       'job_data_jobcat_' || jobcat_short || strftime(run_date, '_%Y%m%d.csv') AS output_name,
       count(DISTINCT coalesce({null_if_missing("job_id")}, 'N/A')) AS rows_written,
       count(*) - rows_written AS rows_dropped
FROM (SELECT *, {category("source_url")} AS jobcat_short FROM postings)
GROUP BY jobcat_short, run_date"""
