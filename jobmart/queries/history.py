"""Queries that track jobs, searches and employers across all runs."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.analysis import employers, estimates, history
from jobmart.plans.catalog import publish_catalog
from jobmart.plans.history import record_history
from jobmart.queries.inputs import read_prepared_postings
from jobmart.queries.shared_sql import PREPARED_SQL, null_if_missing
from jobmart.sources.tables import read_optional_table, read_table
from jobmart.workspace import scratch_folder


def dedup_postings_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings across all runs, keeping the first row for each job."""
    return history.get_first_postings(read_table(spark, data_dir, "postings"))


DEDUP_POSTINGS_KEEP_FIRST_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY job_id) AS copies
FROM (SELECT * REPLACE (coalesce({null_if_missing("job_id")}, 'N/A') AS job_id) FROM postings)
QUALIFY row_id = min(row_id) OVER (PARTITION BY job_id)"""


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each job stayed listed."""
    return history.compute_job_lifetimes(read_prepared_postings(spark, data_dir))


POSTING_LIFETIMES_SQL = """WITH days AS (
    SELECT job_id, run_date,
           run_date - lag(run_date) OVER (PARTITION BY job_id ORDER BY run_date) AS gap
    FROM postings WHERE job_id NOT IN ('', 'N/A') GROUP BY job_id, run_date)
SELECT job_id, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*)::INT AS days_seen,
       (last_seen - first_seen + 1)::INT AS days_listed, max(gap)::INT AS longest_gap
FROM days GROUP BY job_id"""


def posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of job titles and salary text, which keep-first stores lose."""
    postings = read_table(spark, data_dir, "postings")
    return record_history(postings, scratch_folder(spark, "history"))


POSTING_CHANGE_HISTORY_SQL = f"""WITH {PREPARED_SQL},
days AS (
    SELECT job_id, run_date, job_title, salary FROM prepared WHERE job_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY job_id, run_date)),
marked AS (
    SELECT *, row_number() OVER w = 1 OR job_title IS DISTINCT FROM lag(job_title) OVER w
              OR salary IS DISTINCT FROM lag(salary) OVER w AS starts
    FROM days WINDOW w AS (PARTITION BY job_id ORDER BY run_date)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY job_id ORDER BY run_date)::INT AS version
    FROM marked)
SELECT job_id, version, job_title, salary, min(run_date) AS valid_from,
       lead(min(run_date)) OVER (PARTITION BY job_id ORDER BY version) AS valid_to,
       count(*)::INT AS days_seen
FROM numbered GROUP BY job_id, version, job_title, salary"""


def search_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs added, retained and removed since each search's previous run date."""
    return history.search_churn(read_prepared_postings(spark, data_dir))


SEARCH_CHURN_SQL = f"""WITH {PREPARED_SQL},
days AS (
    SELECT regexp_replace(source_url, '&page=[0-9]+$', '') AS search_url, run_date,
           list(DISTINCT job_id) AS ids
    FROM prepared WHERE job_id IS NOT NULL AND source_url IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT *, lag(run_date) OVER w AS previous_date, coalesce(lag(ids) OVER w, []) AS earlier
    FROM days WINDOW w AS (PARTITION BY search_url ORDER BY run_date))
SELECT search_url, run_date, previous_date, len(ids) AS jobs, len(ids) - shared AS added,
       shared AS kept, len(earlier) - shared AS removed
FROM (SELECT *, len(list_intersect(ids, earlier)) AS shared FROM paired)"""


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's job count, locations, date range, median pay and top title."""
    return employers.build_hiring_profile(read_prepared_postings(spark, data_dir))


COMPANY_HIRING_PROFILE_SQL = f"""WITH {PREPARED_SQL}
SELECT company, count(*) AS postings, count(DISTINCT job_id) AS jobs,
       count(DISTINCT location) AS locations, min(run_date) AS first_seen,
       max(run_date) AS last_seen, median(stated) AS median_salary,
       first(job_title ORDER BY uses DESC, job_title) AS top_title
FROM (SELECT *, count(job_title) OVER (PARTITION BY company, job_title) AS uses FROM prepared)
WHERE company IS NOT NULL GROUP BY company"""


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter companies that account for at least 0.1% of all postings."""
    return estimates.find_heavy_hitter_companies(
        read_prepared_postings(spark, data_dir)
    )


APPROX_TOP_COMPANIES_SQL = """
SELECT company, count(*) AS postings, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM postings WHERE company NOT IN ('', 'N/A') GROUP BY company
QUALIFY 1000 * count(*) >= total_rows"""


def employer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map company spelling variants, abbreviations and branch names to a canonical employer."""
    return employers.resolve_employers(read_prepared_postings(spark, data_dir))


def employer_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one hiring profile per canonical employer, combining its name variants."""
    return employers.build_employer_profile(read_prepared_postings(spark, data_dir))


def current_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one current row per job, with its latest values and whether it is still listed."""
    return publish_catalog(
        read_table(spark, data_dir, "postings"),
        read_table(spark, data_dir, "job_records"),
        read_optional_table(spark, data_dir, "stored_jobs"),
        scratch_folder(spark, "catalog"),
    )
