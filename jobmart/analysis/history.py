"""Track changes to jobs and search results in prepared postings across runs.

Rows are deduplicated by job and date before applying window functions, so each window partition
holds at most one row per day, however often a sponsored job appears.
"""

from pyspark.sql import DataFrame

from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.functions.text import is_present, fill_missing_with_na
from jobmart.operators.dedup import keep_first_per_key, keep_first_and_count
from jobmart.operators.joins import lookup_join
from jobmart.workspace import checkpoint

_JOB_DATE_WINDOW = "OVER (PARTITION BY job_id ORDER BY run_date)"
_TRAILING_PAGE_PARAM_PATTERN = r"&page=[0-9]+\z"
_SEARCH_URL_EXPR = f"regexp_replace(source_url, {literal(_TRAILING_PAGE_PARAM_PATTERN)}, '') AS search_url"


def get_first_postings(postings: DataFrame) -> DataFrame:
    """Return each job's first row, with its row count as `copies`. Missing ids form one group."""
    keyed_postings = postings.withColumn("job_id", fill_missing_with_na("job_id"))
    return keep_first_and_count(keyed_postings, ["job_id"], ["row_id"])


def compute_job_lifetimes(prepared: DataFrame) -> DataFrame:
    """Compute each job's first and last seen dates, days seen, days listed and longest gap."""
    return (
        prepared.filter("job_id IS NOT NULL")
        .selectExpr("job_id", "run_date")
        .distinct()
        .selectExpr("*", f"datediff(run_date, lag(run_date) {_JOB_DATE_WINDOW}) AS gap")
        .groupBy("job_id")
        .agg(
            *aliased_exprs(
                first_seen="min(run_date)",
                last_seen="max(run_date)",
                days_seen="int(count(*))",
                days_listed="datediff(max(run_date), min(run_date)) + 1",
                longest_gap="max(gap)",
            )
        )
    )


def build_change_history(prepared: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each job's title and salary text, with one row per version.

    A job's first row on each date defines its state. `valid_to` is the next version's start date.
    """
    job_states = prepared.filter("job_id IS NOT NULL").selectExpr(
        "job_id", "run_date", "row_id", "struct(job_title, salary) AS state"
    )
    daily_states = keep_first_per_key(
        job_states, ["job_id", "run_date"], ["row_id"]
    ).selectExpr(
        "*",
        f"state <=> lag(state) {_JOB_DATE_WINDOW} AS unchanged",
        f"row_number() {_JOB_DATE_WINDOW} AS day_no",
        "count(*) OVER (PARTITION BY job_id) AS day_count",
    )
    return daily_states.filter("NOT unchanged").selectExpr(
        "job_id",
        f"row_number() {_JOB_DATE_WINDOW} AS version",
        "state.*",
        "run_date AS valid_from",
        f"lead(run_date) {_JOB_DATE_WINDOW} AS valid_to",
        f"int(coalesce(lead(day_no) {_JOB_DATE_WINDOW}, day_count + 1) - day_no) AS days_seen",
    )


def find_active_jobs(postings: DataFrame) -> DataFrame:
    """Return the distinct ids of jobs that appear in any search on its latest run date."""
    valid_postings = postings.filter(is_present("job_id") & is_present("source_url"))
    search_results = valid_postings.selectExpr(_SEARCH_URL_EXPR, "job_id", "run_date")
    latest_dates = checkpoint(
        search_results.groupBy("search_url").agg(*aliased_exprs(latest="max(run_date)"))
    )
    latest_results = lookup_join(
        search_results, latest_dates, "search_url", ["job_id"]
    ).filter("run_date = latest")
    return latest_results.select("job_id").distinct()


def search_churn(prepared: DataFrame) -> DataFrame:
    """Count the jobs added, kept and removed per search and date since the previous run date.

    A job is kept if it last appeared in the search on the search's previous run date. Only the
    latest of the jobs' previous dates can match, which avoids a self-join across dates.
    """
    search_window = "OVER (PARTITION BY search_url ORDER BY run_date)"
    return (
        prepared.filter("job_id IS NOT NULL AND source_url IS NOT NULL")
        .selectExpr(_SEARCH_URL_EXPR, "job_id", "run_date")
        .distinct()
        .selectExpr(
            "*",
            "lag(run_date) OVER (PARTITION BY search_url, job_id ORDER BY run_date) AS seen",
        )
        .groupBy("search_url", "run_date", "seen")
        .agg(*aliased_exprs(jobs="count(*)"))
        .groupBy("search_url", "run_date")
        .agg(
            *aliased_exprs(
                latest="max(seen)", latest_jobs="max_by(jobs, seen)", jobs="sum(jobs)"
            )
        )
        .selectExpr(
            "*",
            f"lag(run_date) {search_window} AS previous_date",
            f"lag(jobs, 1, 0) {search_window} AS previous_jobs",
        )
        .selectExpr("*", "if(latest = previous_date, latest_jobs, 0) AS kept")
        .selectExpr(
            "search_url",
            "run_date",
            "previous_date",
            "jobs",
            "jobs - kept AS added",
            "kept",
            "previous_jobs - kept AS removed",
        )
    )
