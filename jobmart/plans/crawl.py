"""Resumable crawl: extract new jobs from stored pages, enrich them and load the category stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jobmart.extract.detail_pages import prefilter_pages, with_details
from jobmart.extract.list_pages import (
    CARD_COLUMNS,
    USABLE_PAGE_PREDICATE,
    blocked_pages,
    explode_cards,
    get_first_usable_fetches,
    parse_run_pages,
)
from jobmart.extract.runs import filter_runs, with_run_metadata, resume_runs
from jobmart.functions.expressions import aliased_exprs
from jobmart.functions.markup import classify_fetch_problem
from jobmart.functions.salary import with_parsed_salary
from jobmart.functions.skills import skills_as_words
from jobmart.functions.text import BLANK
from jobmart.operators.dedup import drop_duplicate_records, keep_first_per_key
from jobmart.operators.shaping import union_all
from jobmart.plans.upsert import (
    STORE_KEYS,
    csv_job_store,
    from_enriched_records,
    from_stored_jobs,
)
from jobmart.schemas import (
    ENRICHED_COLUMNS,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    job_column_types,
    schema,
)
from jobmart.session import SMALL_BATCH_SETTINGS
from jobmart.sources.files import empty_dataframe, read_files, write_tables
from jobmart.sources.stores import InsertOnlyStore
from jobmart.sources.versions import latest_version, new_version
from jobmart.workspace import checkpoint

PROGRESS_SCHEMA = schema(run_id=LONG, last_page=LONG)
RECORD_SCHEMA = schema(
    jobcat_short=TEXT, run_id=LONG, **job_column_types(ENRICHED_COLUMNS)
)
SIGHTING_SCHEMA = schema(
    jobcat_short=TEXT,
    started_at=TIMESTAMP,
    run_id=LONG,
    page_no=INT,
    pos=INT,
    **job_column_types(CARD_COLUMNS),
)


def crawl(
    runs: DataFrame,
    list_pages: DataFrame,
    detail_pages: DataFrame,
    output: str,
    stored_jobs: DataFrame | None = None,
    run_ids: Sequence[int] | None = None,
    first_page: int | None = None,
    last_page: int | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Resume each run, insert new jobs into its category store, and return all stored rows.

    `run_ids`, `first_page` and `last_page` filter the input. `output` contains the CSV `stores`
    (seeded from `stored_jobs` only when empty), a JSON copy of the new jobs in `new_records`,
    and one version of `state` per execution:

    - `progress`: each run's high-water mark of contiguously ingested pages
    - `waiting_jobs`: new jobs without a usable detail page, retried on the next execution
    - `outcomes`: counts of `seen`, `added` and `failed` jobs per category
    - `blocked_pages`: search page fetches that failed or returned a challenge page

    State is saved after the data and inserts are idempotent, so restarting after an interruption
    at any point neither loses nor duplicates a job.
    """
    spark = runs.sparkSession
    stores = csv_job_store(spark, f"{output}/stores", byte_order_mark)
    json_store = InsertOnlyStore(
        spark,
        f"{output}/new_records",
        RECORD_SCHEMA,
        keys=STORE_KEYS,
        order=["run_id"],
        partition_by=["jobcat_short"],
        file_format="json",
    )
    progress, pending_jobs = _load_saved_state(spark, f"{output}/state")
    seed_dfs = (
        [from_stored_jobs(stored_jobs)]
        if stored_jobs is not None and stores.is_empty()
        else []
    )

    resumed_runs = with_run_metadata(
        resume_runs(filter_runs(runs, run_ids), progress)
    ).selectExpr("run_id", "jobcat_short", "started_at", "start_page", "end_page")
    resumed_runs = checkpoint(resumed_runs)
    parsed_pages = parse_run_pages(
        list_pages, filter_runs(resumed_runs, None, first_page, last_page)
    )
    cards = explode_cards(get_first_usable_fetches(parsed_pages)).selectExpr(
        *SIGHTING_SCHEMA.names
    )
    order_by = ["started_at", "run_id", "page_no", "pos"]
    seen_jobs = checkpoint(
        keep_first_per_key(union_all([cards, pending_jobs]), STORE_KEYS, order_by)
    )
    existing_keys = (
        seed_dfs[0].select(*STORE_KEYS).distinct()
        if seed_dfs
        else stores.rivals_of(seen_jobs)
    )
    new_jobs = checkpoint(seen_jobs.join(existing_keys, list(STORE_KEYS), "left_anti"))

    detailed_jobs = checkpoint(
        _with_first_usable_page(new_jobs, detail_pages), SMALL_BATCH_SETTINGS
    )
    records = with_parsed_salary(detailed_jobs.filter("reason IS NULL"))
    # Write the JSON first, because the category stores determine which jobs count as new.
    json_store.add(records)
    stores.add(union_all([*seed_dfs, from_enriched_records(records, "run_id")]))

    failed_jobs = detailed_jobs.filter("reason IS NOT NULL")
    state = {
        "progress": _compute_progress(resumed_runs, parsed_pages, progress),
        "waiting_jobs": failed_jobs.selectExpr(
            *SIGHTING_SCHEMA.names, "reason", "html"
        ),
        "outcomes": _count_outcomes(seen_jobs, detailed_jobs),
        "blocked_pages": blocked_pages(parsed_pages),
    }
    with new_version(spark, f"{output}/state") as path:
        write_tables(state, path)
    return stores.read()


def _load_saved_state(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the progress and pending jobs saved by the last completed execution."""
    path = latest_version(spark, folder)
    if path is None:
        return empty_dataframe(spark, PROGRESS_SCHEMA), empty_dataframe(
            spark, SIGHTING_SCHEMA
        )
    return (
        read_files(spark, f"{path}/progress", PROGRESS_SCHEMA),
        read_files(spark, f"{path}/waiting_jobs", SIGHTING_SCHEMA),
    )


def _with_first_usable_page(jobs: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Add details and skills from each job's first usable page, or a failure `reason` and raw HTML.

    One page is parsed per job. It is selected by id and then re-read, which avoids shuffling the
    HTML of usable pages in a join.
    """
    fetches = prefilter_pages(detail_pages, jobs.select("job_id"))
    classified = fetches.select(
        "job_id", "fetch_id", classify_fetch_problem("html").alias("problem")
    )
    selected_fetches = keep_first_per_key(
        classified, ["job_id"], ["problem IS NOT NULL", "fetch_id"]
    )
    selected_fetches = checkpoint(selected_fetches.select("fetch_id"))
    pages = prefilter_pages(detail_pages, selected_fetches).select(
        "job_id", "fetch_id", "html"
    )
    parsed_pages = with_details(
        pages.withColumn("problem", classify_fetch_problem("html")), BLANK
    ).withColumns(
        {
            "skills": skills_as_words("job_description", "other_conditions"),
            "html": expr("if(problem IS NULL, NULL, html)"),
        }
    )
    details = drop_duplicate_records(parsed_pages, "fetch_id").join(
        selected_fetches, "fetch_id"
    )
    reason_expr = expr("if(fetch_id IS NULL, 'never_fetched', problem)")
    return jobs.join(details.hint("merge"), "job_id", "left").withColumn(
        "reason", reason_expr
    )


def _count_outcomes(seen: DataFrame, detailed_jobs: DataFrame) -> DataFrame:
    attempted_jobs = detailed_jobs.selectExpr(
        "jobcat_short", "reason IS NULL AS usable"
    )
    count_exprs = aliased_exprs(
        seen="count_if(usable IS NULL)",
        added="count_if(usable)",
        failed="count_if(NOT usable)",
    )
    return (
        union_all([seen.select("jobcat_short"), attempted_jobs])
        .groupBy("jobcat_short")
        .agg(*count_exprs)
    )


def _compute_progress(
    runs: DataFrame, parsed_pages: DataFrame, saved_progress: DataFrame
) -> DataFrame:
    """Return each run's last page before its first gap, so late-arriving pages are not skipped."""
    ingested_pages = (
        parsed_pages.filter(USABLE_PAGE_PREDICATE)
        .select("run_id", "page_no")
        .distinct()
    )
    expected_pages = ingested_pages.selectExpr(
        "run_id", "page_no + 1L AS page_no"
    ).union(runs.select("run_id", "start_page"))
    gaps = expected_pages.join(ingested_pages, ["run_id", "page_no"], "left_anti")
    progress = gaps.groupBy("run_id").agg(*aliased_exprs(last_page="min(page_no) - 1"))
    return (
        progress.union(saved_progress)
        .groupBy("run_id")
        .agg(*aliased_exprs(last_page="max(last_page)"))
    )
