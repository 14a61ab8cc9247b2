"""End-to-end pipelines that chain jobs, each reading an upstream job's output files."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from jobmart.extract.runs import with_run_metadata
from jobmart.functions.expressions import aliased_exprs
from jobmart.operators.shaping import ensure_parallelism, union_all
from jobmart.plans.collect import collect, read_collected
from jobmart.plans.crawl import crawl
from jobmart.plans.enrich import enrich, enriched_path
from jobmart.plans.report import report
from jobmart.plans.upsert import STORE_KEYS, csv_job_store, from_stored_jobs
from jobmart.schemas import ENRICHED_COLUMNS, LONG, TEXT, job_column_types, schema
from jobmart.sources.files import read_files
from jobmart.sources.store_csv import read_store_files
from jobmart.sources.versions import latest_version

_ENRICHED_CSV_SCHEMA = schema(
    **job_column_types(ENRICHED_COLUMNS, lists=TEXT), file_id=LONG
)


def collect_enrich_report(
    runs: DataFrame,
    list_pages: DataFrame,
    detail_pages: DataFrame,
    output: str,
    run_date: date,
    run_ids: Sequence[int] | None = None,
    first_page: int | None = None,
    last_page: int | None = None,
) -> DataFrame:
    """Collect the selected runs, then enrich and report on every run in `output`.

    The jobs write to the `collect`, `enrich` and `report` subfolders of `output`. CSV output is
    Excel-compatible. Returns the report in long format with an extra `runs` panel, which counts
    the `loaded` records of each run and how many of those were `enriched` or `quarantined`.
    """
    spark = runs.sparkSession
    run_filters = (run_ids, first_page, last_page)
    collect(runs, list_pages, f"{output}/collect", *run_filters, byte_order_mark=True)
    files = ensure_parallelism(read_collected(spark, f"{output}/collect"))
    enrich_output = f"{output}/enrich"
    enrich(
        files,
        detail_pages,
        enrich_output,
        run_date,
        byte_order_mark=True,
        csv_per_file=True,
    )
    version_path = latest_version(spark, enrich_output)
    enriched = read_files(
        spark,
        f"{enriched_path(version_path, run_date)}.csv",
        _ENRICHED_CSV_SCHEMA,
        "csv",
    )
    rows_by_measure = {
        "loaded": spark.read.parquet(f"{version_path}/records").filter(
            "reason IS NULL"
        ),
        "enriched": enriched,
        "quarantined": spark.read.parquet(f"{version_path}/quarantine"),
    }
    indicators = union_all(
        rows.selectExpr("file_id", f"1 AS {name}")
        for name, rows in rows_by_measure.items()
    )
    per_run = indicators.groupBy(*aliased_exprs(item="string(file_id)"))
    per_run = per_run.agg(
        *(count(name).cast("double").alias(name) for name in rows_by_measure)
    )
    panel = per_run.unpivot("item", list(rows_by_measure), "measure", "value")
    return report(files, f"{output}/report").unionByName(
        panel.withColumn("panel", lit("runs"))
    )


def crawl_in_sessions(
    runs: DataFrame,
    list_pages: DataFrame,
    detail_pages: DataFrame,
    output: str,
    stored_jobs: DataFrame,
    split_at: datetime,
) -> DataFrame:
    """Crawl in two sessions: the runs started before `split_at`, then the remaining runs.

    Each session has its own folder in `output`, and the second is seeded from the first one's CSV
    stores. Returns, per session (`sitting`) and category, the stored job counts before and after,
    and a breakdown of the jobs seen into `known`, `added` and `failed`.
    """
    spark = runs.sparkSession
    categories = union_all(
        df.select("jobcat_short") for df in (with_run_metadata(runs), stored_jobs)
    )
    is_before_split = coalesce(col("started_at") < split_at, lit(False))
    first_folder = f"{output}/sitting_1"
    second_folder = f"{output}/sitting_2"

    def run_session(
        session_no: int, session_runs: DataFrame, folder: str, seed_jobs: DataFrame
    ) -> DataFrame:
        store = csv_job_store(spark, f"{folder}/stores")
        before = from_stored_jobs(seed_jobs) if store.is_empty() else store.read()
        after = crawl(
            session_runs,
            list_pages,
            detail_pages,
            folder,
            seed_jobs,
            byte_order_mark=True,
        )
        return _reconcile_job_counts(categories, before, after, folder).selectExpr(
            f"{session_no} AS sitting", "*"
        )

    first_counts = run_session(
        1, runs.filter(is_before_split), first_folder, stored_jobs
    )
    reloaded_jobs = read_store_files(
        spark, first_folder, report_to=f"{second_folder}/store_problems"
    )
    return first_counts.union(
        run_session(2, runs.filter(~is_before_split), second_folder, reloaded_jobs)
    )


def _reconcile_job_counts(
    categories: DataFrame, before: DataFrame, after: DataFrame, folder: str
) -> DataFrame:
    spark = after.sparkSession
    state_path = latest_version(spark, f"{folder}/state")
    outcomes = spark.read.parquet(f"{state_path}/outcomes")
    existing_jobs = (
        before.select(*STORE_KEYS).distinct().selectExpr("jobcat_short", "1 AS held")
    )
    combined = union_all(
        [categories, existing_jobs, after.select(*STORE_KEYS), outcomes]
    ).fillna(0)
    return combined.groupBy("jobcat_short").agg(
        *aliased_exprs(
            jobs_before="sum(held)",
            jobs_seen="sum(seen)",
            known="sum(seen - added - failed)",
            added="sum(added)",
            failed="sum(failed)",
            jobs_after="count(job_id)",
        )
    )
