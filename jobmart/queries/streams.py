"""Streaming queries. Each runs until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.queries.files import UPSERT_KEEP_FIRST_SQL
from jobmart.queries.shared_sql import PREPARED_SQL
from jobmart.sources.tables import read_optional_table, stream_table
from jobmart.streaming import ingest, monitors
from jobmart.workspace import scratch_folder


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest search pages as they arrive, adding only new jobs to the category stores."""
    pages = stream_table(spark, data_dir, "list_pages")
    return ingest.ingest_pages(pages, scratch_folder(spark, "ingest")).catch_up()


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into the category stores and return their main columns."""
    job = ingest.upsert_records(
        stream_table(spark, data_dir, "job_records"),
        scratch_folder(spark, "upsert"),
        read_optional_table(spark, data_dir, "stored_jobs"),
    )
    keys = ("jobcat_short", "job_id", "origin", "source_id")
    return job.catch_up().selectExpr(
        *keys, "job_title", "company", "salary_avg", "tools"
    )


STREAM_STORE_UPSERT_SQL = f"""
SELECT jobcat_short, job_id, origin, source_id, job_title, company, salary_avg, tools
FROM ({UPSERT_KEEP_FIRST_SQL})"""


def stream_enrich_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the job card and detail page streams and measure enrichment latency per job."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("job_cards", "detail_pages")
    )
    return monitors.pair_cards_with_details(
        *streams, scratch_folder(spark, "pairs")
    ).catch_up()


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly crawl metrics for failed fetches, challenge pages and retries."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("list_pages", "detail_pages")
    )
    return monitors.watch_crawl_health(
        *streams, scratch_folder(spark, "health")
    ).catch_up()


def stream_industry_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily posting counts and mean salary per industry."""
    postings = stream_table(spark, data_dir, "postings")
    return monitors.track_industry_pay(
        postings, scratch_folder(spark, "pay")
    ).catch_up()


STREAM_INDUSTRY_PAY_SQL = f"""WITH {PREPARED_SQL}
SELECT run_date, industry, count(*) AS postings, count(*) FILTER (is_remote) AS remote_postings,
       avg(pay) AS mean_salary
FROM prepared WHERE industry IS NOT NULL GROUP BY ALL"""
