"""Queries for crawl planning, fetch quality checks and extraction from stored pages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from jobmart.extract import detail_pages, list_pages
from jobmart.extract.drift import detect_field_drift
from jobmart.extract.runs import explode_planned_pages, resume_runs
from jobmart.operators.dedup import drop_duplicate_records
from jobmart.plans import chains
from jobmart.plans.archive import archive, build_manifest
from jobmart.plans.collect import collect
from jobmart.plans.crawl import crawl
from jobmart.plans.enrich import enrich, quarantine_details
from jobmart.queries.shared_sql import to_utc
from jobmart.schemas import ENRICHED_COLUMNS
from jobmart.sources.tables import read_for_parsing, read_optional_table, read_table
from jobmart.workspace import scratch_folder

SECOND_SESSION_START = datetime(2026, 1, 17, tzinfo=UTC)

_PAGE_URL_SQL = """
    base_url || '?' || query_params || '&' || replace(pagination, '{page}', page_no::TEXT)"""


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_runs")


def _read_runs_and_pages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("crawl_runs", "list_pages", "detail_pages")
    return [read_table(spark, data_dir, name) for name in table_names]


def _read_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "list_pages")


def _read_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "detail_pages")


def url_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every search page URL in each run's page range for a full recrawl."""
    return explode_planned_pages(_read_runs(spark, data_dir)).selectExpr(
        "run_id", "page_no", "url"
    )


URL_FRONTIER_SQL = f"""SELECT run_id, page_no::INT AS page_no, {_PAGE_URL_SQL} AS url
FROM (SELECT *, unnest(generate_series(start_page, end_page)) AS page_no FROM crawl_runs)"""


def resume_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each run's remaining search page URLs, starting from its checkpoint."""
    pages = explode_planned_pages(resume_runs(_read_runs(spark, data_dir)))
    return pages.selectExpr("run_id", "page_no", "url", "resumed")


RESUME_FRONTIER_SQL = f"""WITH marked AS (
    SELECT *, try_cast(marker_json AS JSON) -> '$.last_page' AS member,
           if(json_type(member) IN ('BIGINT', 'UBIGINT'), try_cast(member AS BIGINT), 1) AS marker
    FROM crawl_runs)
SELECT run_id, page_no::INT AS page_no, {_PAGE_URL_SQL} AS url, marker > start_page AS resumed
FROM (SELECT *, unnest(generate_series(greatest(start_page, marker), end_page)) AS page_no
      FROM marked)"""


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned search pages with stored pages to find those that need refetching."""
    return list_pages.check_page_coverage(
        _read_runs(spark, data_dir), _read_list_pages(spark, data_dir)
    )


def list_page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each search page for blocking, low yield and mismatches between dates and cards."""
    return list_pages.check_page_quality(_read_list_pages(spark, data_dir))


def blocked_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search page fetches that failed or hit a bot challenge, with the reason and HTML."""
    return list_pages.blocked_pages(read_table(spark, data_dir, "list_pages"))


def extract_list_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every job card from the stored search pages, with its date and source page."""
    return list_pages.extract_cards(_read_list_pages(spark, data_dir))


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's description and other conditions, with the matched layout rule."""
    parsed_pages = detail_pages.with_description(_read_detail_pages(spark, data_dir))
    columns = ("fetch_id", "job_id", "rule", "job_description", "other_conditions")
    return drop_duplicate_records(parsed_pages.selectExpr(*columns), "fetch_id")


def extract_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's categories, working conditions, language, tools and skills."""
    pages = _read_detail_pages(spark, data_dir).selectExpr("fetch_id", "job_id", "html")
    return drop_duplicate_records(
        detail_pages.with_fields(pages).drop("html"), "fetch_id"
    )


def quarantine_failed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine jobs for which no detail page fetch yielded a description."""
    pages = read_table(spark, data_dir, "detail_pages")
    return quarantine_details(pages, scratch_folder(spark, "quarantine"))


def archive_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every fetch by page kind and date, and return the archive manifest."""
    pages = (
        read_table(spark, data_dir, name) for name in ("list_pages", "detail_pages")
    )
    return build_manifest(archive(*pages, scratch_folder(spark, "archive")))


ARCHIVE_RAW_PAGES_SQL = f"""
SELECT kind, {to_utc("fetched_at")}::DATE AS fetch_date, count(*) AS pages,
       count(DISTINCT url) AS urls, count(*) - count(html) AS failed,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT 'list' AS kind, page_id, fetched_at, url, html FROM list_pages
      UNION SELECT 'detail', fetch_id, fetched_at, url, html FROM detail_pages)
GROUP BY ALL"""


def collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the list job, parsing each run's stored search pages into deduplicated postings."""
    output_dir = scratch_folder(spark, "collect")
    return collect(
        _read_runs(spark, data_dir),
        read_table(spark, data_dir, "list_pages"),
        output_dir,
    )


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detail job on all postings file records, using today's UTC date in output names."""
    return enrich(
        read_for_parsing(spark, data_dir, "posting_files"),
        read_table(spark, data_dir, "detail_pages"),
        scratch_folder(spark, "enrich"),
        run_date=datetime.now(UTC).date(),
    )


def incremental_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable crawl and return the category stores, with `run_id` set for new jobs."""
    stores = crawl(
        *_read_runs_and_pages(spark, data_dir),
        scratch_folder(spark, "crawl"),
        read_optional_table(spark, data_dir, "stored_jobs"),
    )
    run_id_expr = "if(origin = 'new', source_id, NULL) AS run_id"
    return stores.selectExpr("jobcat_short", "origin", run_id_expr, *ENRICHED_COLUMNS)


def collect_enrich_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the list, detail and analysis jobs via their files and reconcile record counts."""
    output_dir = scratch_folder(spark, "chain")
    today = datetime.now(UTC).date()
    return chains.collect_enrich_report(
        *_read_runs_and_pages(spark, data_dir), output_dir, today
    )


def crawl_from_written_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl in two sessions, resuming from the first session's CSV, and reconcile each store."""
    return chains.crawl_in_sessions(
        *_read_runs_and_pages(spark, data_dir),
        scratch_folder(spark, "sittings"),
        read_optional_table(spark, data_dir, "stored_jobs"),
        SECOND_SESSION_START,
    )


def extraction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each extracted field's daily missing-value rate and flag sudden increases."""
    return detect_field_drift(
        _read_list_pages(spark, data_dir), _read_detail_pages(spark, data_dir)
    )
