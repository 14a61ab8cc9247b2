"""Job card queries: cleaning, salary parsing, deduplication, snapshots and the detail fetch queue."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.extract import cards
from jobmart.plans.snapshots import flush_counts, snapshot_cards
from jobmart.queries.shared_sql import CARDS_SQL, category, join_non_null, strip, to_utc
from jobmart.sources.tables import read_optional_table, read_table
from jobmart.workspace import scratch_folder

DETAIL_BASE_URL = "https://board.example/job/"


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_cards")


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw cards to list rows: trim text, fill defaults, extract the job id and join tags."""
    return cards.build_list_rows(_read_cards(spark, data_dir))


def _cleaned_sql(*columns: str) -> str:
    return ", ".join(f"coalesce({strip(name)}, 'N/A') AS {name}" for name in columns)


CLEAN_CARDS_SQL = f"""WITH {CARDS_SQL},
named AS (
    SELECT *, title AS job_title, date_text AS update_date,
           list_transform(tags, lambda tag: {strip("tag")}) AS items
    FROM cards)
SELECT card_id, {_cleaned_sql("job_title")}, job_id,
       {_cleaned_sql("company", "industry", "location", "experience", "education", "salary")},
       if(list_count(items) > 0, {join_non_null("items", ", ")}, 'N/A') AS tags,
       {_cleaned_sql("update_date")}
FROM named"""


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's monthly, yearly, hourly or daily salary into monthly amounts and a note."""
    return cards.parse_card_salaries(_read_cards(spark, data_dir))


_SALARIES_SQL = f"""{CARDS_SQL},
quotes AS (
    SELECT card_id, seen_at, {strip("salary")} AS text,
           translate(replace(text, ',', ''), '０１２３４５６７８９', '0123456789') AS plain,
           regexp_extract(plain, '^(.)薪([0-9]{{1,12}})(?:~([0-9]{{1,12}}))?元',
                          ['p', 'a', 'b']) AS m,
           try_cast(m['a'] AS BIGINT) AS a, try_cast(m['b'] AS BIGINT) AS b,
           if(m['p'] IN ('月', '年') OR b IS NULL, m['p'], NULL) AS period
    FROM cards),
salaries AS (
    SELECT *, CASE period WHEN '月' THEN a WHEN '年' THEN a // 12 WHEN '時' THEN a * 176
                          WHEN '日' THEN a * 22 END AS salary_min,
           CASE period WHEN '月' THEN b WHEN '年' THEN b // 12 END AS salary_max,
           if(salary_max > 0, (salary_min + salary_max) / 2, salary_min) AS salary_avg,
           CASE WHEN text IS NULL OR text IN ('', '待遇面議') THEN '無薪資資訊'
                WHEN period = '月' THEN if(b > 0, '', '最低保證薪資')
                WHEN period = '年' THEN '年薪轉換為月薪'
                WHEN period = '時' THEN '推估（時薪 × 8小時 × 22天）'
                WHEN period = '日' THEN '推估（日薪 × 22天）'
                ELSE '無法解析薪資格式' END AS salary_note
    FROM quotes)"""

PARSE_SALARY_SQL = f"""WITH {_SALARIES_SQL}
SELECT card_id, salary_min, salary_max, salary_avg, salary_note FROM salaries"""


def unparsed_salary_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the salary strings that match no parsing rule, grouped by format."""
    return cards.find_unparseable_salary_formats(_read_cards(spark, data_dir))


UNPARSED_SALARY_FORMATS_SQL = f"""WITH {_SALARIES_SQL}
SELECT regexp_replace(plain, '[0-9]+', '#', 'g') AS shape, count(*) AS cards,
       count(DISTINCT text) AS texts, min(text) AS example, min(seen_at) AS first_seen
FROM salaries WHERE salary_note = '無法解析薪資格式' GROUP BY shape"""


def dedup_in_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cards within each search page, keeping the first card per job."""
    return cards.deduplicate_cards_per_page(_read_cards(spark, data_dir))


DEDUP_IN_PAGE_SQL = f"""WITH {CARDS_SQL}
SELECT run_id, page_no, job_id, first(card_id ORDER BY pos, card_id) AS card_id, min(pos) AS pos,
       count(*) AS copies
FROM cards GROUP BY run_id, page_no, job_id"""


def incremental_flushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards, new jobs and cumulative jobs for each five-page flush of each run."""
    return flush_counts(
        _read_cards(spark, data_dir), read_table(spark, data_dir, "crawl_runs")
    )


INCREMENTAL_FLUSHES_SQL = f"""WITH {CARDS_SQL},
flushed AS (
    SELECT run_id, job_id, least(ceil(page_no / 5) * 5, end_page)::INT AS flush_page,
           min(flush_page) OVER (PARTITION BY run_id, job_id) AS first_flush
    FROM cards JOIN crawl_runs USING (run_id) WHERE page_no BETWEEN start_page AND end_page),
counted AS (
    SELECT run_id, flush_page, count(*) AS cards,
           count(DISTINCT job_id) FILTER (flush_page = first_flush) AS jobs_added
    FROM flushed GROUP BY ALL)
SELECT *, sum(jobs_added) OVER (PARTITION BY run_id ORDER BY flush_page)::BIGINT AS jobs_total
FROM counted"""


def cumulative_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cumulative snapshots of each run's distinct jobs at every fifth page and its end page."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return snapshot_cards(
        _read_cards(spark, data_dir), runs, scratch_folder(spark, "snapshots")
    )


CUMULATIVE_SNAPSHOTS_SQL = f"""WITH {CARDS_SQL},
planned AS (SELECT *, unnest(generate_series(start_page, end_page))::INT AS to_page FROM crawl_runs)
SELECT run_id, to_page,
       concat(replace(output_csv, '.csv', ''), '_jobcat_', {category("query_params")}, '_',
              strftime({to_utc("started_at")}, '%Y%m%d'), '_pages_', start_page, '_to_', to_page,
              '.csv') AS output_name,
       count(*) AS cards, count(DISTINCT job_id) AS jobs
FROM planned JOIN cards USING (run_id)
WHERE (to_page % 5 = 0 OR to_page = end_page) AND page_no BETWEEN start_page AND to_page
GROUP BY ALL"""


def detail_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly seen jobs missing from their category store, with the detail page URL to fetch."""
    return cards.find_jobs_to_fetch(
        _read_cards(spark, data_dir),
        read_table(spark, data_dir, "crawl_runs"),
        read_optional_table(spark, data_dir, "stored_jobs"),
        DETAIL_BASE_URL,
    )


DETAIL_FETCH_QUEUE_SQL = f"""WITH {CARDS_SQL},
seen AS (
    SELECT {category("query_params")} AS jobcat_short, job_id, card_id, seen_at AS first_seen
    FROM cards JOIN crawl_runs USING (run_id) WHERE job_id <> 'N/A'
    QUALIFY row_number() OVER (PARTITION BY jobcat_short, job_id ORDER BY seen_at, card_id) = 1)
SELECT *, '{DETAIL_BASE_URL}' || job_id AS detail_url
FROM seen ANTI JOIN stored_jobs USING (jobcat_short, job_id)"""
