"""Transformations for browser-captured job cards, from runs that did not store HTML."""

from pyspark.sql import DataFrame

from jobmart.extract.list_pages import CARD_COLUMNS
from jobmart.extract.runs import with_run_metadata
from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.functions.salary import (
    is_unparseable_salary,
    salary_shape,
    with_parsed_salary,
)
from jobmart.functions.text import (
    NOT_AVAILABLE,
    is_present,
    job_id_from_link,
    joined_tags,
    stripped,
)
from jobmart.operators.dedup import (
    drop_duplicate_records,
    keep_first_per_key,
    keep_first_and_count,
)
from jobmart.operators.joins import lookup_join
from jobmart.operators.shaping import with_column_no_pushdown
from jobmart.schemas import NUMERIC_COLUMNS

_RAW_COLUMN_NAMES = {
    "job_title": "title",
    "company": "company",
    "industry": "industry",
    "location": "location",
    "experience": "experience",
    "education": "education",
    "salary": "salary",
    "update_date": "date_text",
}


def with_job_id(cards: DataFrame) -> DataFrame:
    """Add the `job_id` parsed from each card's link, defaulting to `N/A`."""
    return with_column_no_pushdown(cards, "job_id", job_id_from_link("href"))


def with_clean_texts(cards: DataFrame) -> DataFrame:
    """Trim text fields, concatenate tags and fill missing values with `N/A`."""
    text_columns = {
        name: stripped(raw_name, default=NOT_AVAILABLE)
        for name, raw_name in _RAW_COLUMN_NAMES.items()
    }
    return cards.withColumns({**text_columns, "tags": joined_tags("tags")})


def build_list_rows(cards: DataFrame) -> DataFrame:
    """Return one cleaned row per distinct card, with no null values."""
    cleaned = with_clean_texts(with_job_id(drop_duplicate_records(cards, "card_id")))
    return cleaned.selectExpr(
        "card_id", *(name for name in CARD_COLUMNS if name != "source_url")
    )


def parse_card_salaries(cards: DataFrame) -> DataFrame:
    """Parse each distinct card's salary text into monthly amounts and a salary note."""
    salaries = (
        cards.select("card_id", "salary")
        .distinct()
        .withColumn("salary", stripped("salary"))
    )
    return with_parsed_salary(salaries).selectExpr(
        "card_id", *NUMERIC_COLUMNS, "salary_note"
    )


def find_unparseable_salary_formats(cards: DataFrame) -> DataFrame:
    """Group unparseable salary strings by format to show which parsing rules are missing."""
    return (
        cards.withColumn("text", stripped("salary"))
        .filter(is_unparseable_salary("text"))
        .groupBy("text")
        .agg(*aliased_exprs(cards="count(DISTINCT card_id)", first_seen="min(seen_at)"))
        .groupBy(salary_shape("text").alias("shape"))
        .agg(
            *aliased_exprs(
                cards="sum(cards)",
                texts="count(*)",
                example="min(text)",
                first_seen="min(first_seen)",
            )
        )
    )


def deduplicate_cards_per_page(cards: DataFrame) -> DataFrame:
    """Keep the first card per job and page, with its occurrence count in `copies`."""
    keys = ["run_id", "page_no", "job_id"]
    card_positions = with_job_id(cards).selectExpr(*keys, "card_id", "pos").distinct()
    return keep_first_and_count(card_positions, keys, ["pos", "card_id"])


def get_stored_job_ids(stored_jobs: DataFrame) -> DataFrame:
    """Return the distinct job IDs in each category store."""
    return (
        stored_jobs.filter(is_present("job_id"))
        .select("jobcat_short", "job_id")
        .distinct()
    )


def find_jobs_to_fetch(
    cards: DataFrame, runs: DataFrame, stored_jobs: DataFrame, detail_base_url: str
) -> DataFrame:
    """Return jobs missing from their category store, with their earliest card and detail URL."""
    keys = ["jobcat_short", "job_id"]
    run_categories = with_run_metadata(runs).select("run_id", "jobcat_short")
    job_cards = (
        with_job_id(lookup_join(cards, run_categories, "run_id", spread_by=["card_id"]))
        .filter(is_present("job_id"))
        .selectExpr(*keys, "card_id", "seen_at AS first_seen")
    )
    return (
        keep_first_per_key(job_cards, keys, ["first_seen", "card_id"])
        .join(get_stored_job_ids(stored_jobs), keys, "left_anti")
        .selectExpr("*", f"concat({literal(detail_base_url)}, job_id) AS detail_url")
    )
