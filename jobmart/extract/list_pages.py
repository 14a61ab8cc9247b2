"""Extract job cards from stored search result pages and check page quality and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobmart.extract.runs import explode_planned_pages, filter_to_run_ranges
from jobmart.functions.elements import Layout, Tag, every, extract, first
from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.functions.markup import classify_fetch_problem
from jobmart.functions.text import NOT_AVAILABLE, is_present, job_id_from_link
from jobmart.operators.dedup import drop_duplicate_records, keep_first_per_key
from jobmart.operators.joins import fits_broadcast, prefilter_by_keys
from jobmart.operators.shaping import ensure_parallelism
from jobmart.schemas import LIST_TEXT_COLUMNS
from jobmart.session import SMALL_BATCH_SETTINGS
from jobmart.workspace import checkpoint

EXPECTED_CARDS = 10
USABLE_PAGE_PREDICATE = "problem IS NULL AND size(cards) > 0"
CARD_COLUMNS = tuple(name for name in LIST_TEXT_COLUMNS if name != "salary_note")

# Selectors for the fields on the job board's search result page.
CARD_TAG = Tag("div", "info-container")
DATE = Tag("div", "date-container")
_ROLE_ATTRIBUTE = "data-gtm-joblist"
_TITLE_LINK = (Tag("h2"), Tag("a", attribute=_ROLE_ATTRIBUTE, equals="職缺-職缺名稱"))
_INFO_TAGS = Tag("div", "info-tags")
_CARD_TEXTS = {
    "job_title": first(*_TITLE_LINK),
    "company": first(Tag("a", attribute=_ROLE_ATTRIBUTE, equals="職缺-公司名稱")),
    "industry": first(
        Tag("span", attribute=_ROLE_ATTRIBUTE, contains="職缺-產業"), Tag("a")
    ),
    "location": first(
        _INFO_TAGS, Tag("a", attribute=_ROLE_ATTRIBUTE, contains="職缺-地區")
    ),
    "experience": first(
        _INFO_TAGS, Tag("a", attribute=_ROLE_ATTRIBUTE, contains="職缺-經歷")
    ),
    "education": first(
        _INFO_TAGS, Tag("a", attribute=_ROLE_ATTRIBUTE, contains="職缺-學歷")
    ),
    "salary": first(
        _INFO_TAGS, Tag("a", attribute=_ROLE_ATTRIBUTE, contains="職缺-薪資")
    ),
}
_CARD_LAYOUT = {
    **_CARD_TEXTS,
    "href": first(*_TITLE_LINK, read="href"),
    "tags": every(Tag("div", "info-othertags"), Tag("a")),
}
PAGE_LAYOUT = {"cards": every(CARD_TAG, read=_CARD_LAYOUT), "dates": every(DATE)}

# Minimal layout for counting cards and dates without extracting their text.
_COUNT_ONLY_LAYOUT = {
    "cards": every(CARD_TAG, read="href"),
    "dates": every(DATE, read="href"),
}


def parse_list_pages(pages: DataFrame, layout: Layout = PAGE_LAYOUT) -> DataFrame:
    """Add `problem`, `cards` and `dates`. Set `html` to null unless the page has a problem."""
    parsed = pages.withColumns(
        {"problem": classify_fetch_problem("html"), "_page": extract("html", layout)}
    )
    return parsed.selectExpr(
        "* EXCEPT (html, _page)", "_page.*", "if(problem IS NULL, NULL, html) AS html"
    )


def parse_run_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse the pages within each run's page range once, and add the run's columns.

    Other pages are filtered out at the scan. If `runs` is too large to broadcast, it is joined
    after parsing.
    """

    def parse_and_checkpoint(df: DataFrame) -> DataFrame:
        return checkpoint(
            parse_list_pages(ensure_parallelism(df, pages)), SMALL_BATCH_SETTINGS
        )

    if fits_broadcast(runs):
        return parse_and_checkpoint(filter_to_run_ranges(pages, runs, "page_id"))
    page_ids = checkpoint(
        filter_to_run_ranges(pages.drop("html"), runs, "page_id").select("page_id")
    )
    return filter_to_run_ranges(
        parse_and_checkpoint(prefilter_by_keys(pages, page_ids)), runs, "page_id"
    )


def explode_cards(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per card with the page columns, a 0-based `pos` and the card columns.

    Missing fields default to `N/A`. Dates are outside the card elements, so they are matched to
    cards by position.
    """
    page_columns = [
        c
        for c in parsed_pages.columns
        if c not in ("cards", "dates", "problem", "html")
    ]
    pairs = "arrays_zip(cards, dates)"
    default = literal(NOT_AVAILABLE)
    return (
        parsed_pages.filter("problem IS NULL")
        .selectExpr(*page_columns, f"posexplode({pairs}) AS (pos, pair)")
        .filter("pair.cards IS NOT NULL")
        .withColumn("job_id", job_id_from_link("pair.cards.href"))
        .selectExpr(
            "*",
            *(
                f"coalesce(pair.cards.{name}, {default}) AS {name}"
                for name in _CARD_TEXTS
            ),
            f"if(size(pair.cards.tags) > 0, array_join(pair.cards.tags, ', '), {default}) AS tags",
            f"coalesce(pair.dates, {default}) AS update_date",
            "url AS source_url",
        )
        .selectExpr(*page_columns, "pos", *CARD_COLUMNS)
    )


def extract_cards(pages: DataFrame) -> DataFrame:
    """Extract cards from distinct pages, deduplicating after parsing to avoid shuffling HTML."""
    parsed = parse_list_pages(pages.select("page_id", "url", "html")).drop("html")
    return explode_cards(drop_duplicate_records(parsed, "page_id")).drop("url")


def get_first_card_per_job(pages: DataFrame) -> DataFrame:
    """Return the earliest card per job across all pages, excluding cards without a job ID."""
    cards = explode_cards(
        parse_list_pages(pages.select("page_id", "url", "html"))
    ).drop("url")
    return keep_first_per_key(
        cards.filter(is_present("job_id")), ["job_id"], ["page_id", "pos"]
    )


def get_first_usable_fetches(parsed_pages: DataFrame) -> DataFrame:
    """Return the earliest fetch attempt that yielded cards for each run and page number."""
    return keep_first_per_key(
        parsed_pages.filter(USABLE_PAGE_PREDICATE),
        ["run_id", "page_no"],
        ["attempt", "page_id"],
    )


def blocked_pages(pages: DataFrame) -> DataFrame:
    """Return deduplicated failed and bot-challenge fetches with their `reason` and HTML."""
    reason = (
        col("problem") if "problem" in pages.columns else classify_fetch_problem("html")
    )
    classified = pages.select(
        "page_id", "run_id", "page_no", "url", reason.alias("reason"), "html"
    )
    return drop_duplicate_records(classified.filter("reason IS NOT NULL"), "page_id")


def _classify_pages(parsed_pages: DataFrame) -> DataFrame:
    status = f"""
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN cards = 0 THEN 'empty'
             WHEN cards < {EXPECTED_CARDS} THEN 'low'
             ELSE 'ok'
        END"""
    count_exprs = ("size(cards) AS cards", "size(dates) AS dates")
    return (
        parsed_pages.selectExpr("page_id", "run_id", *count_exprs, "problem")
        .distinct()
        .selectExpr(
            "* EXCEPT (problem)", f"{status} AS status", "dates < cards AS dates_short"
        )
    )


def check_page_quality(pages: DataFrame) -> DataFrame:
    """Count the cards and dates on each distinct page and assign a quality status."""
    return _classify_pages(parse_list_pages(pages, _COUNT_ONLY_LAYOUT))


def thin_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return successfully fetched pages with no cards, too few cards or fewer dates than cards."""
    return _classify_pages(parsed_pages.filter("problem IS NULL")).filter(
        "status <> 'ok' OR dates_short"
    )


def check_page_coverage(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each page planned by an HTML-capture run as `ok`, `unusable` or `missing`."""
    fetch_summary = (
        parse_list_pages(pages, _COUNT_ONLY_LAYOUT)
        .selectExpr(
            "run_id", "page_no", "attempt", "page_id", f"{USABLE_PAGE_PREDICATE} AS ok"
        )
        .distinct()
        .groupBy("run_id", "page_no")
        .agg(
            *aliased_exprs(
                fetches="count(*)", best="min(if(ok, struct(attempt, page_id), NULL))"
            )
        )
    )
    status = "if(fetches IS NULL, 'missing', if(best IS NULL, 'unusable', 'ok'))"
    return (
        explode_planned_pages(runs.filter("capture = 'html'"))
        .join(fetch_summary, ["run_id", "page_no"], "left")
        .selectExpr(
            "run_id",
            "page_no",
            "url",
            "coalesce(fetches, 0) AS fetches",
            "best.page_id",
            f"{status} AS status",
        )
    )
