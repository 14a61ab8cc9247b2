"""Extract descriptions, working conditions and requirements from job detail pages."""

from pyspark.sql import DataFrame

from jobmart.functions.elements import Layout, Tag, every, extract, first
from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.functions.markup import classify_fetch_problem
from jobmart.functions.text import ANY, NONE, UNKNOWN
from jobmart.operators.dedup import drop_duplicate_records
from jobmart.operators.joins import prefilter_by_keys
from jobmart.operators.shaping import ensure_parallelism
from jobmart.session import SMALL_BATCH_SETTINGS
from jobmart.workspace import checkpoint

# Headings and row labels on the job board's detail page.
DESCRIPTION_HEADING = "工作內容"
OTHER_CONDITIONS_LABEL = "其他條件"
LANGUAGES_LABEL = "語文條件"
CONDITION_LABELS = {
    "management_responsibility": "管理責任",
    "work_shift": "上班時段",
    "remote_work": "遠端工作",
    "bt_exp": "出差外派",
}


def _build_label_value_layout(*value_path: Tag) -> Layout:
    return {"label": first(Tag("h3", "h3")), "value": first(*value_path)}


# Selectors for the detail page fields. The description can appear in one of three locations.
_CONTENT_CLASS = "job-description__content"
_ROW_TAG = Tag("div", "list-row")
DESCRIPTION_LAYOUT = {
    "paragraph": first(Tag("p", _CONTENT_CLASS)),
    "headings": every(Tag("h2"), read="place"),
    "variants": every(Tag("p", contains=_CONTENT_CLASS), read="place"),
    "wrapped": first(Tag("div", _CONTENT_CLASS), Tag("p")),
    "notes": every(
        _ROW_TAG,
        read=_build_label_value_layout(
            Tag("div", "list-row__data"),
            Tag("div", "job-requirement-table__data"),
            Tag("p", contains="m-0 r3 w-100"),
        ),
    ),
}
FIELD_LAYOUT = {
    "categories": every(Tag("div", "category-item"), Tag("div", "v-popper"), Tag("u")),
    "conditions": every(
        Tag("div", "job-description-table"),
        _ROW_TAG,
        read=_build_label_value_layout(Tag("div", "t3 mb-0")),
    ),
    "requirements": every(
        Tag("div", "job-requirement-table"),
        _ROW_TAG,
        read=_build_label_value_layout(Tag("u")),
    ),
    "tools": every(Tag("a", "tools"), read={"name": first(Tag("u"))}),
    "skills": every(Tag("a", "skills"), read={"name": first(Tag("u"))}),
}


def _get_value_by_label(rows: str, label: str) -> str:
    predicate = (
        f"item -> item.value IS NOT NULL AND contains(item.label, {literal(label)})"
    )
    return f"get(filter({rows}, {predicate}), 0).value"


def _list_or_default(items: str, default: str) -> str:
    non_null_items = f"array_compact({items})"
    return (
        f"if(size({non_null_items}) > 0, {non_null_items}, array({literal(default)}))"
    )


def _build_description_columns() -> dict[str, str]:
    follows_heading = f"""exists(page.headings, h -> h.parent = p.parent
        AND h.position < p.position AND contains(h.text, {literal(DESCRIPTION_HEADING)}))"""
    candidates = (
        "page.paragraph",
        f"get(filter(page.variants, p -> {follows_heading}), 0).text",
        "page.wrapped",
    )
    when_clauses = " ".join(
        f"WHEN {candidate} IS NOT NULL THEN {n}"
        for n, candidate in enumerate(candidates, 1)
    )
    text = f"coalesce({', '.join(candidates)}, '')"
    return {
        "rule": f"CASE {when_clauses} END",
        "described": f"{text} <> ''",
        "job_description": f"if({text} <> '', {text}, {literal(UNKNOWN)})",
        "other_conditions": (
            f"coalesce({_get_value_by_label('page.notes', OTHER_CONDITIONS_LABEL)}, {literal(NONE)})"
        ),
    }


def _build_field_columns(tools_default: str) -> dict[str, str]:
    language = _get_value_by_label("page.requirements", LANGUAGES_LABEL)
    return {
        "job_categories": _list_or_default("page.categories", UNKNOWN),
        **{
            name: f"coalesce({_get_value_by_label('page.conditions', label)}, {literal(UNKNOWN)})"
            for name, label in CONDITION_LABELS.items()
        },
        "languages": f"coalesce(nullif({language}, ''), {literal(ANY)})",
        "tools": _list_or_default("page.tools.name", tools_default),
        "work_skills": _list_or_default("page.skills.name", ANY),
    }


def _with_extracted_columns(
    pages: DataFrame, layout: Layout, columns: dict[str, str]
) -> DataFrame:
    parsed = pages.withColumn("page", extract("html", layout))
    return parsed.select("*", *aliased_exprs(**columns)).drop("page")


def with_description(pages: DataFrame) -> DataFrame:
    """Add `job_description` and `other_conditions`.

    The description comes from the first of three extraction rules that matches, even if its text
    is empty. `rule` is that rule's 1-based index, and `described` is true if the text is non-empty.
    """
    return _with_extracted_columns(
        pages, DESCRIPTION_LAYOUT, _build_description_columns()
    )


def with_fields(pages: DataFrame, tools_default: str = ANY) -> DataFrame:
    """Add categories, working conditions, language, tools and skills, with the board's defaults."""
    return _with_extracted_columns(
        pages, FIELD_LAYOUT, _build_field_columns(tools_default)
    )


def with_details(pages: DataFrame, tools_default: str = ANY) -> DataFrame:
    """Add the `with_description` and `with_fields` columns, parsing each page only once."""
    columns = _build_description_columns() | _build_field_columns(tools_default)
    return _with_extracted_columns(pages, DESCRIPTION_LAYOUT | FIELD_LAYOUT, columns)


def prefilter_pages(pages: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter pages by `keys_df` before any HTML is shuffled. May include false positives."""
    return ensure_parallelism(prefilter_by_keys(pages, keys_df), pages)


def summarize_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Count `fetches` per `job_id` and identify its first successful or latest failed fetch.

    A fetch is successful if rule 1 or 2 yielded a description. `good_id` is the first successful
    fetch. For jobs with none, `last_id` is the latest fetch. Only IDs and timestamps are shuffled.
    """
    flagged_fetches = with_description(pages).selectExpr(
        "job_id", "fetch_id", "fetched_at", "described AND rule < 3 AS good"
    )
    outcomes = flagged_fetches.groupBy("job_id").agg(
        *aliased_exprs(
            fetches="count(DISTINCT fetch_id)",
            good_id="min(if(good, fetch_id, NULL))",
            last_id="if(any(good), NULL, max_by(fetch_id, struct(fetched_at, fetch_id)))",
        )
    )
    return checkpoint(outcomes, SMALL_BATCH_SETTINGS)


def find_failed_jobs(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return jobs with no successful fetch, with their latest HTML and the failure reason."""
    failed = outcomes.filter("good_id IS NULL").selectExpr(
        "last_id AS fetch_id", "fetches"
    )
    candidate_pages = drop_duplicate_records(
        prefilter_by_keys(pages, failed.select("fetch_id")), "fetch_id"
    )
    return (
        candidate_pages.join(failed, "fetch_id")
        .withColumn("problem", classify_fetch_problem("html"))
        .selectExpr("job_id", "fetches", "fetch_id", "url", "html", "problem")
        .selectExpr(
            "* EXCEPT (problem)", "coalesce(problem, 'no_description') AS reason"
        )
    )
