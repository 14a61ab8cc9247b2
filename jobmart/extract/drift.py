"""Detect job board layout changes from spikes in per-field missing-value rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from jobmart.extract.detail_pages import CONDITION_LABELS, with_details
from jobmart.extract.list_pages import CARD_COLUMNS, explode_cards, parse_list_pages
from jobmart.functions.dates import utc_date
from jobmart.functions.expressions import literal, literals, aliased_exprs
from jobmart.functions.markup import classify_fetch_problem
from jobmart.functions.text import ANY, MISSING_VALUES, NONE, UNKNOWN
from jobmart.operators.dedup import drop_duplicate_records

BASELINE_DAYS = 7
ALARM_MIN_ITEMS = 50
ALARM_THRESHOLD_POINTS = 15

_TEXT_DEFAULTS = {
    "job_description": UNKNOWN,
    "other_conditions": NONE,
    "languages": ANY,
}
_TEXT_DEFAULTS |= dict.fromkeys(CONDITION_LABELS, UNKNOWN)
_LIST_DEFAULTS = {"job_categories": UNKNOWN, "tools": ANY, "work_skills": ANY}
_DETAIL_MISSING_PREDICATES = {
    **{
        name: f"{name} IN ('', {literal(default)})"
        for name, default in _TEXT_DEFAULTS.items()
    },
    **{
        name: f"{name} = array({literal(default)})"
        for name, default in _LIST_DEFAULTS.items()
    },
}
_CARD_MISSING_PREDICATES = {
    name: f"{name} IN ({literals(MISSING_VALUES)})"
    for name in CARD_COLUMNS
    if name != "source_url"
}


def detect_field_drift(list_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Compare each field's rate of blank or default values per UTC day with the previous 7 days.

    `alarm` is set when a day has at least 50 items and its `share` exceeds `baseline` by more than
    15 percentage points.
    """
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    parsed_lists = parse_list_pages(
        list_pages.select("page_id", fetch_date, "url", "html")
    ).drop("html")
    card_counts = _count_daily_missing(
        explode_cards(drop_duplicate_records(parsed_lists, "page_id")),
        "list",
        _CARD_MISSING_PREDICATES,
    )
    parsed_details = with_details(
        detail_pages.filter(classify_fetch_problem("html").isNull())
    )
    missing_flags = drop_duplicate_records(
        parsed_details.select(
            "fetch_id", fetch_date, *aliased_exprs(**_DETAIL_MISSING_PREDICATES)
        ),
        "fetch_id",
    )
    detail_counts = _count_daily_missing(
        missing_flags, "detail", {name: name for name in _DETAIL_MISSING_PREDICATES}
    )

    window = f"""OVER (PARTITION BY field ORDER BY unix_date(fetch_date)
                     RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"""
    baseline_totals = aliased_exprs(
        seen=f"CAST(sum(items) {window} AS decimal(15))",
        lacked=f"sum(missing) {window}",
    )
    scaled_increase = "100 * (missing * seen - CAST(lacked AS decimal(15)) * items)"
    alarm_predicate = f"items >= {ALARM_MIN_ITEMS} AND {scaled_increase} > {ALARM_THRESHOLD_POINTS} * seen * items"
    return (
        card_counts.union(detail_counts)
        .select("*", *baseline_totals)
        .select(
            *("field", "fetch_date", "kind", "items", "missing"),
            *aliased_exprs(share="missing / items", baseline="lacked / bigint(seen)"),
            *aliased_exprs(alarm=f"coalesce({alarm_predicate}, false)"),
        )
    )


def _count_daily_missing(
    df: DataFrame, page_type: str, predicates: Mapping[str, str]
) -> DataFrame:
    count_exprs = aliased_exprs(
        items="count(*)",
        **{name: f"count_if({predicates[name]})" for name in predicates},
    )
    daily_counts = (
        df.groupBy("fetch_date")
        .agg(*count_exprs)
        .selectExpr("*", f"{literal(page_type)} AS kind")
    )
    return daily_counts.unpivot(
        ["fetch_date", "kind", "items"], list(predicates), "field", "missing"
    )
