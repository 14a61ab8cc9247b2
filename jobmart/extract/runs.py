"""Derive the planned pages and resume points of collector runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from jobmart.functions.dates import utc_date
from jobmart.functions.text import category_code
from jobmart.operators.joins import lookup_join

PAGES_PER_FLUSH = 5

_PAGES_PER_BLOCK = 10_000


def with_run_metadata(runs: DataFrame) -> DataFrame:
    """Add each run's category (`jobcat_short`) and UTC start date (`run_date`)."""
    return runs.withColumns(
        {
            "jobcat_short": category_code("query_params"),
            "run_date": utc_date("started_at"),
        }
    )


def filter_runs(
    runs: DataFrame,
    run_ids: Sequence[int] | None = None,
    first_page: int | None = None,
    last_page: int | None = None,
) -> DataFrame:
    """Filter runs by `run_ids` and clamp their page ranges. None means no restriction."""
    if run_ids is not None:
        runs = runs.filter(col("run_id").isin(*run_ids))
    return runs.withColumns(
        {
            "start_page": greatest("start_page", lit(first_page)),
            "end_page": least("end_page", lit(last_page)),
        }
    )


def marked_page(marker_json: str) -> Column:
    """Parse the integer `last_page` from a progress marker, or return 1 if missing or malformed.

    Integers that overflow 64 bits are clamped to the bigint range.
    """

    def parse_last_page(data_type: str) -> str:
        # Spark ignores trailing text after a JSON object, so wrap the marker in a two-item array.
        json_array = f"concat('[', {marker_json}, ', {{}}]')"
        strict_options = (
            "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
        )
        markers = f"from_json({json_array}, 'array<struct<last_page: {data_type}>>', {strict_options})"
        return f"if(size({markers}) = 2, {markers}[0].last_page, NULL)"

    is_integer = f"{parse_last_page('string')} RLIKE '^-?[0-9]+$'"
    clamped = f"if({is_integer}, bigint(sign({parse_last_page('double')})) * {2**63 - 1}, NULL)"
    return expr(f"coalesce({parse_last_page('bigint')}, {clamped}, 1)")


def resume_runs(runs: DataFrame, progress: DataFrame | None = None) -> DataFrame:
    """Advance each run's `start_page` to its progress marker and add a `resumed` flag.

    The marker's page is reprocessed. `progress` can supply a later `last_page` per `run_id`.
    """
    runs_with_marker = runs.withColumn("marker", marked_page("marker_json"))
    if progress is not None:
        runs_with_marker = runs_with_marker.join(progress, "run_id", "left")
        runs_with_marker = runs_with_marker.withColumn(
            "marker", expr("greatest(marker, last_page)")
        )
    return runs_with_marker.withColumns(
        {
            "resumed": expr("marker > start_page"),
            "start_page": expr("greatest(start_page, marker)"),
        }
    ).drop("marker", "last_page")


def page_url() -> Column:
    """Build the search URL for `page_no` from the run's columns, without encoding or trimming."""
    pagination = "replace(pagination, '{page}', string(page_no))"
    return expr(f"concat(base_url, '?', query_params, '&', {pagination})")


def explode_planned_pages(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per `page_no` in its inclusive range, with the page's `url`."""
    block_starts = f"sequence(bigint(start_page), end_page, {_PAGES_PER_BLOCK})"
    page_numbers = (
        f"sequence(int(_block), int(least(_block + {_PAGES_PER_BLOCK - 1}, end_page)))"
    )
    return (
        runs.filter("start_page <= end_page")
        .selectExpr("*", f"explode({block_starts}) AS _block")
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism, "run_id", "_block"
        )
        .selectExpr(*runs.columns, f"explode({page_numbers}) AS page_no")
        .withColumn("url", page_url())
    )


def filter_to_run_ranges(df: DataFrame, runs: DataFrame, id_column: str) -> DataFrame:
    """Join pages or cards to their run and keep rows whose `page_no` is in the run's range."""
    joined = lookup_join(df, runs, "run_id", spread_by=[id_column])
    return joined.filter("page_no BETWEEN start_page AND end_page")


def flush_page(page_no: str) -> Column:
    """Return the flush boundary: `page_no` rounded up to a multiple of 5, capped at `end_page`."""
    rounded_up = f"{page_no} + pmod(-bigint({page_no}), {PAGES_PER_FLUSH})"
    return expr(f"int(least({rounded_up}, end_page))")
