"""Cumulative snapshots of a run's postings after every fifth page and after its end page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from jobmart.extract.cards import with_clean_texts, with_job_id
from jobmart.extract.runs import (
    PAGES_PER_FLUSH,
    with_run_metadata,
    flush_page,
    page_url,
    filter_to_run_ranges,
)
from jobmart.functions.expressions import aliased_exprs
from jobmart.functions.salary import with_parsed_salary
from jobmart.functions.text import output_name
from jobmart.operators.dedup import keep_first_per_key
from jobmart.schemas import LIST_COLUMNS
from jobmart.sources.files import folder_name, write_files
from jobmart.sources.small_files import write_small_csv_files
from jobmart.sources.versions import new_version


def flush_counts(cards: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the cards, new jobs and cumulative jobs for each non-empty five-page flush of a run."""
    cards_in_range = with_job_id(filter_to_run_ranges(cards, runs, "card_id"))
    cards_with_flush = cards_in_range.withColumn("flush_page", flush_page("page_no"))
    keys = ["run_id", "flush_page"]
    card_counts = cards_with_flush.groupBy(*keys).agg(
        *aliased_exprs(cards="count(DISTINCT card_id)")
    )
    new_job_counts = (
        cards_with_flush.groupBy("run_id", "job_id")
        .agg(*aliased_exprs(flush_page="min(flush_page)"))
        .groupBy(*keys)
        .agg(*aliased_exprs(jobs="count(*)"))
    )
    return card_counts.join(new_job_counts, keys, "left").selectExpr(
        *keys,
        "cards",
        "coalesce(jobs, 0) AS jobs_added",
        "sum(jobs) OVER (PARTITION BY run_id ORDER BY flush_page) AS jobs_total",
    )


def _explode_snapshot_pages(first_page: str) -> Column:
    """Generate one row for each of the run's snapshot pages, starting at `first_page`."""
    pages_expr = (
        f"sequence({first_page}, end_page + {PAGES_PER_FLUSH - 1}L, {PAGES_PER_FLUSH})"
    )
    return expr(f"explode(transform({pages_expr}, page -> int(least(page, end_page))))")


def _snapshot_name() -> Column:
    return output_name("output_csv", "concat('_pages_', start_page, '_to_', to_page)")


def _expand_to_snapshots(df: DataFrame) -> DataFrame:
    """Replicate each row for every snapshot covering its page, adding the snapshot name and folder."""
    return (
        df.withColumn("flush_page", flush_page("page_no"))
        .withColumn("to_page", _explode_snapshot_pages("flush_page"))
        .withColumn("output_name", _snapshot_name())
        .withColumn("run", folder_name("run_id", "output_name"))
    )


def write_snapshots(
    postings: DataFrame, path: str, byte_order_mark: bool = False
) -> None:
    """Write each run's deduplicated postings as CSV to every snapshot that covers their page.

    `postings` must have `LIST_COLUMNS`, `page_no` and the run metadata columns. Snapshot folders
    are named by both run id and output name, since two runs may share an output name. The
    Parquet table in `PATH/_names/manifest` maps each `run` folder to its full `output_name`.
    """
    partition_columns = ["jobcat_short", "run_date", "run"]
    rows = _expand_to_snapshots(postings).selectExpr(*LIST_COLUMNS, *partition_columns)
    write_small_csv_files(rows, path, partition_columns, byte_order_mark)
    run_columns = [
        "run_id",
        "jobcat_short",
        "run_date",
        "start_page",
        "end_page",
        "output_csv",
    ]
    snapshots = _expand_to_snapshots(
        postings.groupBy(*run_columns).agg(*aliased_exprs(page_no="min(page_no)"))
    )
    manifest = snapshots.select("run_id", "run", "output_name").distinct()
    write_files(manifest, f"{path}/_names/manifest")


def snapshot_cards(cards: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Write cumulative snapshots of each run's distinct jobs, and return one row per snapshot."""
    runs = with_run_metadata(runs)
    first_cards = keep_first_per_key(
        with_job_id(filter_to_run_ranges(cards, runs.drop("marker_json"), "card_id")),
        ["run_id", "job_id"],
        ["page_no", "pos", "card_id"],
    )
    postings = with_parsed_salary(with_clean_texts(first_cards))
    with new_version(cards.sparkSession, output) as path:
        write_snapshots(postings.withColumn("source_url", page_url()), path)

    # Forward-fill the counts from the previous flush for snapshots with no new cards.
    run_window = "OVER (PARTITION BY run_id ORDER BY flush_page)"
    return (
        flush_counts(cards, runs)
        .selectExpr(
            "run_id",
            "flush_page",
            f"lead(flush_page) {run_window} AS next_flush",
            f"sum(cards) {run_window} AS cards",
            "jobs_total AS jobs",
        )
        .join(runs, "run_id")
        .withColumn("to_page", _explode_snapshot_pages("flush_page"))
        .filter("next_flush IS NULL OR to_page < next_flush")
        .withColumn("output_name", _snapshot_name())
        .selectExpr("run_id", "to_page", "output_name", "cards", "jobs")
    )
