"""Collection job: extract each run's stored search pages into a postings file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmart.extract.list_pages import (
    blocked_pages,
    explode_cards,
    get_first_usable_fetches,
    parse_run_pages,
    thin_pages,
)
from jobmart.extract.runs import filter_runs, with_run_metadata
from jobmart.functions.salary import with_parsed_salary
from jobmart.functions.text import output_name
from jobmart.operators.dedup import keep_first_per_key
from jobmart.operators.joins import lookup_join
from jobmart.plans.snapshots import write_snapshots
from jobmart.schemas import LIST_COLUMNS, LONG, TABLES, TEXT, schema
from jobmart.session import SMALL_FILE_SETTINGS
from jobmart.sources.files import exists, folder_name, empty_dataframe, write_files
from jobmart.sources.posting_csv import concatenate_parts, read_posting_files
from jobmart.sources.versions import complete_versions, latest_version, new_version
from jobmart.workspace import checkpoint, run_concurrently


def collect(
    runs: DataFrame,
    list_pages: DataFrame,
    output: str,
    run_ids: Sequence[int] | None = None,
    first_page: int | None = None,
    last_page: int | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Extract and return the postings in each run's page range, deduplicated by run and job.

    Keeps each job's first card by page and position. `run_ids`, `first_page` and `last_page` filter
    the input; earlier output for other runs is preserved. Writes a new version of `output` with:

    - `postings`: a 15-column CSV per run, named by run id, output base name, category and date
    - `manifest`: the processed runs, each with its folder and full output name
    - `snapshots`: cumulative postings after every fifth page and the end page
    - `quarantine`: failed fetches and challenge pages, with a reason
    - `thin_pages`: pages with no cards, fewer than ten cards or too few dates

    No CSV is written for a run without cards.
    """
    spark = runs.sparkSession
    runs = with_run_metadata(
        filter_runs(runs, run_ids, first_page, last_page)
    ).selectExpr(
        "run_id", "jobcat_short", "run_date", "start_page", "end_page", "output_csv"
    )
    parsed_pages = parse_run_pages(list_pages, runs)
    cards = explode_cards(get_first_usable_fetches(parsed_pages)).drop(
        "page_id", "attempt", "fetched_at", "url"
    )
    first_cards = keep_first_per_key(cards, ["run_id", "job_id"], ["page_no", "pos"])
    postings = checkpoint(with_parsed_salary(first_cards))

    sorted_postings = (
        _with_run_folder(postings)
        .orderBy("run", "page_no", "pos")
        .selectExpr(*LIST_COLUMNS, "run")
    )
    manifest = _with_run_folder(runs).select("run_id", "run", "output_name")
    with new_version(spark, output) as path:
        run_concurrently(
            spark,
            [
                lambda: write_files(
                    sorted_postings,
                    f"{path}/postings",
                    "csv",
                    ["run"],
                    byte_order_mark,
                    rebalance=False,
                ),
                lambda: write_files(manifest, f"{path}/manifest"),
                lambda: write_snapshots(postings, f"{path}/snapshots", byte_order_mark),
                lambda: write_files(blocked_pages(parsed_pages), f"{path}/quarantine"),
                lambda: write_files(thin_pages(parsed_pages), f"{path}/thin_pages"),
            ],
            SMALL_FILE_SETTINGS,
        )
    return postings.selectExpr(
        "run_id", "jobcat_short", "run_date", "page_no", "pos", *LIST_COLUMNS
    )


def _with_run_folder(df: DataFrame) -> DataFrame:
    df = df.withColumn("output_name", output_name("output_csv"))
    return df.withColumn("run", folder_name("run_id", "output_name"))


def is_collect_output(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` holds versioned job output, complete or not, rather than plain CSVs."""
    return (
        exists(spark, f"{folder}/version=1")
        or latest_version(spark, folder) is not None
    )


def read_collected(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `collect` as a `posting_files` table, using `run_id` as `file_id`.

    Each run comes from the latest complete version that processed it. Snapshots are excluded.
    A large run spans several rows, each with the header and the records starting at `first_record`.
    """
    versions = complete_versions(spark, output)
    folders = [
        f"{path}/postings" for path in versions if exists(spark, f"{path}/postings")
    ]
    if not folders:
        return empty_dataframe(spark, TABLES["posting_files"])
    manifest_schema = schema(run_id=LONG, output_name=TEXT)
    manifests = spark.read.schema(manifest_schema).parquet(
        *(f"{path}/manifest" for path in versions)
    )
    version_expr = "bigint(regexp_extract(_metadata.file_path, '([0-9]+)/manifest/[^/]+$')) AS version"
    latest_runs = keep_first_per_key(
        manifests.selectExpr("*", version_expr), ["run_id"], ["-version"]
    )
    latest_runs = checkpoint(
        latest_runs.selectExpr("*", "version || '/postings/run=' || run_id AS place")
    )

    join_key_expr = "regexp_extract(file_name, '=([0-9]+/postings/run=-?[0-9]+)_[^/]*/[^/]+$') AS place"
    parts = read_posting_files(spark, *folders).selectExpr(
        "*", "file_id AS part", join_key_expr
    )
    latest_parts = lookup_join(
        parts, latest_runs, "place", ["part", "first_record"]
    ).selectExpr(
        "run_id AS file_id",
        "output_name AS file_name",
        "part",
        "first_record",
        "content",
    )
    return concatenate_parts(checkpoint(latest_parts))
