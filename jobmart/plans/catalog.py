"""The job catalog: one current row per job, merged from all listings and stores."""

from pyspark.sql import DataFrame

from jobmart.analysis.history import find_active_jobs
from jobmart.functions.text import is_present
from jobmart.operators.dedup import keep_first_per_key
from jobmart.operators.shaping import normalize_missing, union_all
from jobmart.sources.files import write_table
from jobmart.sources.versions import new_version

LIST_VALUES = ("job_title", "company", "industry", "location", "salary")
DETAIL_VALUES = ("job_description", "remote_work")

_LATEST_DETAILS_ORDER = ("source", "saved_at DESC", "id DESC")


def publish_catalog(
    postings: DataFrame, records: DataFrame, stored_jobs: DataFrame, output: str
) -> DataFrame:
    """Write each job's latest values and its status as a new version of `output`.

    Listing fields come from the job's latest posting. Detail fields, and listing fields for jobs with
    no posting, come from the latest enriched record, falling back to the latest stored row. A job is
    `listed` if any search returned it on that search's latest date, otherwise `gone` or `detail_only`.
    """
    has_job_id = is_present("job_id")
    value_columns = (*LIST_VALUES, *DETAIL_VALUES)
    listing_expr = f"struct({', '.join(LIST_VALUES)}) AS listing"
    latest_postings = keep_first_per_key(
        postings.filter(has_job_id), ["job_id"], ["run_date DESC", "row_id DESC"]
    )
    details = union_all(
        [
            records.selectExpr(
                "job_id", "0 AS source", "saved_at", "record_id AS id", *value_columns
            ),
            stored_jobs.selectExpr(
                "job_id", "1 AS source", "stored_id AS id", *value_columns
            ),
        ]
    ).filter(has_job_id)
    catalog = (
        latest_postings.selectExpr("job_id", "run_date AS last_seen", listing_expr)
        .join(
            keep_first_per_key(details, ["job_id"], _LATEST_DETAILS_ORDER),
            "job_id",
            "full",
        )
        .join(
            find_active_jobs(postings).selectExpr("job_id", "true AS listed"),
            "job_id",
            "left",
        )
        .selectExpr(
            "job_id",
            "if(listed, 'listed', if(listing IS NULL, 'detail_only', 'gone')) AS status",
            "last_seen",
            *(
                f"if(listing IS NULL, {name}, listing.{name}) AS {name}"
                for name in LIST_VALUES
            ),
            *DETAIL_VALUES,
        )
    )
    with new_version(postings.sparkSession, output) as path:
        return write_table(normalize_missing(catalog, value_columns), path)
