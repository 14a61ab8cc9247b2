"""Streaming jobs that ingest new job postings into the category stores."""

from pyspark.sql import DataFrame

from jobmart.extract.list_pages import (
    CARD_COLUMNS,
    blocked_pages,
    explode_cards,
    parse_list_pages,
)
from jobmart.functions.salary import with_parsed_salary
from jobmart.functions.text import category_code
from jobmart.operators.shaping import ensure_parallelism
from jobmart.plans.upsert import (
    STORE_KEYS,
    from_enriched_records,
    from_stored_jobs,
    job_store,
)
from jobmart.schemas import INT, LIST_COLUMNS, LONG, TEXT, job_column_types, schema
from jobmart.sources.stores import OrderedUpsertStore, InsertOnlyStore
from jobmart.streaming.runner import StreamJob
from jobmart.workspace import cached

CARD_STORE_SCHEMA = schema(
    jobcat_short=TEXT,
    page_id=LONG,
    pos=INT,
    **job_column_types(LIST_COLUMNS) | {"salary_min": LONG, "salary_max": LONG},
)
QUARANTINE_SCHEMA = schema(
    page_id=LONG, run_id=LONG, page_no=INT, url=TEXT, reason=TEXT, html=TEXT
)


def ingest_pages(list_pages: DataFrame, output: str) -> StreamJob:
    """Stream list pages into `OUTPUT/stores`, keeping the first card per category and job.

    Failed fetches and challenge pages are written to `OUTPUT/quarantine`.
    """
    spark = list_pages.sparkSession
    card_store = OrderedUpsertStore(
        spark,
        f"{output}/stores",
        CARD_STORE_SCHEMA,
        keys=STORE_KEYS,
        order=["page_id", "pos"],
        partition_by=["jobcat_short"],
    )
    quarantine_store = InsertOnlyStore(
        spark,
        f"{output}/quarantine",
        QUARANTINE_SCHEMA,
        keys=["page_id"],
        order=["run_id"],
        partition_by=["reason"],
    )

    def store_batch(batch_df: DataFrame) -> None:
        parsed_df = parse_list_pages(ensure_parallelism(batch_df)).withColumn(
            "jobcat_short", category_code("url")
        )
        cards_df = explode_cards(parsed_df).selectExpr(
            "jobcat_short", "page_id", "pos", *CARD_COLUMNS
        )
        with cached(parsed_df):
            quarantine_store.add(blocked_pages(parsed_df))
            card_store.add(with_parsed_salary(cards_df))

    return StreamJob(list_pages, output, store_batch, card_store.read)


def upsert_records(
    records: DataFrame, output: str, stored_jobs: DataFrame | None = None
) -> StreamJob:
    """Merge a stream of enriched records into `OUTPUT/stores` without overwriting stored jobs.

    `stored_jobs` seeds the store only when it is empty, so it is not reloaded on restart.
    """
    store = job_store(records.sparkSession, f"{output}/stores", kind=OrderedUpsertStore)
    if stored_jobs is not None and store.is_empty():
        store.add(from_stored_jobs(stored_jobs))
    return StreamJob(from_enriched_records(records), output, store.add, store.read)
