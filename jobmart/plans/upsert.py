"""Insert-only category stores, keyed by category and job id. Existing rows are never updated."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from jobmart.functions.text import fill_missing_with_na
from jobmart.operators.shaping import (
    conform_to_schema,
    flatten_lists,
    normalize_missing,
    union_all,
)
from jobmart.schemas import (
    ENRICHED_COLUMNS,
    NUMERIC_COLUMNS,
    LONG,
    TEXT,
    job_column_types,
    schema,
)
from jobmart.sources.stores import InsertOnlyStore

STORE_KEYS = ("jobcat_short", "job_id")
STORE_SCHEMA = schema(
    jobcat_short=TEXT,
    origin=TEXT,
    source_id=LONG,
    **job_column_types(ENRICHED_COLUMNS, lists=TEXT)
)


def job_store(
    spark: SparkSession, folder: str, kind: type[InsertOnlyStore] = InsertOnlyStore
) -> InsertOnlyStore:
    """Return the job store in `folder`, partitioned by category."""
    order_by = ["origin <> 'stored'", "source_id"]
    return kind(spark, folder, STORE_SCHEMA, STORE_KEYS, order_by, ["jobcat_short"])


def csv_job_store(
    spark: SparkSession, folder: str, byte_order_mark: bool = False
) -> InsertOnlyStore:
    """Return a job store backed by CSV files that contain only the 26 job columns."""
    return replace(
        job_store(spark, folder),
        file_format="csv",
        index_only=["origin", "source_id"],
        byte_order_mark=byte_order_mark,
    )


def _to_store_rows(df: DataFrame, origin: str, source_id: str) -> DataFrame:
    """Conform to the store schema: join arrays, set missing text to null and missing ids to `N/A`."""
    tagged = flatten_lists(df).withColumns(
        {
            "origin": lit(origin),
            "source_id": expr(source_id),
            "job_id": fill_missing_with_na("job_id"),
        }
    )
    text_columns = [
        name for name in ENRICHED_COLUMNS if name not in (*STORE_KEYS, *NUMERIC_COLUMNS)
    ]
    return normalize_missing(conform_to_schema(tagged, STORE_SCHEMA), text_columns)


def from_stored_jobs(stored_jobs: DataFrame) -> DataFrame:
    """Convert previously stored jobs to store rows, which take precedence over new rows."""
    return _to_store_rows(stored_jobs, "stored", "stored_id")


def from_enriched_records(
    records: DataFrame, source_id: str = "record_id"
) -> DataFrame:
    """Convert enriched records to store rows. For duplicates, the lowest `source_id` has priority."""
    return _to_store_rows(records, "new", source_id)


def upsert(
    records: DataFrame, output: str, stored_jobs: DataFrame | None = None
) -> DataFrame:
    """Merge `records` into the stores in `output` (insert-only), and return all stored rows.

    Empty stores are seeded from `stored_jobs`, which later merges ignore.
    """
    store = job_store(records.sparkSession, output)
    seed_dfs = (
        [from_stored_jobs(stored_jobs)]
        if stored_jobs is not None and store.is_empty()
        else []
    )
    store.add(union_all([*seed_dfs, from_enriched_records(records)]))
    return store.read()
