"""The raw archive: stores every fetch unmodified so that pages can be reparsed later."""

from pyspark.sql import DataFrame

from jobmart.functions.dates import utc_date
from jobmart.functions.expressions import aliased_exprs
from jobmart.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, schema
from jobmart.sources.stores import InsertOnlyStore

IDS_PER_FILE = 10_000
ARCHIVE_SCHEMA = schema(
    kind=TEXT,
    fetch_date=DATE,
    id=LONG,
    url=TEXT,
    attempt=INT,
    fetched_at=TIMESTAMP,
    html=TEXT,
)


def union_fetches(list_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Union list and detail fetches into one table or stream, keyed by `kind` and `id`."""
    common_columns = ("url", "attempt", "fetched_at", "html")
    list_fetches = list_pages.selectExpr(
        "'list' AS kind", "page_id AS id", *common_columns
    )
    return list_fetches.union(
        detail_pages.selectExpr("'detail' AS kind", "fetch_id AS id", *common_columns)
    )


def archive(list_pages: DataFrame, detail_pages: DataFrame, output: str) -> DataFrame:
    """Insert new fetches into `output`, partitioned by kind and UTC date, and return the archive."""
    partition_columns = ["kind", "fetch_date"]
    store = InsertOnlyStore(
        list_pages.sparkSession,
        output,
        ARCHIVE_SCHEMA,
        keys=[*partition_columns, "id"],
        order=["attempt"],
        partition_by=partition_columns,
        file_of=f"id div {IDS_PER_FILE}",
    )
    fetches = union_fetches(list_pages, detail_pages)
    store.add(fetches.withColumn("fetch_date", utc_date("fetched_at")))
    return store.read()


def build_manifest(archive_df: DataFrame) -> DataFrame:
    """Count fetches, distinct URLs, failures and HTML bytes per kind and fetch date."""
    return archive_df.groupBy("kind", "fetch_date").agg(
        *aliased_exprs(
            pages="count(*)",
            urls="count(DISTINCT url)",
            failed="count_if(html IS NULL)",
            html_bytes="sum(coalesce(octet_length(html), 0))",
        )
    )
