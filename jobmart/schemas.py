"""Column groups and explicit schemas for the input tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Columns parsed from a search result, in postings file order.
LIST_COLUMNS = (
    "job_title",
    "job_id",
    "company",
    "industry",
    "location",
    "experience",
    "education",
    "salary",
    "salary_min",
    "salary_max",
    "salary_avg",
    "salary_note",
    "tags",
    "update_date",
    "source_url",
)
NUMERIC_COLUMNS = ("salary_min", "salary_max", "salary_avg")
LIST_TEXT_COLUMNS = tuple(name for name in LIST_COLUMNS if name not in NUMERIC_COLUMNS)

# Additional columns from a job's detail page.
DETAIL_COLUMNS = (
    "job_description",
    "skills",
    "job_categories",
    "management_responsibility",
    "work_shift",
    "remote_work",
    "bt_exp",
    "languages",
    "tools",
    "work_skills",
    "other_conditions",
)
ARRAY_COLUMNS = ("skills", "job_categories", "tools", "work_skills")

# Enriched jobs have `job_id` first. A record is an enriched job before skill extraction.
ENRICHED_COLUMNS = (
    "job_id",
    *(name for name in LIST_COLUMNS if name != "job_id"),
    *DETAIL_COLUMNS,
)
RECORD_COLUMNS = tuple(name for name in ENRICHED_COLUMNS if name != "skills")


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def job_column_types(
    columns: tuple[str, ...], lists: DataType = TEXT_ARRAY
) -> dict[str, DataType]:
    """Map job columns to data types. Pass `lists=TEXT` for arrays stored as delimited strings."""
    overrides = dict.fromkeys(NUMERIC_COLUMNS, DOUBLE) | dict.fromkeys(
        ARRAY_COLUMNS, lists
    )
    return {name: overrides.get(name, TEXT) for name in columns}


TABLES = {
    "crawl_runs": schema(
        run_id=LONG,
        started_at=TIMESTAMP,
        capture=TEXT,
        base_url=TEXT,
        query_params=TEXT,
        pagination=TEXT,
        start_page=INT,
        end_page=INT,
        output_csv=TEXT,
        marker_json=TEXT,
    ),
    "list_pages": schema(
        page_id=LONG,
        run_id=LONG,
        page_no=INT,
        attempt=INT,
        fetched_at=TIMESTAMP,
        url=TEXT,
        html=TEXT,
    ),
    "detail_pages": schema(
        fetch_id=LONG,
        job_id=TEXT,
        attempt=INT,
        fetched_at=TIMESTAMP,
        url=TEXT,
        html=TEXT,
    ),
    "job_cards": schema(
        card_id=LONG,
        run_id=LONG,
        page_no=INT,
        pos=INT,
        seen_at=TIMESTAMP,
        title=TEXT,
        href=TEXT,
        company=TEXT,
        industry=TEXT,
        location=TEXT,
        experience=TEXT,
        education=TEXT,
        salary=TEXT,
        tags=TEXT_ARRAY,
        date_text=TEXT,
    ),
    "postings": schema(row_id=LONG, run_date=DATE, **job_column_types(LIST_COLUMNS)),
    "posting_files": schema(file_id=LONG, file_name=TEXT, content=TEXT),
    "job_records": schema(
        record_id=LONG,
        saved_at=TIMESTAMP,
        jobcat_short=TEXT,
        **job_column_types(RECORD_COLUMNS)
    ),
    "stored_jobs": schema(
        stored_id=LONG, jobcat_short=TEXT, **job_column_types(RECORD_COLUMNS, TEXT)
    ),
    "skill_terms": schema(term=TEXT, skill=TEXT),
}
