"""Build the cleaned input tables for reports and models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from jobmart.functions.categories import (
    IMPUTED_PAY_BY_LEVEL,
    LISTED_TAG,
    REMOTE_TAG,
    assumed_pay,
    company_size,
    experience_level,
    has_tag,
    level_rank,
)
from jobmart.functions.salary import finite_or_null
from jobmart.functions.skills import tool_set
from jobmart.functions.text import is_present, missing_as_null
from jobmart.operators.dedup import keep_first_per_key
from jobmart.schemas import LIST_TEXT_COLUMNS

REPORT_TOP_N = 10


def prepare(
    postings: DataFrame, assumed: Mapping[str, float] = IMPUTED_PAY_BY_LEVEL
) -> DataFrame:
    """Clean the list page columns for analysis without dropping any rows.

    Missing values and unknown experience levels become null. A missing or non-finite `salary_avg`
    is imputed from `assumed` by experience level, so statistics on it include imputed pay; use
    `stated_salary` and `imputed` to distinguish the two. Also adds `level_rank`, `is_remote`,
    `is_listed` and `company_size`.
    """
    return postings.withColumns(
        {
            **{name: missing_as_null(name) for name in LIST_TEXT_COLUMNS},
            "experience": experience_level("experience"),
            "level_rank": level_rank("experience"),
            "salary_min": expr("nanvl(salary_min, NULL)"),
            "salary_max": expr("nanvl(salary_max, NULL)"),
            "stated_salary": finite_or_null("salary_avg"),
            "imputed": finite_or_null("salary_avg").isNull(),
            "salary_avg": coalesce(
                finite_or_null("salary_avg"), assumed_pay("experience", assumed)
            ),
            "is_remote": has_tag("tags", REMOTE_TAG),
            "is_listed": has_tag("tags", LISTED_TAG),
            "company_size": company_size("company"),
        }
    )


def deduplicate_jobs(df: DataFrame, order_column: str, *columns: str) -> DataFrame:
    """Return `job_id` and `columns` from each job's first row by `order_column`; drop missing ids."""
    with_job_id = df.filter(is_present("job_id")).selectExpr(
        "job_id", order_column, *columns
    )
    return keep_first_per_key(with_job_id, ["job_id"], [order_column]).drop(
        order_column
    )


def get_job_tool_sets(records: DataFrame, *columns: str) -> DataFrame:
    """Return `job_id`, `tools` (sorted, distinct and possibly empty) and `columns` for each job."""
    jobs = deduplicate_jobs(records, "record_id", "tools", *columns)
    return jobs.withColumn("tools", tool_set("tools"))
