"""Frequency tables and cross-tabulations of prepared postings. Counts include duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from jobmart.analysis.prepare import REPORT_TOP_N
from jobmart.functions.categories import EXPERIENCE_LEVELS, level_rank
from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.operators.ranking import with_row_index, top_n
from jobmart.schemas import LIST_COLUMNS

PROFILED_COLUMNS = (*LIST_COLUMNS, "is_remote", "is_listed", "company_size")
LEVEL_COLUMNS = {
    level: f"exp_{''.join(filter(str.isdigit, level)) or 'any'}"
    for level in EXPERIENCE_LEVELS
}


def fill_missing_levels(level_stats: DataFrame, count_columns: list[str]) -> DataFrame:
    """Return every experience level with its `level_rank`, zero-filling missing `count_columns`."""
    values_sql = ", ".join(
        f"({literal(level)}, {rank})" for rank, level in enumerate(EXPERIENCE_LEVELS, 1)
    )
    levels = level_stats.sparkSession.sql(
        f"VALUES {values_sql} AS levels(experience, level_rank)"
    )
    return levels.join(level_stats, "experience", "left").fillna(0, count_columns)


def first_titles(prepared: DataFrame, limit: int = REPORT_TOP_N) -> DataFrame:
    """Return the first `limit` job titles in file order."""
    first_rows = top_n(prepared.select("row_id", "job_title"), ["row_id"], limit)
    return first_rows.selectExpr("rank - 1 AS row_idx", "row_id", "job_title")


def row_counts(prepared: DataFrame) -> DataFrame:
    """Count all postings, those with pay after imputation, and those with stated pay."""
    return prepared.agg(
        *aliased_exprs(
            postings="count(*)",
            with_pay="count(salary_avg)",
            stated="count(stated_salary)",
        )
    )


def null_profile(prepared: DataFrame) -> DataFrame:
    """Count the nulls in each profiled column after cleaning, in a single pass."""
    null_count_exprs = {name: f"count_if({name} IS NULL)" for name in PROFILED_COLUMNS}
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in PROFILED_COLUMNS)
    return prepared.agg(
        *aliased_exprs(total_rows="count(*)", **null_count_exprs)
    ).selectExpr(
        f"stack({len(null_count_exprs)}, {stack_args}) AS (column_name, null_count)",
        "total_rows",
    )


def experience_counts(prepared: DataFrame) -> DataFrame:
    """Count postings per experience level, including levels with no postings."""
    counts = prepared.groupBy("experience").agg(*aliased_exprs(postings="count(*)"))
    return fill_missing_levels(counts, ["postings"])


def remote_counts(prepared: DataFrame) -> DataFrame:
    """Count remote and on-site postings."""
    return prepared.groupBy("is_remote").agg(*aliased_exprs(postings="count(*)"))


def top_industries(prepared: DataFrame, limit: int = REPORT_TOP_N) -> DataFrame:
    """Return the industries with the most postings, breaking ties by name."""
    counts = prepared.groupBy("industry").agg(*aliased_exprs(postings="count(*)"))
    ranked = top_n(
        counts.filter("industry IS NOT NULL"), [desc("postings"), "industry"], limit
    )
    return ranked.selectExpr("industry", "rank", "postings")


def _count_remote_postings_by(prepared: DataFrame, group_key: str) -> DataFrame:
    remote_postings = prepared.filter(f"is_remote AND {group_key} IS NOT NULL")
    return remote_postings.groupBy(group_key).agg(
        *aliased_exprs(postings="count(job_id)")
    )


def remote_by_industry(prepared: DataFrame, limit: int = REPORT_TOP_N) -> DataFrame:
    """Return the top industries by number of remote postings with a job id."""
    counts = _count_remote_postings_by(prepared, "industry")
    ranked = top_n(counts, [desc("postings"), "industry"], limit)
    return ranked.selectExpr("industry", "rank", "postings")


def remote_by_education(prepared: DataFrame) -> DataFrame:
    """Rank all education requirements by number of remote postings with a job id."""
    counts = _count_remote_postings_by(prepared, "education")
    ranked = with_row_index(counts, [desc("postings"), "education"])
    return ranked.selectExpr("education", "int(row_idx + 1) AS rank", "postings")


def industry_by_experience(prepared: DataFrame, limit: int = REPORT_TOP_N) -> DataFrame:
    """Count postings with a job id for the first `limit` industries by name, pivoted by level."""
    pivot_exprs = {
        column: f"sum(if(experience = {literal(level)}, postings, 0))"
        for level, column in LEVEL_COLUMNS.items()
    }
    return (
        prepared.filter("industry IS NOT NULL AND experience IS NOT NULL")
        .selectExpr("industry", "experience", "int(job_id IS NOT NULL) AS postings")
        .groupBy("industry")
        .agg(*aliased_exprs(**pivot_exprs))
        .orderBy("industry")
        .limit(limit)
    )


def experience_by_remote(prepared: DataFrame) -> DataFrame:
    """Count on-site and remote postings with a job id for each experience level in the data."""
    return (
        prepared.filter("experience IS NOT NULL")
        .groupBy("experience")
        .agg(
            *aliased_exprs(
                postings="count(job_id)", remote="count(if(is_remote, job_id, NULL))"
            )
        )
        .withColumn("level_rank", level_rank("experience"))
        .selectExpr(
            "experience", "level_rank", "postings - remote AS on_site", "remote"
        )
    )
