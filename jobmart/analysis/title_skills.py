"""Reports on skills mentioned in the titles of prepared postings.

Titles are heavily duplicated, so the rankings pre-aggregate by title and search each title once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from jobmart.analysis.prepare import REPORT_TOP_N
from jobmart.functions.expressions import aliased_exprs
from jobmart.functions.skills import CORE_SKILLS, TITLE_SKILLS, clean_title
from jobmart.operators.ranking import top_n
from jobmart.operators.substrings import match_listed_terms, match_vocabulary


def _with_skills(df: DataFrame, skills: Sequence[str]) -> DataFrame:
    cleaned = df.withColumn("clean_title", clean_title("job_title"))
    return match_listed_terms(cleaned, "clean_title", skills)


def match_title_skills(
    prepared: DataFrame, skills: Sequence[str] = TITLE_SKILLS
) -> DataFrame:
    """Return one row per posting and skill in its cleaned title; "mysql" also matches "sql"."""
    return _with_skills(prepared, skills).selectExpr(
        "row_id", "term AS skill", "clean_title"
    )


def top_skills(
    prepared: DataFrame,
    keys: Sequence[str] = (),
    skills: Sequence[str] = TITLE_SKILLS,
    limit: int = REPORT_TOP_N,
) -> DataFrame:
    """Return the most frequent skills, or combinations of `keys` and a skill, in cleaned titles.

    Null keys form their own group. Ties are broken by first occurrence in file order.
    """
    agg_exprs = aliased_exprs(postings="count(*)", first_row="min(row_id)")
    title_counts = prepared.groupBy(*keys, "job_title").agg(*agg_exprs)
    skill_counts = (
        _with_skills(title_counts, skills)
        .groupBy(*keys, "term", "term_no")
        .agg(*aliased_exprs(postings="sum(postings)", first_row="min(first_row)"))
    )
    ranked = top_n(skill_counts, [desc("postings"), "first_row", "term_no"], limit)
    return ranked.selectExpr(*keys, "term AS skill", "rank", "postings")


def remote_skills(prepared: DataFrame) -> DataFrame:
    """Return the most frequent skills in the titles of remote postings."""
    return top_skills(prepared.filter("is_remote"))


def skills_by_experience(prepared: DataFrame) -> DataFrame:
    """Return the most frequent (experience level, core skill) pairs."""
    return top_skills(prepared, ["experience"], CORE_SKILLS)


def skills_by_education(prepared: DataFrame) -> DataFrame:
    """Return the most frequent (education requirement, core skill) pairs."""
    return top_skills(prepared, ["education"], CORE_SKILLS)


def skill_salary(
    prepared: DataFrame, skills: Sequence[str] = TITLE_SKILLS, limit: int = REPORT_TOP_N
) -> DataFrame:
    """Return the skills with the highest mean pay. Stop words are not removed from titles here."""
    title_totals = (
        prepared.groupBy("job_title")
        .agg(*aliased_exprs(postings="count(*)", pay="sum(salary_avg)"))
        .withColumn("title", expr("lower(job_title)"))
    )
    pay_stats = (
        match_listed_terms(title_totals, "title", skills)
        .groupBy("term", "term_no")
        .agg(
            *aliased_exprs(
                mean_salary="sum(pay) / sum(postings)", postings="sum(postings)"
            )
        )
    )
    ranked = top_n(pay_stats, [desc("mean_salary"), "term_no"], limit)
    return ranked.selectExpr("term AS skill", "rank", "postings", "mean_salary")


def compute_monthly_demand(prepared: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the monthly count and share of jobs that mention each skill in `vocabulary`."""
    monthly_jobs = (
        prepared.filter("job_id IS NOT NULL")
        .selectExpr("trunc(run_date, 'month') AS month", "job_id", "job_title")
        .distinct()
    )
    titles = monthly_jobs.withColumn("job_title", expr("lower(job_title)"))
    terms = vocabulary.withColumn("term", expr("lower(term)"))
    skill_counts = (
        match_vocabulary(titles, "job_title", terms)
        .groupBy("month", "skill")
        .agg(*aliased_exprs(jobs="count(DISTINCT job_id)"))
    )
    monthly_totals = monthly_jobs.groupBy("month").agg(
        *aliased_exprs(all_jobs="count(DISTINCT job_id)")
    )
    return skill_counts.join(monthly_totals, "month").selectExpr(
        "month", "skill", "jobs", "jobs / all_jobs AS share"
    )
