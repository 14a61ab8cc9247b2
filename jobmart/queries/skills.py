"""Queries for skills mentioned in job titles and descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession

from jobmart.analysis import details, title_skills
from jobmart.functions.expressions import literals
from jobmart.functions.skills import (
    DESCRIPTION_SKILLS,
    TITLE_SKILLS,
    TITLE_STOP_WORDS,
    skills_anywhere,
    skills_as_words,
)
from jobmart.queries.inputs import read_prepared_postings
from jobmart.queries.shared_sql import JOBS_SQL, PREPARED_SQL, SPACE, WORD
from jobmart.sources.tables import read_table

_TEXT_COLUMNS = ("job_description", "other_conditions")

_MATCHES_SQL = f"""{PREPARED_SQL},
skills AS (
    SELECT unnest(terms) AS skill, generate_subscripts(terms, 1) AS place
    FROM (SELECT [{literals(TITLE_SKILLS)}] AS terms)),
titles AS (
    SELECT *, regexp_replace(lower(job_title), '{"|".join(TITLE_STOP_WORDS)}|ai{SPACE}', '', 'g')
              AS clean_title
    FROM prepared),
matches AS (SELECT * FROM titles JOIN skills ON contains(clean_title, skill))"""


def _top_ten_sql(group_keys: str, condition: str) -> str:
    return f"""WITH {_MATCHES_SQL}
SELECT {group_keys}, row_number() OVER (ORDER BY count(*) DESC, min(row_id), place)::INT AS rank,
       count(*) AS postings
FROM matches WHERE {condition} GROUP BY {group_keys}, place QUALIFY rank <= 10"""


def title_skill_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match skills in each posting's title after removing stop words."""
    return title_skills.match_title_skills(read_prepared_postings(spark, data_dir))


TITLE_SKILL_MATCHES_SQL = (
    f"WITH {_MATCHES_SQL} SELECT row_id, skill, clean_title FROM matches"
)


def top_title_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent skills in job titles."""
    return title_skills.top_skills(read_prepared_postings(spark, data_dir))


TOP_TITLE_SKILLS_SQL = _top_ten_sql("skill", "true")


def remote_title_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent skills in the titles of remote postings."""
    return title_skills.remote_skills(read_prepared_postings(spark, data_dir))


REMOTE_TITLE_SKILLS_SQL = _top_ten_sql("skill", "is_remote")


def skills_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent (experience level, core skill) pairs."""
    return title_skills.skills_by_experience(read_prepared_postings(spark, data_dir))


SKILLS_BY_EXPERIENCE_SQL = _top_ten_sql("experience, skill", "place <= 5")


def skills_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent (education requirement, core skill) pairs."""
    return title_skills.skills_by_education(read_prepared_postings(spark, data_dir))


SKILLS_BY_EDUCATION_SQL = _top_ten_sql("education, skill", "place <= 5")


def skill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten title skills by mean pay."""
    return title_skills.skill_salary(read_prepared_postings(spark, data_dir))


SKILL_SALARY_SQL = f"""WITH {_MATCHES_SQL}
SELECT skill, row_number() OVER (ORDER BY avg(pay) DESC, place)::INT AS rank,
       count(*) AS postings, avg(pay) AS mean_salary
FROM prepared JOIN skills ON contains(lower(job_title), skill)
GROUP BY skill, place QUALIFY rank <= 10"""


def monthly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per month whose title mentions each skill in the user-supplied vocabulary."""
    vocabulary = read_table(spark, data_dir, "skill_terms")
    return title_skills.compute_monthly_demand(
        read_prepared_postings(spark, data_dir), vocabulary
    )


MONTHLY_SKILL_DEMAND_SQL = f"""WITH {PREPARED_SQL},
seen AS (
    SELECT date_trunc('month', run_date)::DATE AS month, job_id, lower(job_title) AS title,
           count(DISTINCT job_id) OVER (PARTITION BY month) AS all_jobs
    FROM prepared WHERE job_id IS NOT NULL)
SELECT month, skill, count(DISTINCT job_id) AS jobs, jobs / max(all_jobs) AS share
FROM seen JOIN skill_terms ON term <> '' AND contains(title, lower(term)) GROUP BY month, skill"""


def _skills_per_record(
    spark: SparkSession, data_dir: str, skills_expr: Column
) -> DataFrame:
    """Extract each record's skills before deduplicating, to avoid shuffling descriptions."""
    records = read_table(spark, data_dir, "job_records")
    return records.select("record_id", skills_expr.alias("skills")).distinct()


def skills_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match skill keywords as substrings in each record's description and other conditions."""
    return _skills_per_record(spark, data_dir, skills_anywhere(*_TEXT_COLUMNS))


_SKILL_PATTERN = "|".join(DESCRIPTION_SKILLS)

SKILLS_UNBOUNDED_SQL = f"""SELECT DISTINCT record_id, list_sort(list_distinct(
    regexp_extract_all(coalesce(job_description, ''), '(?i){_SKILL_PATTERN}')
    || regexp_extract_all(coalesce(other_conditions, ''), '(?i){_SKILL_PATTERN}'))) AS skills
FROM job_records"""


def skills_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match skill keywords as whole words in each record's description and other conditions."""
    return _skills_per_record(spark, data_dir, skills_as_words(*_TEXT_COLUMNS))


def _whole_words_sql(text: str) -> str:
    """Build SQL that extracts whole-word skill matches.

    DuckDB has no regex lookaround, so non-skill words are consumed whole and then filtered out.
    """
    skill_pattern = _SKILL_PATTERN.replace(".", "[.]")
    pattern = f"(?i)({skill_pattern})(?:[^{WORD[1:]}|$)|{WORD}+"
    return f"""list_filter(regexp_extract_all(coalesce({text}, ''), '{pattern}', 1),
        lambda s: s <> ''
            AND NOT (lower(s) = 'r' AND regexp_matches({text}, '{WORD}[rR]{WORD}')))"""


_WHOLE_WORDS_SQL = " || ".join(map(_whole_words_sql, _TEXT_COLUMNS))

SKILLS_BOUNDED_SQL = f"""
SELECT DISTINCT record_id, list_sort(list_distinct({_WHOLE_WORDS_SQL})) AS skills
FROM job_records"""


def description_skill_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand and stated pay for each skill found in descriptions."""
    return details.summarize_pay_by_skill(read_table(spark, data_dir, "job_records"))


DESCRIPTION_SKILL_PAY_SQL = f"""WITH {JOBS_SQL},
asked AS (SELECT DISTINCT job_id, stated, lower(unnest({_WHOLE_WORDS_SQL})) AS skill FROM jobs)
SELECT skill, count(*) AS jobs, count(stated) AS stated_jobs, avg(stated) AS mean_salary,
       median(stated) AS median_salary
FROM asked GROUP BY skill"""
