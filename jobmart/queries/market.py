"""Queries for posting counts, cross-tabulations and the full market report."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.analysis import counts, estimates
from jobmart.plans.report import report
from jobmart.queries.inputs import read_prepared_postings
from jobmart.queries.shared_sql import LIST_TEXTS_SQL, PREPARED_SQL, format_columns
from jobmart.sources.tables import read_for_parsing
from jobmart.workspace import scratch_folder


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings files, write every report panel, and return the panels in long format."""
    files = read_for_parsing(spark, data_dir, "posting_files")
    return report(files, scratch_folder(spark, "report"))


def prepare_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing values and add experience ranks, flags, company size and imputed pay."""
    return read_prepared_postings(spark, data_dir).selectExpr(
        *(
            "row_id",
            "job_id",
            "job_title",
            "industry",
            "location",
            "experience",
            "level_rank",
        ),
        *(
            "education",
            "salary_avg",
            "imputed",
            "is_remote",
            "is_listed",
            "tags",
            "company_size",
        ),
    )


PREPARE_POSTINGS_SQL = f"""WITH {PREPARED_SQL}
SELECT row_id, job_id, job_title, industry, location, experience, level_rank, education,
       pay AS salary_avg, stated IS NULL AS imputed, is_remote, is_listed, tags, company_size
FROM prepared"""


def first_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten job titles in file order."""
    return counts.first_titles(read_prepared_postings(spark, data_dir))


FIRST_TITLES_SQL = f"""WITH {PREPARED_SQL}
SELECT (row_number() OVER (ORDER BY row_id) - 1)::INT AS row_idx, row_id, job_title
FROM prepared QUALIFY row_idx < 10"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all postings, those with pay after imputation, and those with stated pay."""
    return counts.row_counts(read_prepared_postings(spark, data_dir))


ROW_COUNTS_SQL = f"""WITH {PREPARED_SQL}
SELECT count(*) AS postings, count(pay) AS with_pay, count(stated) AS stated FROM prepared"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column after cleaning."""
    return counts.null_profile(read_prepared_postings(spark, data_dir))


NULL_PROFILE_SQL = f"""WITH {PREPARED_SQL},
filled AS (
    SELECT count(*) AS total_rows, count(pay) AS salary_avg,
           {format_columns("count({0}) AS {0}", LIST_TEXTS_SQL + ", job_id")},
           {format_columns("count({0}) AS {0}", "is_remote, is_listed, company_size")},
           {format_columns("count(*) FILTER (NOT isnan({0})) AS {0}", "salary_min, salary_max")}
    FROM prepared)
SELECT column_name, total_rows - n AS null_count, total_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE n)"""


def experience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings at each of the ten experience levels, including levels with no postings."""
    return counts.experience_counts(read_prepared_postings(spark, data_dir))


EXPERIENCE_COUNTS_SQL = f"""WITH {PREPARED_SQL}
SELECT experience, level_rank, count(row_id) AS postings
FROM levels LEFT JOIN prepared USING (experience, level_rank) GROUP BY ALL"""


def remote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remote and on-site postings."""
    return counts.remote_counts(read_prepared_postings(spark, data_dir))


REMOTE_COUNTS_SQL = f"""WITH {PREPARED_SQL}
SELECT is_remote, count(*) AS postings FROM prepared GROUP BY ALL"""


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten industries by posting count."""
    return counts.top_industries(read_prepared_postings(spark, data_dir))


TOP_INDUSTRIES_SQL = f"""WITH {PREPARED_SQL}
SELECT industry, row_number() OVER (ORDER BY count(*) DESC, industry)::INT AS rank,
       count(*) AS postings
FROM prepared WHERE industry IS NOT NULL GROUP BY industry QUALIFY rank <= 10"""


def remote_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten industries by remote posting count."""
    return counts.remote_by_industry(read_prepared_postings(spark, data_dir))


REMOTE_BY_INDUSTRY_SQL = f"""WITH {PREPARED_SQL}
SELECT industry, row_number() OVER (ORDER BY count(job_id) DESC, industry)::INT AS rank,
       count(job_id) AS postings
FROM prepared WHERE is_remote AND industry IS NOT NULL GROUP BY industry QUALIFY rank <= 10"""


def remote_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank education requirements by remote posting count."""
    return counts.remote_by_education(read_prepared_postings(spark, data_dir))


REMOTE_BY_EDUCATION_SQL = f"""WITH {PREPARED_SQL}
SELECT education, row_number() OVER (ORDER BY count(job_id) DESC, education)::INT AS rank,
       count(job_id) AS postings
FROM prepared WHERE is_remote AND education IS NOT NULL GROUP BY education"""


def pivot_industry_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot posting counts by experience for a heat map of the first ten industries by name."""
    return counts.industry_by_experience(read_prepared_postings(spark, data_dir))


PIVOT_INDUSTRY_EXPERIENCE_SQL = f"""WITH {PREPARED_SQL}
SELECT industry, count(job_id) FILTER (experience = '經歷不拘') AS exp_any,
       {format_columns("count(job_id) FILTER (experience = '{0}年以上') AS exp_{0}", "1,2,3,4,5,6,7,8,10")}
FROM prepared WHERE industry IS NOT NULL AND experience IS NOT NULL
GROUP BY industry ORDER BY industry LIMIT 10"""


def pivot_experience_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-site and remote postings at each experience level for a heat map."""
    return counts.experience_by_remote(read_prepared_postings(spark, data_dir))


PIVOT_EXPERIENCE_REMOTE_SQL = f"""WITH {PREPARED_SQL}
SELECT experience, level_rank, count(job_id) FILTER (NOT is_remote) AS on_site,
       count(job_id) FILTER (is_remote) AS remote
FROM prepared WHERE experience IS NOT NULL GROUP BY ALL"""


def approx_distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct job and employer counts for each industry, per month and overall."""
    return estimates.estimate_distinct_jobs(read_prepared_postings(spark, data_dir))
