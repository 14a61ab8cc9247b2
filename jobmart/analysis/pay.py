"""Monthly pay statistics for prepared postings. Imputed pay is included unless noted otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from jobmart.analysis.counts import fill_missing_levels
from jobmart.analysis.prepare import REPORT_TOP_N
from jobmart.functions.categories import EXPERIENCE_LEVELS
from jobmart.functions.expressions import aliased_exprs
from jobmart.operators.distribution import density_curve, histogram
from jobmart.operators.quantiles import (
    UNIT_WEIGHT,
    box_outliers,
    box_statistics,
    mean_and_median,
)
from jobmart.operators.ranking import with_row_index, top_n

HISTOGRAM_BINS = 20
DENSITY_POINTS = 200
PAY_COLUMNS = (
    "job_title",
    "industry",
    "location",
    "experience",
    "education",
    "salary_avg",
    "is_remote",
    "is_listed",
    "tags",
    "company_size",
)

_PAY_STAT_EXPRS = ("mean AS mean_salary", "median AS median_salary")


def build_pay_table(prepared: DataFrame) -> DataFrame:
    """Select `row_id`, pay and its explanatory columns from rows with non-null pay."""
    return prepared.filter("salary_avg IS NOT NULL").selectExpr("row_id", *PAY_COLUMNS)


def count_postings_by_pay(prepared: DataFrame) -> DataFrame:
    """Count `postings` by industry, experience level, remote flag and pay.

    The result can be passed to any function that takes a `weight`, with `weight="postings"`.
    """
    keys = ["industry", "experience", "is_remote", "salary_avg"]
    return prepared.groupBy(*keys).agg(*aliased_exprs(postings="count(*)"))


def industry_salary(
    prepared: DataFrame, limit: int = REPORT_TOP_N, weight: str = UNIT_WEIGHT
) -> DataFrame:
    """Compute mean and exact median pay for the industries with the most postings."""
    with_industry = prepared.filter("industry IS NOT NULL")
    pay_stats = mean_and_median(
        with_industry, ["industry"], "salary_avg", weight=weight
    )
    ranked = top_n(pay_stats, [desc("n"), "industry"], limit)
    return ranked.selectExpr("industry", "rank", "n AS postings", *_PAY_STAT_EXPRS)


def summarize_pay_by_industry(prepared_jobs: DataFrame) -> DataFrame:
    """Return total, imputed and remote job counts, and mean and median pay, per industry."""
    pay_stats = mean_and_median(
        prepared_jobs.filter("industry IS NOT NULL"),
        ["industry"],
        "salary_avg",
        tallies={"imputed_jobs": "imputed", "remote_jobs": "is_remote"},
    )
    return pay_stats.selectExpr(
        "industry", "n AS jobs", "imputed_jobs", "remote_jobs", *_PAY_STAT_EXPRS
    )


def location_salary(prepared: DataFrame) -> DataFrame:
    """Return the posting count and mean pay per location, with its rank by name as `place`."""
    pay_stats = (
        prepared.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(*aliased_exprs(postings="count(*)", mean_salary="avg(salary_avg)"))
    )
    ranked = with_row_index(pay_stats, ["location"])
    return ranked.selectExpr(
        "location", "int(row_idx + 1) AS place", "postings", "mean_salary"
    )


def summarize_pay_by_company_class(prepared: DataFrame) -> DataFrame:
    """Summarize pay and the share of remote postings by company size and listing status."""
    keys = ["company_size", "is_listed"]
    pay_stats = mean_and_median(
        prepared, keys, "salary_avg", tallies={"remote": "is_remote"}
    )
    return pay_stats.selectExpr(
        *keys, "n AS postings", *_PAY_STAT_EXPRS, "remote / n AS remote_share"
    )


def imputation_effect(prepared: DataFrame) -> DataFrame:
    """Return each industry's imputation rate and its mean pay before and after imputation."""
    return (
        prepared.filter("industry IS NOT NULL")
        .groupBy("industry")
        .agg(
            *aliased_exprs(
                postings="count(*)",
                imputed_rows="count_if(imputed)",
                imputed_share="count_if(imputed) / count(*)",
                stated_mean="avg(stated_salary)",
                filled_mean="avg(salary_avg)",
            )
        )
    )


def summarize_daily_industry_pay(prepared: DataFrame) -> DataFrame:
    """Aggregate postings, remote postings and mean pay by run date and industry (batch or stream)."""
    return (
        prepared.filter("industry IS NOT NULL")
        .groupBy("run_date", "industry")
        .agg(
            *aliased_exprs(
                postings="count(*)",
                remote_postings="count_if(is_remote)",
                mean_salary="avg(salary_avg)",
            )
        )
    )


def salary_histogram(
    prepared: DataFrame, bins: int = HISTOGRAM_BINS, weight: str = UNIT_WEIGHT
) -> DataFrame:
    """Count postings in equal-width pay bins."""
    return histogram(prepared, "salary_avg", bins, weight).withColumnRenamed(
        "n", "postings"
    )


def salary_density(
    prepared: DataFrame,
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
    weight: str = UNIT_WEIGHT,
) -> DataFrame:
    """Compute the density curve to overlay on the pay histogram."""
    curve = density_curve(prepared, "salary_avg", points, bins, weight)
    return curve.withColumnRenamed("at", "salary")


def box_by_experience(prepared: DataFrame, weight: str = UNIT_WEIGHT) -> DataFrame:
    """Compute box plot statistics of pay per experience level. Empty levels get null statistics."""
    box_stats = box_statistics(
        prepared, "experience", EXPERIENCE_LEVELS, "salary_avg", weight
    )
    return fill_missing_levels(
        box_stats.withColumnRenamed("n", "postings"), ["postings", "outliers"]
    )


def box_by_remote(prepared: DataFrame, weight: str = UNIT_WEIGHT) -> DataFrame:
    """Compute box plot statistics of pay for remote and on-site postings."""
    box_stats = box_statistics(
        prepared, "is_remote", [False, True], "salary_avg", weight
    )
    return box_stats.withColumnRenamed("n", "postings")


def salary_outliers(prepared: DataFrame) -> DataFrame:
    """Return postings whose pay is outside the box plot fences for their experience level."""
    posting_pay = prepared.selectExpr(
        "row_id", "job_id", "experience", "salary_avg AS pay"
    )
    return box_outliers(posting_pay, "experience", EXPERIENCE_LEVELS, "pay")
