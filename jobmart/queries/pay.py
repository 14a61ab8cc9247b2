"""Queries for monthly pay: grouped aggregates, distributions and models trained on stated pay."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.analysis import estimates, pay
from jobmart.analysis.prepare import prepare
from jobmart.extract.list_pages import get_first_card_per_job
from jobmart.functions.salary import with_parsed_salary
from jobmart.models.pay import estimate_pay, pay_premiums
from jobmart.queries.inputs import read_prepared_postings
from jobmart.queries.shared_sql import PREPARED_SQL
from jobmart.sources.tables import read_for_parsing, read_table


def salary_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each posting's pay after imputation, along with nine explanatory columns."""
    return pay.build_pay_table(read_prepared_postings(spark, data_dir))


SALARY_PROJECTION_SQL = f"""WITH {PREPARED_SQL}
SELECT row_id, job_title, industry, location, experience, education, pay AS salary_avg,
       is_remote, is_listed, tags, company_size
FROM prepared WHERE pay IS NOT NULL"""


def industry_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median pay for the top ten industries by posting count."""
    return pay.industry_salary(read_prepared_postings(spark, data_dir))


INDUSTRY_SALARY_SQL = f"""WITH {PREPARED_SQL}
SELECT industry, row_number() OVER (ORDER BY count(*) DESC, industry)::INT AS rank,
       count(*) AS postings, avg(pay) AS mean_salary, median(pay) AS median_salary
FROM prepared WHERE industry IS NOT NULL GROUP BY industry QUALIFY rank <= 10"""


def location_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting count and mean pay per location; the printed report shows `place <= 10`."""
    return pay.location_salary(read_prepared_postings(spark, data_dir))


LOCATION_SALARY_SQL = f"""WITH {PREPARED_SQL}
SELECT location, row_number() OVER (ORDER BY location)::INT AS place, count(*) AS postings,
       avg(pay) AS mean_salary
FROM prepared WHERE location IS NOT NULL GROUP BY location"""


def pay_by_company_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay and remote share by company size and stock listing status."""
    return pay.summarize_pay_by_company_class(read_prepared_postings(spark, data_dir))


PAY_BY_COMPANY_CLASS_SQL = f"""WITH {PREPARED_SQL}
SELECT company_size, is_listed, count(*) AS postings, avg(pay) AS mean_salary,
       median(pay) AS median_salary, avg(is_remote::INT) AS remote_share
FROM prepared GROUP BY ALL"""


def imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each industry's rule-based imputation rate and its effect on mean pay."""
    return pay.imputation_effect(read_prepared_postings(spark, data_dir))


IMPUTATION_EFFECT_SQL = f"""WITH {PREPARED_SQL}
SELECT industry, count(*) AS postings, count(*) - count(stated) AS imputed_rows,
       imputed_rows / count(*) AS imputed_share, avg(stated) AS stated_mean, avg(pay) AS filled_mean
FROM prepared WHERE industry IS NOT NULL GROUP BY industry"""


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings in 20 equal-width pay bins."""
    return pay.salary_histogram(read_prepared_postings(spark, data_dir))


SALARY_HISTOGRAM_SQL = f"""WITH {PREPARED_SQL},
ends AS (
    SELECT if(min(pay) = max(pay), 0.5, 0) AS margin, min(pay) - margin AS low,
           max(pay) + margin AS high
    FROM prepared HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * (high - low) / 20 AS bin_low,
           low + bin * (high - low) / 20 AS bin_high
    FROM (SELECT *, unnest(range(1, 21)) AS bin FROM ends))
SELECT bin, bin_low, bin_high, count(pay) AS postings
FROM bins LEFT JOIN prepared ON pay >= bin_low AND (pay < bin_high OR bin = 20) GROUP BY ALL"""


def salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a kernel density estimate of pay at 200 points to overlay on the histogram."""
    return pay.salary_density(read_prepared_postings(spark, data_dir))


SALARY_DENSITY_SQL = f"""WITH {PREPARED_SQL},
spread AS (
    SELECT count(*) AS n, min(pay) AS low, max(pay) - min(pay) AS width,
           stddev_samp(pay) * pow(count(*), -0.2) AS h
    FROM prepared HAVING width > 0),
points AS (
    SELECT *, low + point * width / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM spread)),
curve AS (
    SELECT *, (SELECT avg(exp(-pow((x - pay) / h, 2) / 2)) FROM prepared)
              / (h * sqrt(2 * pi())) AS y
    FROM points)
SELECT point::INT AS point, x AS salary, if(y < 1e-30, 0, y) AS density,
       density * n * width / 20 AS scaled
FROM curve"""


def _fences_sql(group_key: str) -> str:
    return f"""fences AS (
    SELECT {group_key}, quantile_cont(pay, 0.25) AS q1, median(pay) AS median,
           quantile_cont(pay, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM prepared GROUP BY {group_key})"""


_BOX_SQL = """count(pay) AS postings, q1, median, q3,
       min(pay) FILTER (pay >= low) AS whisker_low, max(pay) FILTER (pay <= high) AS whisker_high,
       count(*) FILTER (pay < low OR pay > high) AS outliers"""


def salary_box_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of pay at each experience level."""
    return pay.box_by_experience(read_prepared_postings(spark, data_dir))


SALARY_BOX_BY_EXPERIENCE_SQL = f"""WITH {PREPARED_SQL}, {_fences_sql("experience")}
SELECT experience, level_rank, {_BOX_SQL}
FROM levels LEFT JOIN fences USING (experience) LEFT JOIN prepared USING (experience, level_rank)
GROUP BY ALL"""


def salary_box_by_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of pay for remote and on-site postings."""
    return pay.box_by_remote(read_prepared_postings(spark, data_dir))


SALARY_BOX_BY_REMOTE_SQL = f"""WITH {PREPARED_SQL}, {_fences_sql("is_remote")}
SELECT is_remote, {_BOX_SQL} FROM prepared JOIN fences USING (is_remote) GROUP BY ALL"""


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with pay outside the 1.5 * IQR fences for their experience level."""
    return pay.salary_outliers(read_prepared_postings(spark, data_dir))


SALARY_OUTLIERS_SQL = f"""WITH {PREPARED_SQL}, {_fences_sql("experience")}
SELECT row_id, job_id, experience, pay, if(pay < low, 'low', 'high') AS side,
       if(pay < low, low, high) AS fence
FROM prepared JOIN fences USING (experience) WHERE pay < low OR pay > high"""


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay percentiles for every industry and location."""
    return estimates.estimate_pay_percentiles(read_prepared_postings(spark, data_dir))


def pages_to_industry_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay by industry directly from raw search pages, deduplicating by job."""
    cards = get_first_card_per_job(read_for_parsing(spark, data_dir, "list_pages"))
    return pay.summarize_pay_by_industry(prepare(with_parsed_salary(cards)))


def learned_pay_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's pay with a model, replacing rule-based imputation by experience level."""
    return estimate_pay(read_table(spark, data_dir, "postings"))


def pay_premium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stated-pay premiums for experience, remote work, stock listing and industry."""
    return pay_premiums(read_table(spark, data_dir, "postings"))
