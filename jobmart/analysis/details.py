"""Reports on detail page fields. Each job is deduplicated to its first enriched record."""

from pyspark.sql import DataFrame

from jobmart.analysis.prepare import deduplicate_jobs
from jobmart.functions.expressions import literal, literals, aliased_exprs
from jobmart.functions.salary import finite_or_null
from jobmart.functions.skills import skills_as_words
from jobmart.functions.text import BLANK, MISSING_VALUES, UNKNOWN, is_present
from jobmart.operators.quantiles import exact_quantiles
from jobmart.workspace import checkpoint

CONDITION_FIELDS = (
    "management_responsibility",
    "work_shift",
    "remote_work",
    "bt_exp",
    "languages",
)


def summarize_pay_by_skill(records: DataFrame) -> DataFrame:
    """Return job counts and mean and median stated pay for each skill found in descriptions."""
    text_columns = ("job_description", "other_conditions")
    counts = checkpoint(
        deduplicate_jobs(records, "record_id", *text_columns, "salary_avg")
        .withColumns(
            {
                "skills": skills_as_words(*text_columns),
                "value": finite_or_null("salary_avg"),
            }
        )
        .selectExpr(
            "explode(array_distinct(transform(skills, s -> lower(s)))) AS skill",
            "value",
        )
        .groupBy("skill", "value")
        .agg(*aliased_exprs(n="count(*)"))
    )
    pay_stats = exact_quantiles(
        counts.filter("value IS NOT NULL"), ["skill"], {"median": 0.5}
    )
    job_counts = counts.groupBy("skill").agg(*aliased_exprs(jobs="sum(n)"))
    return job_counts.join(pay_stats, "skill", "left").selectExpr(
        "skill",
        "jobs",
        "coalesce(n, 0) AS stated_jobs",
        "mean AS mean_salary",
        "median AS median_salary",
    )


def summarize_working_conditions(records: DataFrame) -> DataFrame:
    """Return the job count, share of jobs and mean stated pay per working condition and value."""
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in CONDITION_FIELDS)
    value_expr = f"if(text NOT IN ({literals([*MISSING_VALUES, BLANK])}), text, {literal(UNKNOWN)})"
    total_jobs = (
        records.filter(is_present("job_id"))
        .selectExpr("count(DISTINCT job_id)")
        .scalar()
    )
    return (
        deduplicate_jobs(records, "record_id", *CONDITION_FIELDS, "salary_avg")
        .withColumn("pay", finite_or_null("salary_avg"))
        .selectExpr(
            "pay", f"stack({len(CONDITION_FIELDS)}, {stack_args}) AS (field, text)"
        )
        .groupBy("field", *aliased_exprs(value=value_expr))
        .agg(*aliased_exprs(jobs="count(*)", mean_salary="avg(pay)"))
        .withColumn("all_jobs", total_jobs)
        .selectExpr("field", "value", "jobs", "jobs / all_jobs AS share", "mean_salary")
    )


def cross_check_remote_tags(prepared: DataFrame, records: DataFrame) -> DataFrame:
    """Cross-tabulate the postings' remote tag against the detail pages' `remote_work` field.

    Postings are pre-aggregated, so a sponsored job contributes at most two rows to the join.
    """
    posting_counts = prepared.groupBy("job_id", "is_remote").agg(
        *aliased_exprs(postings="count(*)")
    )
    details = deduplicate_jobs(records, "record_id", "remote_work").fillna(
        UNKNOWN, "remote_work"
    )
    return (
        posting_counts.join(details, "job_id", "left")
        .fillna("no_record", "remote_work")
        .groupBy("is_remote", "remote_work")
        .agg(*aliased_exprs(postings="sum(postings)", jobs="count(job_id)"))
    )
