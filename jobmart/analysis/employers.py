"""Company hiring profiles and entity resolution for employer names."""

from pyspark.sql import DataFrame

from jobmart.functions.company_names import brands, normalize_company_name
from jobmart.functions.expressions import literals, aliased_exprs
from jobmart.functions.text import BLANK, UNKNOWN
from jobmart.operators.joins import lookup_join
from jobmart.operators.quantiles import mean_and_median
from jobmart.workspace import checkpoint


def build_hiring_profile(prepared: DataFrame) -> DataFrame:
    """Summarize postings, jobs, locations, dates, median stated pay and top title per company."""
    postings = prepared.filter("company IS NOT NULL")
    job_location_stats = postings.groupBy("company", "job_id", "location").agg(
        *aliased_exprs(
            postings="count(*)", first_seen="min(run_date)", last_seen="max(run_date)"
        )
    )
    company_stats = job_location_stats.groupBy("company").agg(
        *aliased_exprs(
            postings="sum(postings)",
            jobs="count(DISTINCT job_id)",
            locations="count(DISTINCT location)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
    )
    pay_stats = mean_and_median(postings, ["company"], "stated_salary")
    top_titles = (
        postings.filter("job_title IS NOT NULL")
        .groupBy("company", "job_title")
        .count()
        .groupBy("company")
        .agg(*aliased_exprs(top_title="min(struct(-count, job_title)).job_title"))
    )
    return company_stats.join(
        pay_stats.selectExpr("company", "median AS median_salary"), "company", "left"
    ).join(top_titles, "company", "left")


def resolve_employers(prepared: DataFrame) -> DataFrame:
    """Map each company name variant to its canonical `employer`, with posting counts for both.

    Variants match if they are equal after normalizing character width, case, whitespace,
    punctuation, abbreviated legal forms and branch suffixes. A brand-only name is linked to a full
    name only if exactly one matches; two full names are never merged on brand alone. The canonical
    name is the most frequent variant, preferring those that are neither a short form nor a branch.
    `matched_by` records the match reason. Placeholder names are excluded.
    """
    name_variants = checkpoint(
        prepared.filter(f"company NOT IN ({literals([BLANK, UNKNOWN])})")
        .groupBy("company")
        .agg(*aliased_exprs(postings="count(*)"))
        .withColumn("parsed", normalize_company_name("company"))
        .selectExpr("company", "postings", "parsed.*")
    )
    short_forms = checkpoint(
        name_variants.withColumn("brands", brands("name"))
        .selectExpr("explode(brands) AS short_form", "name")
        .groupBy("short_form")
        .agg(*aliased_exprs(full_name="min(name)", other_name="max(name)"))
        .filter("full_name = other_name")
        .selectExpr("short_form AS name", "full_name")
    )
    resolved_variants = checkpoint(
        lookup_join(name_variants, short_forms, "name", ["company"], "left").selectExpr(
            "company",
            "postings",
            "is_branch",
            "full_name IS NOT NULL AS is_short",
            "coalesce(full_name, name) AS name",
        )
    )
    employers = resolved_variants.groupBy("name").agg(
        *aliased_exprs(
            employer="min(struct(is_short, is_branch, -postings, company)).company",
            employer_postings="sum(postings)",
            spellings="count(*)",
        )
    )
    matched_by_expr = """
        CASE WHEN company = employer THEN 'canonical'
             WHEN is_branch THEN 'branch'
             WHEN is_short THEN 'short_form'
             ELSE 'spelling'
        END"""
    return lookup_join(
        resolved_variants, checkpoint(employers), "name", ["company"]
    ).selectExpr(
        "company",
        "employer",
        f"{matched_by_expr} AS matched_by",
        "postings",
        "employer_postings",
        "spellings",
    )


def build_employer_profile(prepared: DataFrame) -> DataFrame:
    """Build one hiring profile per canonical employer, combining all of its name variants."""
    employer_lookup = checkpoint(
        resolve_employers(prepared).select("company", "employer")
    )
    resolved_postings = lookup_join(
        prepared, employer_lookup, "company", ["row_id"]
    ).drop("company")
    profile = build_hiring_profile(
        resolved_postings.withColumnRenamed("employer", "company")
    )
    return profile.withColumnRenamed("company", "employer")
