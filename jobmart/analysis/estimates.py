"""Fixed-size sketches of prepared postings, for breakdowns too granular to compute exactly daily."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobmart.functions.expressions import literal, literals, aliased_exprs

PERCENTILES = (10, 25, 50, 75, 90)
HEAVY_HITTER_MIN_SHARE = 0.001

# A rank error of 0.1% for percentiles, and a standard error of 0.8% for distinct counts.
PERCENTILE_ACCURACY = 1000
SKETCH_BITS = 14


def estimate_pay_percentiles(
    prepared: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate pay percentiles per industry and location. Values are not interpolated."""
    fractions_expr = (
        f"array({literals(percentile / 100 for percentile in percentiles)})"
    )
    salaries_expr = (
        f"percentile_approx(salary_avg, {fractions_expr}, {PERCENTILE_ACCURACY})"
    )
    return (
        prepared.filter("industry IS NOT NULL AND location IS NOT NULL")
        .groupBy("industry", "location")
        .agg(*aliased_exprs(postings="count(*)", salaries=salaries_expr))
        .selectExpr("*", f"posexplode(array({literals(percentiles)})) AS (at, percent)")
        .selectExpr(
            "industry", "location", "percent", "postings", "salaries[at] AS salary"
        )
    )


def estimate_distinct_jobs(prepared: DataFrame) -> DataFrame:
    """Estimate distinct jobs and companies per industry, by month and overall (period `all`).

    Overall estimates merge the monthly HyperLogLog sketches, so each row is read and hashed once.
    """

    def build_estimate_expr(sketch_column: str) -> str:
        # Merging a sketch with itself makes its estimate independent of row order.
        union_expr = f"hll_union_agg({sketch_column})"
        return f"hll_sketch_estimate(hll_union({union_expr}, {union_expr}))"

    return (
        prepared.filter("industry IS NOT NULL")
        .groupBy("industry", *aliased_exprs(month="trunc(run_date, 'month')"))
        .agg(
            *aliased_exprs(
                postings="count(*)",
                jobs=f"hll_sketch_agg(job_id, {SKETCH_BITS})",
                companies=f"hll_sketch_agg(company, {SKETCH_BITS})",
            )
        )
        .selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("industry", "period")
        .agg(
            *aliased_exprs(
                postings="sum(postings)",
                jobs=build_estimate_expr("jobs"),
                companies=build_estimate_expr("companies"),
            )
        )
    )


def find_heavy_hitter_companies(
    prepared: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return companies that account for at least `min_share` of postings with a non-null company.

    Partial aggregation before the shuffle gives exact counts and costs no more than a sketch.
    """
    counts = prepared.filter("company IS NOT NULL").groupBy("company").count()
    return (
        counts.withColumn("total_rows", counts.selectExpr("sum(count)").scalar())
        .filter(f"count / total_rows >= {literal(min_share)}")
        .withColumnRenamed("count", "postings")
    )
