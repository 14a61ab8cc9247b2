"""Reports on tool demand and co-occurrence. Each job is deduplicated to its first record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from jobmart.analysis.prepare import get_job_tool_sets
from jobmart.functions.expressions import literals, aliased_exprs
from jobmart.functions.text import UNKNOWN
from jobmart.operators.itemsets import frequent_sets, pair_weights
from jobmart.operators.joins import lookup_join
from jobmart.operators.neighbours import find_nearest_neighbours
from jobmart.operators.ranking import top_n_per_group
from jobmart.workspace import checkpoint

TOOLS_PER_CATEGORY = 5
MAX_SIMILAR_JOBS = 5
MAX_STACK_SIZE = 4
MIN_STACK_JOBS = 5
MIN_STACK_PERCENT = 1


def _count_tool_sets(records: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct non-empty tool sets (`items`) with job counts (`weight`), and their total."""
    tool_sets = (
        get_job_tool_sets(records)
        .groupBy(*aliased_exprs(items="tools"))
        .agg(*aliased_exprs(weight="count(*)"))
    )
    tool_sets = checkpoint(tool_sets).filter("size(items) > 0")
    return tool_sets, tool_sets.selectExpr("sum(weight)").first()[0] or 0


def find_tool_pairs(records: DataFrame) -> DataFrame:
    """Return each pair of tools that co-occur in a job, with job counts and `lift`."""
    tool_sets, total_jobs = _count_tool_sets(records)
    exploded_tools = tool_sets.selectExpr("explode(items) AS tool", "weight")
    tool_counts = checkpoint(exploded_tools.groupBy("tool").sum("weight"))
    pairs = pair_weights(tool_sets).toDF("tool_a", "tool_b", "jobs")
    pairs = lookup_join(
        pairs, tool_counts.toDF("tool_a", "jobs_a"), "tool_a", ["tool_b"]
    )
    pairs = lookup_join(
        pairs, tool_counts.toDF("tool_b", "jobs_b"), "tool_b", ["tool_a"]
    )
    lift_expr = f"double(jobs) * {total_jobs} / (double(jobs_a) * jobs_b) AS lift"
    return pairs.selectExpr("tool_a", "tool_b", "jobs", "jobs_a", "jobs_b", lift_expr)


def find_frequent_tool_stacks(
    records: DataFrame,
    max_size: int = MAX_STACK_SIZE,
    min_jobs: int = MIN_STACK_JOBS,
    min_percent: float = MIN_STACK_PERCENT,
) -> DataFrame:
    """Find frequent tool itemsets that meet both support thresholds, `min_jobs` and `min_percent`."""
    tool_sets, total_jobs = _count_tool_sets(records)
    itemsets = frequent_sets(
        tool_sets, max(min_jobs, total_jobs * min_percent / 100), max_size
    )
    return itemsets.selectExpr(
        "itemset AS tools",
        "size(itemset) AS set_size",
        "weight AS jobs",
        f"weight / {total_jobs} AS support",
    )


def get_top_tools_by_category(
    records: DataFrame, limit: int = TOOLS_PER_CATEGORY
) -> DataFrame:
    """Return the most requested tools per job category, with their share of the category's jobs."""
    # Add an empty-string sentinel tool to every job. Its row holds the category total and always
    # ranks first, so one aggregation produces both the per-tool counts and the totals.
    counts = (
        get_job_tool_sets(records, "job_categories")
        .selectExpr("tools", "explode(array_distinct(job_categories)) AS category")
        .filter(f"category NOT IN ({literals(['', UNKNOWN])})")
        .selectExpr("category", "explode(concat(array(''), tools)) AS tool")
        .groupBy("category", "tool")
        .agg(*aliased_exprs(jobs="count(*)"))
    )
    return (
        top_n_per_group(counts, ["category"], [desc("jobs"), "tool"], limit + 1)
        .selectExpr(
            "category",
            "tool",
            "rank - 1 AS rank",
            "jobs",
            "jobs / max(jobs) OVER (PARTITION BY category) AS share",
        )
        .filter("rank > 0")
    )


def find_similar_jobs(records: DataFrame, limit: int = MAX_SIMILAR_JOBS) -> DataFrame:
    """Find each job's nearest neighbours by tool set similarity."""
    jobs = get_job_tool_sets(records).selectExpr("job_id AS id", "tools AS items")
    return find_nearest_neighbours(jobs, limit).toDF(
        "job_id", "similar_job_id", "rank", "similarity"
    )
