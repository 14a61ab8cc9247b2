"""Market segmentation: cluster jobs by the tools they require."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from jobmart.analysis.prepare import get_job_tool_sets
from jobmart.functions.expressions import literals, aliased_exprs
from jobmart.operators.joins import lookup_join
from jobmart.operators.ranking import top_n, top_n_per_group
from jobmart.workspace import checkpoint, run_concurrently

NUM_SEGMENTS = 8
NUM_TOOL_FEATURES = 1 << 13
ITERATIONS = 12
SEEDS = (1, 2, 3)


def segment_jobs(
    records: DataFrame, num_segments: int = NUM_SEGMENTS, slots: int = NUM_TOOL_FEATURES
) -> DataFrame:
    """Assign a `segment` to each job that lists tools, using k-means on binary tool vectors.

    `distance` is the exact squared distance from the job to its segment's centroid. Each distinct
    tool set is clustered once, weighted by its job count, with tools hashed into `slots` features.
    No segment is empty if there are at least `num_segments` distinct sets.
    """
    jobs = checkpoint(get_job_tool_sets(records)).filter("size(tools) > 0")
    tool_sets = checkpoint(jobs.groupBy("tools").agg(*aliased_exprs(weight="count(*)")))
    clustered = _reseed_empty_segments(
        checkpoint(_cluster(tool_sets, num_segments, slots)), num_segments
    )
    assignments = checkpoint(_with_distances(clustered))
    return lookup_join(jobs, assignments, "tools", ["job_id"]).selectExpr(
        "job_id", "size(tools) AS tool_count", "segment", "distance"
    )


def _cluster(tool_sets: DataFrame, num_segments: int, slots: int) -> DataFrame:
    """Add `segment` from the lowest-cost k-means run, preferring runs with no empty clusters."""
    if tool_sets.count() <= num_segments:
        return top_n(tool_sets, ["tools"], num_segments).selectExpr(
            "tools", "weight", "rank - 1 AS segment"
        )
    hashing_tf = HashingTF(inputCol="tools", outputCol="features", numFeatures=slots)
    vectors = hashing_tf.transform(tool_sets)
    # The default k-means|| init favours outliers and would give long tool lists singleton clusters.
    kmeans = partial(
        KMeans,
        k=num_segments,
        initMode="random",
        maxIter=ITERATIONS,
        weightCol="weight",
    )
    fit_tasks = [
        partial(kmeans(seed=seed, predictionCol="segment").fit, vectors)
        for seed in SEEDS
    ]
    models = sorted(
        run_concurrently(tool_sets.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    model = next((m for m in models if all(m.summary.clusterSizes)), models[0])
    return model.transform(vectors).drop("features")


def _reseed_empty_segments(clustered: DataFrame, num_segments: int) -> DataFrame:
    """Reseed each empty segment with one of the tool sets farthest from their centroid."""
    used_segments = {
        row.segment for row in clustered.select("segment").distinct().collect()
    }
    empty_segments = sorted(set(range(num_segments)) - used_segments)
    if not empty_segments or clustered.count() == len(used_segments):
        return clustered
    farthest_first = [desc("distance"), "tools"]
    outliers = top_n_per_group(
        _with_distances(clustered), ["segment"], farthest_first, num_segments
    )
    candidates = outliers.selectExpr(
        "*", "rank < max(rank) OVER (PARTITION BY segment) AS spare"
    )
    reassignments = top_n(
        candidates.filter("spare"), farthest_first, len(empty_segments)
    ).selectExpr(
        "tools", f"element_at(array({literals(empty_segments)}), rank) AS moved"
    )
    joined = clustered.join(broadcast(reassignments), "tools", "left")
    return checkpoint(
        joined.selectExpr("tools", "weight", "coalesce(moved, segment) AS segment")
    )


def _with_distances(clustered: DataFrame) -> DataFrame:
    """Compute each binary vector x's squared distance to its centroid m: |x| - 2 * x.m + m.m."""
    exploded = clustered.selectExpr("*", "explode(tools) AS tool").selectExpr(
        "tools", "weight", "struct(segment, tool) AS cell"
    )
    segment_sizes = clustered.groupBy("segment").agg(
        *aliased_exprs(segment_jobs="sum(weight)")
    )
    centroids = (
        exploded.groupBy("cell")
        .agg(*aliased_exprs(segment="cell.segment", jobs="sum(weight)"))
        .join(segment_sizes, "segment")
        .selectExpr("segment", "cell", "jobs / segment_jobs AS mean")
    )
    squared_norms = centroids.groupBy("segment").agg(
        *aliased_exprs(length="sum(mean * mean)")
    )
    return (
        lookup_join(
            exploded,
            checkpoint(centroids.join(squared_norms, "segment")),
            "cell",
            ["tools"],
        )
        .groupBy("tools", "segment")
        .agg(
            *aliased_exprs(
                distance="greatest(count(*) - 2 * sum(mean) + max(length), 0D)"
            )
        )
    )
