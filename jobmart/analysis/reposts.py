"""Detect vacancies reposted under different job ids, which deduplication by id misses."""

from pyspark.sql import DataFrame

from jobmart.analysis.prepare import deduplicate_jobs
from jobmart.functions.expressions import literals, aliased_exprs
from jobmart.functions.text import MISSING_VALUES, UNKNOWN
from jobmart.operators.components import connected_components
from jobmart.operators.joins import lookup_join
from jobmart.workspace import checkpoint


def _fingerprint(*columns: str) -> str:
    """Build a SHA-256 expression to avoid shuffling long text. Null if any value is unknown."""
    all_known_expr = " AND ".join(
        f"{c} NOT IN ({literals([*MISSING_VALUES, UNKNOWN])})" for c in columns
    )
    length_prefixed_args = ", ".join(
        f"octet_length({name}), ':', {name}" for name in columns
    )
    return f"if({all_known_expr}, sha2(concat({length_prefixed_args}), 256), NULL)"


def repost_groups(records: DataFrame) -> DataFrame:
    """Label each job with the smallest job id in its repost group and the group's size.

    Two jobs at the same company are linked if they share a description (`advert`), or a title and
    location (`post`). Groups are the connected components of these links. To avoid pairwise joins,
    each job is represented by its `post` fingerprint, which is linked to the smallest `post` with
    the same description (`hub`).
    """
    fingerprints = checkpoint(
        deduplicate_jobs(
            records,
            "record_id",
            f"{_fingerprint('company', 'job_description')} AS advert",
            f"{_fingerprint('company', 'job_title', 'location')} AS post",
        )
    )
    hubs = (
        fingerprints.filter("advert IS NOT NULL")
        .groupBy("advert")
        .agg(*aliased_exprs(hub="min(post)"))
    )
    job_nodes = checkpoint(
        lookup_join(
            fingerprints, checkpoint(hubs), "advert", ["job_id"], "left"
        ).selectExpr(
            "job_id",
            "hub",
            "coalesce(post, hub, advert, concat('job:', job_id)) AS node",
        )
    )
    components = connected_components(job_nodes.select("node", "hub"))
    job_components = checkpoint(
        lookup_join(job_nodes, components, "node", ["job_id"], "left").selectExpr(
            "job_id", "coalesce(component, node) AS component"
        )
    )
    groups = job_components.groupBy("component").agg(
        *aliased_exprs(group_id="min(job_id)", group_size="count(*)")
    )
    return lookup_join(
        job_components, checkpoint(groups), "component", ["job_id"]
    ).drop("component")
