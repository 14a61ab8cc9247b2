"""Exact nearest-neighbour search over sets by Jaccard similarity, using prefix filtering.

Each set probes an inverted index with its items, rarest first. A candidate sharing none of the
first p items has similarity at most (size - p) / size, so the search stops once that bound cannot
beat the neighbours found via the rarest item. Common items, with long posting lists, are probed
last or skipped. Long posting lists are split into tiles, each returning only the top matches per set.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from jobmart.functions.expressions import aliased_exprs
from jobmart.operators.joins import lookup_join
from jobmart.operators.ranking import top_n_per_group
from jobmart.workspace import checkpoint

TILE_SETS = 1024


def find_nearest_neighbours(
    df: DataFrame, limit: int, tile_size: int = TILE_SETS
) -> DataFrame:
    """Find the `limit` most similar neighbours of each `id`, whose `items` must be a sorted set.

    Returns `id`, `neighbour`, `rank` and a positive `similarity`. Identical sets share one search.
    """
    limit_with_self = limit + 1
    df = (
        checkpoint(df).filter("size(items) > 0").withColumn("set_id", xxhash64("items"))
    )
    sets = checkpoint(
        top_n_per_group(df, ["set_id"], ["id"], limit_with_self)
        .groupBy("set_id")
        .agg(
            *aliased_exprs(
                members="collect_list(id)",
                hashes="first(transform(items, i -> xxhash64(i)))",
            )
        )
    )
    inverted_index = checkpoint(_build_inverted_index(sets))
    members = sets.selectExpr("set_id AS other_id", "members")

    def update_top_matches(current: DataFrame, probes: DataFrame) -> DataFrame:
        matches = _probe_index(
            checkpoint(probes), inverted_index, limit, tile_size
        ).distinct()
        nearest_sets = top_n_per_group(
            matches, ["set_id"], [desc("similarity"), "other_id"], limit
        )
        candidates = lookup_join(
            checkpoint(nearest_sets), members, "other_id", ["set_id"]
        )
        candidates = candidates.selectExpr(
            "set_id", "similarity", "explode(members) AS neighbour"
        )
        merged = current.drop("rank").union(candidates).distinct()
        order_by = [desc("similarity"), "neighbour"]
        return checkpoint(
            top_n_per_group(merged, ["set_id"], order_by, limit_with_self)
        )

    exact_matches = sets.selectExpr(
        "set_id", "1D AS similarity", "explode(members) AS neighbour"
    )
    top_matches = update_top_matches(
        exact_matches, inverted_index.filter(f"turn = 1 AND copies < {limit_with_self}")
    )
    thresholds = top_matches.filter(f"rank = {limit_with_self}").select(
        "set_id", "similarity"
    )
    remaining_probes = inverted_index.filter("turn > 1").join(
        thresholds, "set_id", "left"
    )
    top_matches = update_top_matches(
        top_matches, remaining_probes.filter("at_most > coalesce(similarity, 0)")
    )

    sorted_matches = "sort_array(collect_list(struct(rank, neighbour, similarity)))"
    neighbour_lists = checkpoint(
        top_matches.groupBy("set_id").agg(*aliased_exprs(best=sorted_matches))
    )
    without_self = f"slice(filter(best, other -> other.neighbour <> id), 1, {limit})"
    return (
        lookup_join(df, neighbour_lists, "set_id", ["id"])
        .selectExpr("id", f"posexplode({without_self}) AS (at, other)")
        .selectExpr("id", "other.neighbour", "at + 1 AS rank", "other.similarity")
    )


def _build_inverted_index(sets: DataFrame) -> DataFrame:
    """Index each set by every `item` it shares with another set, ranked rarest first as `turn`.

    `at_most` is an upper bound on the similarity to any set whose rarest shared item is this one.
    """
    postings = sets.selectExpr(
        "set_id", "hashes", "size(members) AS copies", "explode(hashes) AS item"
    )
    shared_items = checkpoint(
        postings.groupBy("item")
        .agg(*aliased_exprs(holders="count(*)"))
        .filter("holders > 1")
    )
    return lookup_join(postings, shared_items, "item", ["set_id"]).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY set_id ORDER BY holders, item) AS turn",
        "(count(*) OVER (PARTITION BY set_id) - turn + 1) / size(hashes) AS at_most",
    )


def _probe_index(
    probes: DataFrame, inverted_index: DataFrame, limit: int, tile_size: int
) -> DataFrame:
    """Return `set_id`, `other_id` and `similarity` for each probe's top matches per tile of its item."""

    def find_top_matches_in_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["probing"].to_numpy()
        ids = tile["set_id"].to_numpy()
        sizes = pc.list_value_length(tile["hashes"]).to_numpy()
        row_idx = np.repeat(np.arange(len(tile)), sizes)
        items, col_idx = np.unique(
            pc.list_flatten(tile["hashes"]).to_numpy(), return_inverse=True
        )
        overlap = np.zeros((is_probe.sum(), (~is_probe).sum()), np.float32)
        for start in range(0, len(items), tile_size):
            in_chunk = (col_idx >= start) & (col_idx < start + tile_size)
            incidence = np.zeros(
                (len(tile), min(tile_size, len(items) - start)), np.float32
            )
            incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
            overlap += incidence[is_probe] @ incidence[~is_probe].T
        similarity = overlap / (sizes[is_probe, None] + sizes[~is_probe] - overlap)
        similarity[ids[is_probe, None] == ids[~is_probe]] = 0
        top_idx = np.argsort(-similarity, axis=1)[:, :limit]
        probe_idx = np.repeat(np.arange(len(top_idx)), top_idx.shape[1])
        match_idx = top_idx.ravel()
        columns = [
            ids[is_probe][probe_idx],
            ids[~is_probe][match_idx],
            similarity[probe_idx, match_idx],
        ]
        return pa.table(columns, ["set_id", "other_id", "similarity"])

    grid_dims = aliased_exprs(
        down=f"ceil(count(*) / {tile_size})", across=f"ceil(max(holders) / {tile_size})"
    )
    grids = checkpoint(probes.groupBy("item").agg(*grid_dims))
    common_columns = ("item", "set_id", "hashes")
    tiled_probes = lookup_join(probes, grids, "item", ["set_id"]).selectExpr(
        *common_columns,
        "true AS probing",
        "pmod(set_id, down) AS y",
        "explode(sequence(1, across)) AS x",
    )
    tiled_candidates = lookup_join(
        inverted_index, grids, "item", ["set_id"]
    ).selectExpr(
        *common_columns,
        "false",
        "explode(sequence(0, down - 1))",
        "pmod(set_id, across) + 1",
    )
    # Tiles are small but CPU-heavy, so set the partition count to stop AQE coalescing them by size.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        tiled_probes.union(tiled_candidates)
        .repartition(num_partitions, "item", "y", "x")
        .groupBy("item", "y", "x")
    )
    schema = "set_id long, other_id long, similarity double"
    matches = tiles.applyInArrow(
        lambda tile: find_top_matches_in_tile(tile.sort_by("set_id")), schema
    )
    return matches.filter("similarity > 0")
