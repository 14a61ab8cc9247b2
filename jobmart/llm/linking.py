"""Cluster matching documents within groups of any size, without materializing all pairs.

Each task compares documents within bounded blocks (tiles), skips pairs that are already connected,
and returns only a spanning forest. A group too large for one tile is hashed into buckets (cells)
twice, with different salts, which connects a cluster of near duplicates at linear cost. Members
left outside the group's largest component are then compared with all other members, tile by tile,
so no match is missed.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from jobmart.llm.arrays import BATCH_BYTES, find_run_starts
from jobmart.llm.corpus import salted_join, materialize
from jobmart.operators.components import connected_components

EDGES_PER_TASK = 1_000_000

# Takes the rows of one or more tiles and returns a match predicate over pairs of row indices.
Matcher = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_LABELS = "doc_id long, component long"


def link_within_groups(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return `doc_id` and `component` (the smallest connected id) for each document with a match.

    `docs` must have `doc_id`, the columns that `matcher` reads, `load` (the fraction of a cell the
    document fills) and `groups` (structs of a `group` id and the number of `cells` it needs).
    """
    payload_cols = [
        name for name in docs.columns if name not in ("doc_id", "load", "groups")
    ]
    members = docs.select("doc_id", *payload_cols, inline("groups"))
    salts = when(col("cells") > 1, lit([0, 1])).otherwise(lit([0]))
    salted = members.withColumn("deal", explode(salts))
    tile = xxhash64("group", "deal", _assign_cell(col("deal"), "cells"))
    cells = salted.select(
        tile.alias("tile"), col("doc_id").alias("node"), *payload_cols
    )
    labels = components(_match_tiles(cells, matcher))

    multi_cell = docs.withColumn(
        "groups", F.filter("groups", lambda group: group.cells > 1)
    )
    multi_cell = (
        multi_cell.filter(size("groups") > 0)
        .join(labels, "doc_id", "left")
        .select(coalesce("component", "doc_id").alias("node"), "*", inline("groups"))
        .drop("component", "groups", "cells")
    )
    disconnected_groups = materialize(
        _find_disconnected_groups(multi_cell), "unsettled-groups"
    )
    if disconnected_groups.isEmpty():
        return labels
    grid = salted_join(multi_cell, disconnected_groups, "group", "doc_id")
    tiles = grid.select(
        explode(_assign_grid_tiles()).alias("tile"), "node", *payload_cols
    )
    return components(labels.unionByName(_match_tiles(tiles, matcher)))


def components(edges: DataFrame) -> DataFrame:
    """Return `doc_id` and `component` (the smallest connected id) for a two-column edge list.

    Each task contracts a bounded partition of the edges into star graphs, and joins then merge the
    components across partitions.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.array([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if endpoints:
            ids, nodes = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
            roots = _merge(np.arange(len(ids)), *nodes.reshape(2, -1))
            yield pa.record_batch([ids, ids[roots]], ["doc_id", "component"])

    edges = materialize(edges.toDF("a", "b").filter("a <> b").distinct(), "links")
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    stars = materialize(
        edges.repartition(num_partitions).mapInArrow(contract_partition, _LABELS),
        "stars",
    )
    return (
        stars
        if num_partitions == 1
        else connected_components(stars).toDF("doc_id", "component")
    )


def _assign_cell(salt: Column, cells: str) -> Column:
    return pmod(xxhash64("group", "doc_id", salt), col(cells))


def _find_disconnected_groups(members: DataFrame) -> DataFrame:
    """Return the groups that span multiple components, each with its `largest` component.

    `stray_cells` is the number of cells needed for the members outside that component, and
    `all_cells` is the number needed for the whole group.
    """
    loads = members.groupBy("group", "node").agg(F.sum("load").alias("load"))
    groups = loads.groupBy("group").agg(
        F.count("*").alias("components"),
        max_by("node", "load").alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("stray_cells"),
        ceil(F.sum("load")).alias("all_cells"),
    )
    return groups.filter("components > 1").drop("components")


def _assign_grid_tiles() -> Column:
    """Return a member's tile ids in a grid of `stray_cells` rows by `all_cells` columns."""
    own_row = _assign_cell(lit(2), "stray_cells")
    own_column = _assign_cell(lit(3), "all_cells")
    rows, columns = (sequence(lit(0), col(n) - 1) for n in ("stray_cells", "all_cells"))
    column_tiles = transform(rows, lambda row: xxhash64("group", row, own_column))
    row_tiles = transform(columns, lambda column: xxhash64("group", own_row, column))
    return when(col("node") == col("largest"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )


def _match_tiles(members: DataFrame, matcher: Matcher) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(tiles, matcher)
            for tiles in _rebatch_by_tile(batches)
        )

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(match_partition, _LABELS)
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `tile` into tables of a few megabytes, without splitting a tile."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        chunk_rows = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            last_tile_start = find_run_starts(chunk["tile"].to_numpy())[-1]
            if last_tile_start and buffer_bytes + chunk.nbytes >= BATCH_BYTES:
                yield pa.Table.from_batches([*buffer, chunk.slice(0, last_tile_start)])
                buffer = []
                buffer_bytes = 0
                chunk = chunk.slice(last_tile_start)
            buffer.append(chunk)
            buffer_bytes += chunk.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_spanning_forest(tiles: pa.Table, matcher: Matcher) -> pa.RecordBatch:
    """Build a spanning forest of the matches within each tile.

    Each row is compared with the rows at offsets 1, 2, 3, ... in its tile, vectorized across tiles.
    """
    is_match = matcher(tiles)
    ids, nodes = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    starts = find_run_starts(tiles["tile"].to_numpy())
    ends = np.append(starts[1:], len(tiles))
    row_to_tile = np.repeat(np.arange(len(starts)), ends - starts)
    roots = np.arange(len(ids))
    rows = np.arange(len(tiles))
    for offset in count(1):
        if offset.bit_count() == 1:
            labels = roots[nodes]
            is_disconnected = np.minimum.reduceat(labels, starts) < np.maximum.reduceat(
                labels, starts
            )
            rows = rows[is_disconnected[row_to_tile[rows]]]
        rows = rows[rows + offset < ends[row_to_tile[rows]]]
        if not len(rows):
            break
        candidates = rows[roots[nodes[rows]] != roots[nodes[rows + offset]]]
        matched = candidates[is_match(candidates, candidates + offset)]
        roots = _merge(roots, nodes[matched], nodes[matched + offset])
    non_root = ids[roots] != ids
    return pa.record_batch(
        [ids[non_root], ids[roots[non_root]]], ["doc_id", "component"]
    )


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union `left` and `right` pairwise and return the smallest node in each node's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
