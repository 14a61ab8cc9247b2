"""Ridge regression on hashed binary features, most of which are indicators for small groups of rows.

Given the other coefficients, a group's coefficient is the shrunken mean of its residuals, computed
locally by the task that holds the group. Only the shared coefficients are transferred at each
solver iteration, so the data sent per iteration is small and independent of the number of groups.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, arrow_udf, broadcast, col, expr

from jobmart.functions.expressions import aliased_exprs
from jobmart.models.ridge import MatVec, solve
from jobmart.workspace import checkpoint

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger groups are treated as shared features so their rows can be distributed across tasks.
LARGEST_GROUP = 5_000

_ROWS_PER_BLOCK = 50_000
_COMMONEST_SLOTS = 1024
_PRECISION = 1e-8
_INTERCEPT = -1

SparseSums = tuple[np.ndarray, np.ndarray]


class _Block(NamedTuple):
    """A block of training rows containing only complete groups.

    `label`, `group` and `sizes` are per-row arrays. `places` holds the rows' flattened indices into
    the shared features, and `sizes` gives the number of indices in each row. `slot` (feature index)
    and `share` (shrinkage factor) are per-group arrays: a group's coefficient is `share` times the
    sum of its residuals. Ungrouped rows go in a placeholder group whose `share` is zero.
    """

    label: np.ndarray
    group: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    slot: np.ndarray
    share: np.ndarray

    def predicted(self, shared_weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            shared_weights[self.places], self.sizes.cumsum() - self.sizes
        )

    def effects(self, errors: np.ndarray) -> np.ndarray:
        return self.share * np.bincount(self.group, errors)

    def own_coefficients(self, shared_weights: np.ndarray) -> SparseSums:
        has_coefficient = self.share > 0
        return (
            self.slot[has_coefficient],
            self.effects(self.label - self.predicted(shared_weights))[has_coefficient],
        )

    def unexplained(self, values: np.ndarray) -> SparseSums:
        """Subtract the group effects from `values` and sum the residuals by shared feature."""
        residuals = values - self.effects(values)[self.group]
        return _to_sparse(np.bincount(self.places, residuals.repeat(self.sizes)))

    def pairs(self, ranks: np.ndarray, top_n: int) -> SparseSums:
        """Count pairwise co-occurrences of the `top_n` features by rank, as a flattened matrix."""
        rank = ranks[self.places]
        row = np.arange(len(self.sizes)).repeat(self.sizes)
        rank, row = rank[rank < top_n], np.append(row[rank < top_n], -1)
        counts = np.zeros(top_n * top_n)
        left_indices = np.arange(len(rank))
        for offset in range(1, top_n):
            left_indices = left_indices[row[left_indices] == row[left_indices + offset]]
            np.add.at(
                counts, rank[left_indices] * top_n + rank[left_indices + offset], 1.0
            )
        return _to_sparse(counts)


_TYPES = _Block(np.float64, np.int32, np.int32, np.int32, np.int32, np.float64)


def fit_grouped_ridge(
    rows: DataFrame, num_features: int, penalty: float
) -> Callable[[Column], Column]:
    """Regress `label` on `slots` and return a function that maps a `slots` column to predictions.

    `slots` lists a row's active feature indices, all below `num_features`. Each row also has an
    `id` and a `group`, which is the index of its group indicator feature or null. Minimises the
    sum of squared errors with L2 regularisation of strength `penalty`; the intercept is not
    penalised.
    """
    rows = checkpoint(rows.withColumn("slots", array_prepend("slots", _INTERCEPT)))
    num_rows, label_mean = rows.selectExpr("count(*)", "avg(label)").first()
    shared_features = checkpoint(
        rows.selectExpr("group", "explode(slots) AS slot")
        .groupBy("slot")
        .agg(*aliased_exprs(rows="count(*)", own="every(slot <=> group)"))
        .filter(f"NOT own OR rows > {LARGEST_GROUP}")
    )
    counts = shared_features.toArrow().sort_by("slot")
    slots = counts["slot"].to_numpy()
    blocks = _pack_blocks(
        rows.withColumn("label", col("label") - label_mean),
        num_rows,
        shared_features,
        slots,
        penalty,
    )

    def sum_residuals(get_values: Callable[[_Block], np.ndarray]) -> np.ndarray:
        return _sum_over_blocks(
            blocks, lambda block: block.unexplained(get_values(block)), len(slots)
        )

    l2_penalties = penalty * (slots != _INTERCEPT)
    shared_weights = solve(
        lambda vector: sum_residuals(lambda block: block.predicted(vector))
        + l2_penalties * vector,
        target=sum_residuals(lambda block: block.label),
        rough_inverse=_build_preconditioner(
            blocks, counts["rows"].to_numpy() + l2_penalties
        ),
        precision=_PRECISION,
    )
    weights = _sum_over_blocks(
        blocks, lambda block: block.own_coefficients(shared_weights), num_features
    )
    weights[slots[1:]] = shared_weights[1:]
    return _make_predict_udf(weights, label_mean + shared_weights[0])


def _pack_blocks(
    rows: DataFrame,
    size: int,
    shared_features: DataFrame,
    slots: np.ndarray,
    penalty: float,
) -> DataFrame:
    """Pack the `size` input rows into bounded-size blocks, with one binary column per array."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = parallelism * (size // (parallelism * _ROWS_PER_BLOCK) + 1)

    def serialize_block(table: pa.Table) -> pa.Table:
        feature_lists = table["slots"].combine_chunks()
        group_features, group_indices, group_sizes = np.unique(
            table["group"].fill_null(_INTERCEPT).to_numpy(),
            return_inverse=True,
            return_counts=True,
        )
        shrinkage = (group_features != _INTERCEPT) / (group_sizes + penalty)
        shared_indices = slots.searchsorted(feature_lists.flatten().to_numpy())
        block = _Block(
            table["label"],
            group_indices,
            feature_lists.value_lengths(),
            shared_indices,
            group_features,
            shrinkage,
        )
        binary_columns = [
            [np.asarray(array, dtype).tobytes()] for array, dtype in zip(block, _TYPES)
        ]
        return pa.table(binary_columns, names=_Block._fields)

    partitioned_df = (
        rows.join(
            broadcast(shared_features.select("slot")), expr("group = slot"), "left"
        )
        .withColumn("group", expr("if(slot IS NULL, group, NULL)"))
        .selectExpr(
            "label",
            "group",
            "filter(slots, each -> NOT each <=> group) AS slots",
            f"int(pmod(if(group IS NULL, xxhash64(id), xxhash64(group)), {num_blocks})) AS block",
        )
        .repartitionById(parallelism, "block")
    )
    schema = ", ".join(f"{name} binary" for name in _Block._fields)
    return checkpoint(
        partitioned_df.groupBy("block").applyInArrow(serialize_block, schema)
    )


def _build_preconditioner(blocks: DataFrame, diagonal: np.ndarray) -> MatVec:
    """Build a preconditioner that solves for the most frequent features jointly.

    Their correlation would otherwise cost hundreds of solver iterations.
    """
    order = np.argsort(-diagonal, kind="stable")
    ranks = order.argsort()
    top_indices = order[:_COMMONEST_SLOTS]
    top_n = len(top_indices)
    pair_counts = _sum_over_blocks(
        blocks, lambda block: block.pairs(ranks, top_n), top_n * top_n
    ).reshape(top_n, top_n)
    inverse = np.linalg.inv(
        pair_counts + pair_counts.T + np.diag(diagonal[top_indices])
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        scaled = vector / diagonal
        scaled[top_indices] = inverse @ vector[top_indices]
        return scaled

    return precondition


def _to_sparse(vector: np.ndarray) -> SparseSums:
    return np.flatnonzero(vector), vector[vector != 0]


def _sum_over_blocks(
    blocks: DataFrame, block_fn: Callable[[_Block], SparseSums], length: int
) -> np.ndarray:
    """Apply `block_fn` to each block and sum the sparse results into a dense vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                arrays = map(np.frombuffer, (field.as_py() for field in row), _TYPES)
                indices, values = block_fn(_Block(*arrays))
                yield pa.record_batch(
                    [indices.astype(np.int32), values], names=["place", "value"]
                )

    partial_sums = blocks.mapInArrow(compute_partial_sums, "place int, value double")
    sums = (
        partial_sums.groupBy("place").agg(*aliased_exprs(value="sum(value)")).toArrow()
    )
    vector = np.zeros(length)
    vector[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return vector


def _make_predict_udf(
    weights: np.ndarray, intercept: float
) -> Callable[[Column], Column]:
    def predict(slots: pa.Array) -> pa.Array:
        row_indices = np.arange(len(slots)).repeat(slots.value_lengths().to_numpy())
        sums = np.bincount(row_indices, weights[slots.flatten().to_numpy()], len(slots))
        return pa.array(intercept + sums)

    return arrow_udf(predict, "double")
