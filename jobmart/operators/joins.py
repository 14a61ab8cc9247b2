"""Joins that measure input size and skew to decide whether to broadcast or salt."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from jobmart.functions.expressions import aliased_exprs
from jobmart.workspace import checkpoint

BROADCAST_BYTES = 32 << 20
BLOOM_FILTER_BYTES = 256 << 20
ROWS_PER_TASK = 500_000

_BYTES_PER_ROW = 32
_FIRST_ROWS_MEASURED = 1 << 16

# Spark's bitmap aggregate produces blocks of 2^15 bits. Each key sets a few bits in one block.
_BLOCK_BITS = 1 << 15
_BLOOM_BITS_PER_KEY = 16
_BLOOM_PROBES = 4


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether `rows` is small enough to broadcast, by measured rather than estimated size.

    Each task measures its own rows and emits only their sizes. The scan stops once the limit is
    exceeded, regardless of table size.
    """
    max_bytes = BROADCAST_BYTES if max_bytes is None else max_bytes
    row_sizes = rows.selectExpr(
        f"{_BYTES_PER_ROW} + bigint(octet_length(string(struct(*)))) AS size"
    )
    row_limit = _FIRST_ROWS_MEASURED
    while True:
        row_count, total_bytes = (
            row_sizes.limit(row_limit)
            .selectExpr("count(*)", "coalesce(sum(size), 0)")
            .first()
        )
        if row_count < row_limit or total_bytes > max_bytes:
            return total_bytes <= max_bytes
        row_limit = 2 * row_limit * max_bytes // total_bytes


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Drop rows whose key is not in `keys_df`, without shuffling `rows`.

    This reduces the input to an expensive step and does not replace the subsequent join. Key sets
    too large to broadcast use a Bloom filter of at most `BLOOM_FILTER_BYTES`, whose false positive
    rate is under 1% for up to 200 million keys and rises gradually beyond that.
    """
    if fits_broadcast(keys_df, max_bytes):
        return rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
    num_bits = min(keys_df.count() * _BLOOM_BITS_PER_KEY, 8 * BLOOM_FILTER_BYTES)
    key = ", ".join(f"CAST({name} AS {dtype})" for name, dtype in keys_df.dtypes)
    block_expr = (
        f"pmod(xxhash64({key}), {max(1, math.ceil(num_bits / _BLOCK_BITS))}) AS _block"
    )
    bit_positions = [
        f"pmod(xxhash64({key}, {probe}), {_BLOCK_BITS})"
        for probe in range(_BLOOM_PROBES)
    ]
    bloom_filter = (
        keys_df.selectExpr(
            block_expr, f"explode(array({', '.join(bit_positions)})) AS place"
        )
        .groupBy("_block")
        .agg(*aliased_exprs(_bits="bitmap_construct_agg(place)"))
        .withColumnRenamed("_block", "_own_block")
    )
    byte_exprs = (
        f"int(conv(hex(substring(_bits, int({pos} div 8) + 1, 1)), 16, 10))"
        for pos in bit_positions
    )
    bit_checks = [
        f"bit_get({byte}, int({pos} % 8)) = 1"
        for byte, pos in zip(byte_exprs, bit_positions)
    ]
    might_contain = expr(" AND ".join(["_block = _own_block", *bit_checks]))
    return (
        rows.selectExpr("*", block_expr)
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_block")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-tolerant inner, left or semi join to a lookup table with one row per `key`.

    Broadcasts the lookup if its measured size is small enough, and otherwise uses `salted_join`.
    Both sides may be read twice, so pass tables or checkpoints.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform a shuffle join, salting keys (including null) with more than `rows_per_task` rows.

    An initial pass over the join key finds all hot keys. Their rows are salted with a hash of
    `spread_by`, and their lookup row is replicated for each salt value. The table of hot keys is
    broadcast, as it holds at most two numbers for every `rows_per_task` rows.
    """
    key_counts = rows.groupBy(xxhash64(key).alias("_hot_key")).count()
    num_salts_expr = f"int(count div {rows_per_task}) + 1 AS _shares"
    hot_keys = checkpoint(
        key_counts.filter(f"count > {rows_per_task}").selectExpr(
            "_hot_key", num_salts_expr
        )
    )
    # Spark underestimates the size of exploded rows and might broadcast them without the hint.
    if hot_keys.isEmpty():
        return rows.join(lookup.hint("merge"), key, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), expr(f"xxhash64({key}) = _hot_key"), "left"
        )
        return joined.withColumn("_salt", expr(salt_expr)).drop("_hot_key", "_shares")

    salted_rows = add_salt(
        rows, f"int(pmod(xxhash64({', '.join(spread_by)}), coalesce(_shares, 1)))"
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_shares, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
