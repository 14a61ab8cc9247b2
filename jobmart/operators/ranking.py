"""Top-N selection and row numbering without sorting a whole table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    row_number,
)

from jobmart.functions.expressions import aliased_exprs
from jobmart.workspace import checkpoint

Order = Sequence[str | Column]

# `monotonically_increasing_id` stores the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows by `order_by` with a 1-based `rank`. Tasks keep a local top N."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so skewed groups are truncated map-side.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def with_row_index(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a consecutive 0-based `row_idx`, sorted by `order_by`, and the total `row_count`.

    Range partitions are sorted in parallel and offset by the sizes of the preceding partitions. The
    checkpoint fixes the sampled range bounds, so a retried task cannot number rows differently.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", expr(f"shiftright(_id, {_ROW_BITS})"))
    partition_offsets = (
        sorted_df.groupBy("_range")
        .agg(*aliased_exprs(size="count(*)", first_id="min(_id)"))
        .selectExpr(
            "_range",
            "sum(size) OVER (ORDER BY _range) - size - first_id AS _shift",
            "sum(size) OVER () AS row_count",
        )
    )
    return sorted_df.join(broadcast(partition_offsets), "_range").selectExpr(
        *df.columns, "_id + _shift AS row_idx", "row_count"
    )
