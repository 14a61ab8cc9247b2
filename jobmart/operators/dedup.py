"""Deduplication by key. Each task shuffles at most one row per key, regardless of skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobmart.functions.expressions import aliased_exprs, struct_of


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`. Null keys are treated as equal.

    Spark plans this as a window group limit, which it applies both before and after the shuffle.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def drop_duplicate_records(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate redelivered rows by `key`. Faster than `dropDuplicates` on text-heavy rows."""
    return keep_first_per_key(df, [key], [key])


def keep_first_and_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `keep_first_per_key`, adding each key's row count as `copies`."""
    value_struct = struct_of(name for name in df.columns if name not in keys)
    sort_key = struct_of(order_by) if len(order_by) > 1 else order_by[0]
    first_rows = df.groupBy(*keys).agg(
        *aliased_exprs(_first=f"min_by({value_struct}, {sort_key})", copies="count(*)")
    )
    columns = [name if name in keys else f"_first.{name}" for name in df.columns]
    return first_rows.selectExpr(*columns, "copies")
