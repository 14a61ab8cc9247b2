"""Helpers to union, conform, normalize and repartition DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.types import ArrayType, StructType

from jobmart.functions.text import joined_list, missing_as_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with nulls."""
    existing_columns = {name: name for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({existing_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) "
            f"AS {field.name}"
            for field in schema
        )
    )


def flatten_lists(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string, as stored in CSV files."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: joined_list(name) for name in array_columns})


def normalize_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty and `N/A` values in `columns` with nulls."""
    return df.withColumns({name: missing_as_null(name) for name in columns})


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from recomputing it.

    Spark inlines a column's expression into each filter it pushes down, but not past a generator.
    """
    return df.withColumn(name, explode(array(value)))


def ensure_parallelism(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition `df` across all cores if it has too few partitions. Large tables are not shuffled.

    Pages compress so well that a file too small to split can take minutes to parse. If `df` is
    filtered from a table, pass that table as `source_df`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_partitions < 0.8 * parallelism else df
