"""Helpers for building test tables and comparing results."""

import csv
import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobmart.schemas import TABLES

csv.field_size_limit(1 << 30)


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark, name, rows):
    """Create a DataFrame from dicts using the named table's schema; omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def write_tables(directory, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), f"{directory}/{name}.parquet")
    return str(directory)


def load(directory, name):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def evaluate_column(spark, values, column_fn, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row["y"] for row in collect_rows(df.select(column_fn("x").alias("y")))]


def read_csv_rows(directory):
    """Read the records from all CSV part files under a directory without using Spark."""
    rows = []
    for path in sorted(Path(directory).rglob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_rows(directory):
    texts = (
        path.read_text("utf-8") for path in sorted(Path(directory).rglob("part-*.json"))
    )
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def read_part_files(directory):
    return {path: path.read_bytes() for path in Path(directory).rglob("part-*")}


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _to_comparable(value):
    return ("at", value.timestamp()) if isinstance(value, datetime) else value


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that `actual` (a DataFrame or Arrow table) matches `expected`, ignoring row order.

    Only the columns of `actual` are compared.
    """
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    columns = actual.column_names
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]

    def normalize_and_sort(rows):
        rows = [{name: _to_comparable(row[name]) for name in columns} for row in rows]
        return sorted(
            rows,
            key=lambda row: (repr([row[name] for name in exact_columns]), repr(row)),
        )

    actual_rows = normalize_and_sort(actual.to_pylist())
    expected_rows = normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            _values_equal(actual_row[name], expected_row[name]) for name in columns
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)
