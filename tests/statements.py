"""Built-in queries, their SQL statements, and a helper to run the SQL in DuckDB."""

import sys

import duckdb

from jobmart.cli import discover_queries
from jobmart.schemas import TABLES

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()
