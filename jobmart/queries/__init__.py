"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write files use a new scratch folder; call the job in `jobmart.plans` or
`jobmart.streaming` to set the output path. Queries expressible in plain SQL have a matching
`NAME_SQL` constant in the DuckDB dialect, which the tests use as a reference implementation.
"""
