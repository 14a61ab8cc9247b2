"""Column functions.

Each takes column names (or any SQL expression) and returns a Column. Expressions are passed to
Spark as a single SQL string, because building wide plans node by node from Python is slow.
"""
