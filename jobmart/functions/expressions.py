"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | bool | int | float


def literal(value: Constant) -> str:
    """Format `value` as a SQL literal, escaping `$` to prevent `${...}` variable substitution."""
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return f"double('{value!r}')" if isinstance(value, float) else str(value)


def literals(values: Iterable[Constant]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct expression. Structs compare field by field, from left to right."""
    return f"struct({', '.join(columns)})"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `alias=sql` keyword arguments."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
