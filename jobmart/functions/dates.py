"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_micros(instant: str, unit_micros: int) -> str:
    return f"(unix_micros({instant}) - pmod(unix_micros({instant}), {unit_micros}))"


def utc_date(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = f"{_floor_micros(instant, MICROS_PER_DAY)} div {MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(int({epoch_days}))")


def utc_hour(instant: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(f"timestamp_micros({_floor_micros(instant, MICROS_PER_HOUR)})")


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}")
