"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Spark's ``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert NTZ timestamps through the session
time zone, which shifts them around DST transitions. Subtracting two NTZ timestamps involves no such
conversion, so this module is built on subtraction. Every wall-clock day has 24 hours.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A midnight that precedes any input timestamp, so offsets from it are never negative.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _elapsed_seconds_sql(start: str, end: str) -> str:
    return f"try_cast({end} - {start} AS DECIMAL(18, 6))"


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds between two timestamp columns, including fractional seconds."""
    return expr(f"double({_elapsed_seconds_sql(start, end)})")


def micros_between(start: str, end: str) -> Column:
    """Return the elapsed microseconds between two timestamp columns as a bigint."""
    return expr(f"bigint({_elapsed_seconds_sql(start, end)} * 1000000)")


def timestamp_to_micros(column: str) -> Column:
    """Convert a timestamp to integer microseconds since ``_EPOCH``, for exact comparison of close timestamps."""
    return micros_between(_EPOCH, column)


def slot_number(column: str, window_seconds: int) -> Column:
    """Return the index of the tumbling window of length ``window_seconds`` that contains the timestamp."""
    return expr(f"bigint({column} - {_EPOCH}) DIV {window_seconds:d}")


def slot_start(column: str, window_seconds: int) -> Column:
    """Return the start timestamp of the window whose :func:`slot_number` is in ``column``."""
    return expr(f"{_EPOCH} + {column} * INTERVAL '{window_seconds:d}' SECOND")
