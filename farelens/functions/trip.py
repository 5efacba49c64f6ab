"""Derived columns for trip records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

from farelens.functions.clock import seconds_between
from farelens.schema import DROPOFF, PICKUP

# Rate codes that have their own category: the standard metered rate and the airport flat rate.
REGULAR_RATE = 1
JFK_RATE = 2

_RATE_CODE = "try_cast(ratecodeid AS INT)"


def trip_seconds() -> Column:
    """Return the wall-clock seconds from pickup to drop-off, including fractional seconds."""
    return seconds_between(PICKUP, DROPOFF)


def trip_speed() -> Column:
    """Return the average speed in mph, or null for a zero-duration trip."""
    return try_divide("trip_distance", trip_seconds() / 3600)


def rate_code() -> Column:
    """Return the rate code truncated toward zero, or null if it is missing or overflows an int."""
    return expr(_RATE_CODE)


def rate_category() -> Column:
    """Map the rate code to ``regular``, ``jfk`` or ``other``. A missing rate code maps to ``other``."""
    return expr(
        f"CASE {_RATE_CODE} WHEN {REGULAR_RATE} THEN 'regular' WHEN {JFK_RATE} THEN 'jfk' ELSE 'other' END"
    )


def trip_metrics() -> dict[str, Column]:
    """Return the duration, distance and amount metrics, keyed by the names used in reports."""
    return {
        "time": trip_seconds(),
        "distance": col("trip_distance"),
        "amount": col("total_amount"),
    }
