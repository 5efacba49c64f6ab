"""Calendar keys derived from a date or wall-clock timestamp column. Reports use a trip's drop-off date.

Formatting a label is several times more expensive than computing a date, so jobs group trips by
:func:`day_of`, :func:`week_start` or :func:`month_start` and format labels after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farelens.config import DATE_PATTERN, WeekStyle
from farelens.schema import DROPOFF

WEEKDAY = 1
WEEKEND = 2


def day_of(column: str = DROPOFF) -> Column:
    """Return the wall-clock date."""
    return expr(f"date({column})")


def week_start(column: str = DROPOFF) -> Column:
    """Return the Monday of the ISO week."""
    return expr(f"trunc(date({column}), 'week')")


def month_start(column: str = DROPOFF) -> Column:
    """Return the first day of the month. Also accepts a ``YYYY-MM`` string column."""
    return expr(f"trunc(date({column}), 'month')")


def month_number(column: str = DROPOFF) -> Column:
    """Return an index in which consecutive months differ by one. Also accepts a ``YYYY-MM`` string column."""
    return expr(f"year(date({column})) * 12 + month(date({column}))")


def iso_year(column: str = DROPOFF) -> Column:
    """Return the ISO week-numbering year."""
    return expr(f"extract(YEAROFWEEK FROM date({column}))")


def year_month(column: str = DROPOFF) -> Column:
    """Format the month as ``YYYY-MM``."""
    return expr(f"substring_index(string(date({column})), '-', 2)")


def year_month_day(column: str = DROPOFF) -> Column:
    """Format the date as ``YYYY-MM-DD``."""
    return expr(f"string(date({column}))")


def year_week(column: str = DROPOFF, style: WeekStyle = WeekStyle.ISO) -> Column:
    """Format the week label, e.g. ``2021-52`` (ISO) or ``2022-052`` (legacy)."""
    year_field, week_width = (
        ("YEAROFWEEK", 2) if WeekStyle(style) is WeekStyle.ISO else ("YEAR", 3)
    )
    date_sql = f"date({column})"
    return expr(
        f"string(extract({year_field} FROM {date_sql})) || '-' || lpad(string(weekofyear({date_sql})), {week_width}, '0')"
    )


def day_type(column: str = DROPOFF) -> Column:
    """Return ``WEEKEND`` for Saturday and Sunday, ``WEEKDAY`` for other days, or null if the date is null."""
    weekday_sql = f"weekday(date({column}))"
    return expr(
        f"CASE WHEN {weekday_sql} < 5 THEN {WEEKDAY} WHEN {weekday_sql} >= 5 THEN {WEEKEND} END"
    )


def strict_date(column: str) -> Column:
    """Parse a string column as a date; null unless it is a valid date in strict ``YYYY-MM-DD`` format."""
    matches_format = rf"{column} RLIKE r'\A(?!0000){DATE_PATTERN}\z'"
    return expr(f"CASE WHEN {matches_format} THEN try_cast({column} AS DATE) END")
