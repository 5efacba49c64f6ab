"""Parsing and validation of requested reporting periods, whose dates are raw user input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, expr, lit, sequence, transform

from farelens.functions.calendar import month_number, strict_date


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``period_start`` and ``period_end`` (at 00:00) to valid requests and a ``problem`` code to invalid ones.

    The code is ``bad_date`` unless ``start_date`` and ``end_date`` are both valid dates in strict
    ``YYYY-MM-DD`` format, and ``reversed`` if the start is after the end.
    """
    parsed = requests.withColumns(
        {"_start": strict_date("start_date"), "_end": strict_date("end_date")}
    )
    return parsed.selectExpr(
        *requests.columns,
        "CASE WHEN _start <= _end THEN CAST(_start AS TIMESTAMP_NTZ) END AS period_start",
        "CASE WHEN _start <= _end THEN CAST(_end AS TIMESTAMP_NTZ) END AS period_end",
        "CASE WHEN _start IS NULL OR _end IS NULL THEN 'bad_date' WHEN _start > _end THEN 'reversed' END AS problem",
    )


def months_in_period() -> Column:
    """Return an array with the first day of each month that a parsed request overlaps, or null if it is invalid."""
    offsets = sequence(
        lit(0), month_number("period_end") - month_number("period_start")
    )
    return transform(
        offsets,
        lambda offset: add_months(expr("trunc(date(period_start), 'month')"), offset),
    )
