"""Rounding, percent change, and number formatting and parsing for report files."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
COUNT_PATTERN = "[0-9]{1,18}"


def round_half_even(column: str, decimals: int = 2) -> Column:
    """Scale, round half to even and scale back, matching NumPy.

    Spark's ``round`` and ``bround`` use a double's decimal string representation instead, so they round values
    such as 0.545 differently from the published reports.
    """
    return expr(f"rint({column} * 1e{decimals:d}) / 1e{decimals:d}")


def cents(column: str) -> Column:
    """Convert an amount to whole cents, as a decimal wide enough to sum without overflow.

    Returns 0 if the amount is null, NaN or infinite, and null if the value in cents overflows a bigint.
    """
    cents_sql = f"rint({column} * 100)"
    return expr(f"""CAST(CASE
            WHEN (abs({column}) < double('infinity')) IS NOT TRUE THEN 0
            WHEN {cents_sql} >= -pow(2, 63) AND {cents_sql} < pow(2, 63) THEN bigint({cents_sql})
        END AS DECIMAL(20, 0))""")


def format_plain_decimal(column: str) -> Column:
    """Format a double as the shortest round-trip string, with a decimal point and no scientific notation."""
    candidates = f"transform(sequence(0, 17), places -> format_string('%.' || string(places) || 'e', abs({column})))"
    shortest = f"array(split(filter({candidates}, form -> double(form) = abs({column}))[0], 'e'))"
    digits = "replace(parts[0], '.', '')"
    exponent = "int(parts[1])"
    padded = f"repeat('0', -{exponent}) || {digits} || repeat('0', {exponent} + 2 - length({digits}))"
    fixed_point = f"transform({shortest}, parts -> overlay({padded} PLACING '.' FROM greatest({exponent}, 0) + 2 FOR 0))[0]"
    # Use Spark's string cast unless it has an exponent or is long enough to contain redundant digits.
    return expr(f"""CASE
            WHEN contains(string({column}), 'E') OR length(string({column})) > 16
            THEN if({column} < 0, '-', '') || {fixed_point}
            ELSE string({column})
        END""")


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is null or zero."""
    return try_divide(current - previous, previous) * 100


def parse_decimal(column: str) -> Column:
    """Parse a string column as a double; null unless the entire string matches ``DECIMAL_PATTERN``."""
    return _parse(column, DECIMAL_PATTERN, "DOUBLE")


def parse_count(column: str) -> Column:
    """Parse a string column as a bigint; null unless the entire string is 1 to 18 digits."""
    return _parse(column, COUNT_PATTERN, "BIGINT")


def _parse(column: str, pattern: str, data_type: str) -> Column:
    return expr(
        rf"CASE WHEN {column} RLIKE r'\A{pattern}\z' THEN try_cast({column} AS {data_type}) END"
    )
