"""Cleaning rules shared by reports, audits and streaming jobs.

Three terms are used throughout the library:

* A *plausible row* passes every rule but has not been deduplicated.
* A *clean trip* is a plausible row projected to the six report columns and deduplicated.
* A *valid record* is a plausible row deduplicated on all nineteen published columns.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, when

from farelens.config import CleaningRules, Period
from farelens.functions.trip import trip_seconds, trip_speed
from farelens.operators.grouping import distinct_in_chunks
from farelens.schema import DROPOFF, PICKUP, RECORD_SCHEMA, TRIP_SCHEMA
from farelens.sources.tables import conform_to_schema


def period_bounds(period: Period) -> tuple[Column, Column]:
    """Return the inclusive start and end of a period as timezone-naive timestamps."""
    end_time = "23:59:59.999999" if period.include_end_day else "00:00:00"
    return expr(f"TIMESTAMP_NTZ '{period.start} 00:00:00'"), expr(
        f"TIMESTAMP_NTZ '{period.end} {end_time}'"
    )


def within_period(period: Period) -> Column:
    """Return whether a trip starts and ends within the period."""
    start, end = period_bounds(period)
    return (col(PICKUP) >= start) & (col(DROPOFF) <= end)


def rule_checks(rules: CleaningRules) -> dict[str, Column]:
    """Return each rule's predicate by name, in the order that audits apply them. A null result is a failure.

    Spark orders NaN above every number, so a rule with only a lower bound must reject it explicitly.
    Doing that, instead of first converting NaN to null, preserves predicate pushdown to the Parquet scan.
    """
    return {
        "complete": expr(
            f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL"
            " AND passenger_count IS NOT NULL AND NOT isnan(passenger_count)"
        ),
        "period": within_period(rules.period),
        "chronology": expr(f"{DROPOFF} > {PICKUP}"),
        "duration": trip_seconds() >= rules.min_seconds,
        "speed": trip_speed() <= rules.max_mph,
        "distance": expr("trip_distance > 0 AND NOT isnan(trip_distance)"),
        "amount": expr("total_amount > 0") & (col("total_amount") <= rules.max_amount),
        "passengers": expr("passenger_count > 0 AND NOT isnan(passenger_count)"),
    }


def fails(check: Column) -> Column:
    """Return true where the check is false or null."""
    return ~check.eqNullSafe(True)


def passes_rules(rules: CleaningRules, ignoring: Iterable[str] = ()) -> Column:
    """Return whether a row passes every rule not listed in ``ignoring``. A null result is a failure."""
    return reduce(
        and_,
        (check for name, check in rule_checks(rules).items() if name not in ignoring),
    )


def _failed_rule_names(rules: CleaningRules) -> list[Column]:
    return [when(fails(check), name) for name, check in rule_checks(rules).items()]


def first_failed_rule(rules: CleaningRules) -> Column:
    """Return the name of the first rule that a row fails, or null if it passes all."""
    return coalesce(*_failed_rule_names(rules))


def failed_rules(rules: CleaningRules) -> Column:
    """Return the comma-separated names of all rules that a row fails, or an empty string if it passes all."""
    return concat_ws(",", *_failed_rule_names(rules))


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column so that all missing values group together."""
    return rows.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in rows.dtypes
        )
    )


def filter_valid_rows(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the rows that pass every rule, keeping all columns and duplicates. Supports streaming DataFrames."""
    return nan_as_null(rows.filter(passes_rules(rules)))


def plausible_trips(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the six report columns of the plausible rows, i.e. the clean trips before deduplication."""
    return filter_valid_rows(conform_to_schema(rows, TRIP_SCHEMA), rules)


def clean_trips(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the deduplicated trips that pass every rule.

    In most reports this is the only shuffle that grows with the input. Rejected rows are filtered out first,
    the six-column key distributes evenly, and map-side aggregation collapses heavily duplicated records.
    """
    return plausible_trips(rows, rules).distinct()


def valid_records(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the deduplicated valid records, for queries that need zones, vendors or individual charges."""
    return distinct_in_chunks(
        filter_valid_rows(conform_to_schema(rows, RECORD_SCHEMA), rules)
    )
