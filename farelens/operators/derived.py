"""Derived columns and reshaping for trip DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stack

from farelens.config import WeekStyle
from farelens.functions import calendar
from farelens.functions.trip import rate_category, rate_code, trip_metrics, trip_seconds


def with_duration_and_rate_code(trips: DataFrame) -> DataFrame:
    """Add ``trip_time_in_seconds`` and truncate the rate code to match the stored clean table."""
    return trips.withColumns(
        {"ratecodeid": rate_code(), "trip_time_in_seconds": trip_seconds()}
    )


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the rate category and the drop-off calendar keys that reports group by."""
    return trips.withColumns(
        {
            "rate_category": rate_category(),
            "year_month": calendar.year_month(),
            "year_month_day": calendar.year_month_day(),
            "year_week": calendar.year_week(),
            "legacy_year_week": calendar.year_week(style=WeekStyle.LEGACY),
            "day_type": calendar.day_type(),
        }
    )


def unpivot_metrics(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into three rows with a ``metric`` (time, distance or amount) and its ``value``."""
    metrics = trip_metrics()
    stack_args = [
        column for name, value in metrics.items() for column in (lit(name), value)
    ]
    return trips.select(
        "*", stack(lit(len(metrics)), *stack_args).alias("metric", "value")
    )
