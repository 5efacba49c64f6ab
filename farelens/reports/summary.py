"""Pre-aggregated daily summary shared by the weekly, monthly and daily reports.

The summary has one row per drop-off day and rate category regardless of trip volume, and contains only
mergeable aggregates (count, sum, min and max). A single scan of the trips can therefore serve several
reports, and summaries from separate batches can be unioned and reported on together.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelens.functions.calendar import day_of
from farelens.functions.trip import rate_category, trip_metrics

METRICS = ("time", "distance", "amount")

DAILY_SUMMARY_SCHEMA = {
    "day": "date",
    "rate_category": "string",
    "services": "bigint",
    "passengers": "double",
    **{
        f"{agg}_{metric}": "double"
        for metric in METRICS
        for agg in ("min", "max", "sum")
    },
}


def build_daily_summary(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate clean trips by drop-off ``day``, ``rate_category`` and any ``extra_keys``."""
    trips_with_metrics = trips.withColumns(
        {"day": day_of(), "rate_category": rate_category(), **trip_metrics()}
    )
    return trips_with_metrics.groupBy(*extra_keys, "day", "rate_category").agg(
        expr("count(*) AS services"),
        expr("sum(passenger_count) AS passengers"),
        *(
            expr(f"{agg}(`{metric}`) AS {agg}_{metric}")
            for metric in METRICS
            for agg in ("min", "max", "sum")
        ),
    )
