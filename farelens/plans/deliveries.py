"""Late deliveries: dated batches of records that arrive after the monthly files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from farelens.plans.trip_store import TARGET_FILE_BYTES, TripStore
from farelens.schema import TRIP_SCHEMA
from farelens.sources.tables import collect_file_labels

# Name prefix for a store's initial-load batches. Late delivery batches are named by their delivery date.
ARCHIVE_BATCH = "archive"


def split_into_batches(
    archive_df: DataFrame, late_df: DataFrame
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by batch name: the archive first, then the deliveries in ``delivered_on`` order."""
    days = collect_file_labels(late_df, "delivered_on")
    return {ARCHIVE_BATCH: archive_df} | {
        day.isoformat(): late_df.filter(col("delivered_on") == day) for day in days
    }


def delivery_date() -> Column:
    """Parse the delivery date from ``batch``, returning null for archive batches."""
    return expr("try_cast(batch AS DATE)")


def late_services() -> Column:
    """Return an aggregate expression over stored summaries that counts trips added by late deliveries."""
    return expr(
        f"sum(if(startswith(batch, '{ARCHIVE_BATCH}'), 0, services)) AS late_services"
    )


def read_delivered_trips(store: TripStore) -> DataFrame:
    """Read the stored trips with their ``delivered_on`` date, which is null for trips loaded from the archive."""
    return store.trips().select(*TRIP_SCHEMA, delivery_date().alias("delivered_on"))


def compact_store(store: TripStore, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a store and return each month's resulting trip totals, with file counts before and after."""
    file_stats_df = store.spark.createDataFrame(
        [
            (month, before.buckets, before.files, after.files, before.bytes)
            for month, (before, after) in store.compact(target_bytes).items()
        ],
        "year_month string, divisions bigint, files_before bigint, files_after bigint, bytes_before bigint",
    )
    trips_by_month = store.trips().groupBy("year_month")
    return trips_by_month.agg(
        expr("count(*) AS services"),
        expr(f"count_if(NOT startswith(batch, '{ARCHIVE_BATCH}')) AS late_services"),
        expr("sum(trip_distance) AS distances"),
        expr("sum(passenger_count) AS passengers"),
        expr("sum(total_amount) AS amounts"),
    ).join(file_stats_df, "year_month")
