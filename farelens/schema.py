"""Schemas of the trip tables and reports, defined as ordered mappings of column name to data type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# A published trip record. Timestamps are local times without a time zone.
RECORD_SCHEMA: Columns = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# The six columns required by the reports. Records have no ID, so these also serve as a trip's natural key.
TRIP_SCHEMA: Columns = {
    name: RECORD_SCHEMA[name]
    for name in (
        PICKUP,
        DROPOFF,
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "total_amount",
    )
}

# A trip record plus the month of its source file.
ARCHIVE_SCHEMA: Columns = {**RECORD_SCHEMA, "source_month": "string"}

# The union of the columns of all trip file types.
UNIFIED_TRIP_SCHEMA: Columns = {
    **ARCHIVE_SCHEMA,
    "remark": "string",
    "delivered_on": "date",
}

# The six report columns as stored in late deliveries, with integer passenger counts and rate codes.
DELIVERED_TRIP_SCHEMA: Columns = {
    **TRIP_SCHEMA,
    "passenger_count": "bigint",
    "ratecodeid": "bigint",
}

ROUTE_KEYS = ("pulocationid", "dolocationid")

# Vendor, timestamps and route: the key columns that stay unchanged when a record is corrected.
JOURNEY_KEYS = ("vendorid", PICKUP, DROPOFF, *ROUTE_KEYS)

# The charges that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

RATE_CATEGORIES = ("regular", "jfk", "other")

# The sheet name for each rate category in the monthly output.
SHEET_NAMES = {"jfk": "JFK", "regular": "Regular", "other": "Others"}

WEEKLY_REPORT_SCHEMA: Columns = {
    "year_week": "string",
    "min_trip_time": "double",
    "max_trip_time": "double",
    "mean_trip_time": "double",
    "min_trip_distance": "double",
    "max_trip_distance": "double",
    "mean_trip_distance": "double",
    "min_trip_amount": "double",
    "max_trip_amount": "double",
    "mean_trip_amount": "double",
    "total_services": "bigint",
    "percentage_variation": "double",
}

# One rate category's sheet in the monthly report.
MONTHLY_SHEET_SCHEMA: Columns = {
    "year_month": "string",
    "day_type": "int",
    "services": "bigint",
    "distances": "double",
    "passengers": "double",
}

MONTHLY_REPORT_SCHEMA: Columns = {"rate_category": "string", **MONTHLY_SHEET_SCHEMA}
MONTHLY_KEYS = ("rate_category", "year_month", "day_type")
MONTHLY_METRICS = ("services", "distances", "passengers")


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
