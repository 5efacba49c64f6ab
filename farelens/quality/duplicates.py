"""Checks for exact duplicates in raw files and distinct records that collide on the six-column deduplication key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from farelens.functions.calendar import month_start, year_month
from farelens.operators.cleaning import nan_as_null
from farelens.operators.grouping import group_in_chunks
from farelens.operators.joins import bloom_prefilter
from farelens.schema import ARCHIVE_SCHEMA, RECORD_SCHEMA, TRIP_SCHEMA


def deduplicate_records(archive: DataFrame) -> DataFrame:
    """Return each distinct raw record with its occurrence count and its first and last source month."""
    # min/max on dates can use hash aggregation, whereas strings would force a sort-based aggregation.
    records = group_in_chunks(
        nan_as_null(archive.select(*ARCHIVE_SCHEMA)).withColumn(
            "file", month_start("source_month")
        ),
        list(RECORD_SCHEMA),
        expr("count(*) AS copies"),
        expr("min(file) AS first_file"),
        expr("max(file) AS last_file"),
    )
    month_columns = {
        "first_source_month": year_month("first_file"),
        "last_source_month": year_month("last_file"),
    }
    return records.withColumns(month_columns).drop("first_file", "last_file")


def find_trip_collisions(rows: DataFrame) -> DataFrame:
    """Find trips whose records match on the six report columns but differ elsewhere, and list the differing columns.

    Duplicate trips are rare, so candidates are found by shuffling only a hash of each row. Only the
    candidate records are then compared exactly, column by column.
    """
    records = nan_as_null(rows.select(*RECORD_SCHEMA)).withColumn(
        "trip", xxhash64(*TRIP_SCHEMA)
    )
    duplicate_keys = (
        group_in_chunks(records, ["trip"], expr("count(*) AS copies"))
        .filter("copies > 1")
        .select("trip")
    )
    non_key_columns = sorted(set(RECORD_SCHEMA) - set(TRIP_SCHEMA))
    # A column has multiple values if its min and max differ, or if it is null in only some variants.
    differing_columns_sql = ", ".join(
        f"CASE WHEN min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)) THEN '{name}' END"
        for name in non_key_columns
    )
    return (
        bloom_prefilter(records, duplicate_keys)
        .groupBy(*RECORD_SCHEMA)
        .agg(expr("count(*) AS copies"))
        .groupBy(*TRIP_SCHEMA)
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS variants"),
            expr(f"concat_ws(',', {differing_columns_sql}) AS differing_columns"),
        )
        .filter("variants > 1")
    )
