"""Deterministic sampling of clean trips, stratified by the monthly report keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, xxhash64

from farelens.functions.calendar import day_type, month_start, year_month
from farelens.functions.trip import rate_category
from farelens.operators.joins import broadcast_if_small
from farelens.schema import TRIP_SCHEMA
from farelens.sources.workspace import materialize

_STRATUM_KEYS = ("rate_category", "month", "day_type")
_BUCKET_BITS = 14


def stratified_sample(
    trips: DataFrame, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of the n clean trips per rate category, month and day type.

    ``weight`` is the number of trips each sampled row represents. The trips with the lowest seeded hashes
    are selected, so the sample doesn't depend on row order, partitioning or retries.

    Expects plausible trips before deduplication. To avoid sorting a stratum in one task, trips are first
    counted per hash bucket. Only the lowest buckets needed to fill the quota are read again and ranked.
    """
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    buckets = materialize(
        _with_sampling_hash(trips.distinct(), seed)
        .groupBy(*_STRATUM_KEYS, "bucket")
        .agg(expr("count(*) AS size"))
        .withColumns(
            {
                "trips": F.sum("size").over(stratum_window),
                "ahead": F.sum("size").over(stratum_window.orderBy("bucket"))
                - col("size"),
            }
        )
        .withColumn(
            "quota",
            expr(f"(trips + {downsample_factor - 1:d}) DIV {downsample_factor:d}"),
        )
        .filter("ahead < quota")
    )
    candidates = (
        _with_sampling_hash(trips, seed)
        .join(broadcast_if_small(buckets), [*_STRATUM_KEYS, "bucket"])
        .distinct()
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*_STRATUM_KEYS, "bucket").orderBy("draw", *TRIP_SCHEMA)
    )
    return (
        candidates.withColumn("place", rank_in_bucket)
        .filter("ahead + place <= quota")
        .select(
            "rate_category",
            year_month("month").alias("year_month"),
            "day_type",
            expr("trips / quota AS weight"),
            *TRIP_SCHEMA,
        )
    )


def _with_sampling_hash(trips: DataFrame, seed: int) -> DataFrame:
    hashed = trips.withColumns(
        {
            "rate_category": rate_category(),
            "month": month_start(),
            "day_type": day_type(),
            "draw": xxhash64(lit(seed), *TRIP_SCHEMA),
        }
    )
    return hashed.withColumn("bucket", shiftright("draw", 64 - _BUCKET_BITS))
