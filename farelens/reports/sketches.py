"""Approximate aggregations using fixed-size, mergeable sketches.

Each task that reads trips emits one sketch per group. Merging them all in a single task would be slow for
a table with a million files, so they are merged in two stages: within each shard, then across shards.
"""

from math import ceil

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from farelens.functions.calendar import week_start, year_week
from farelens.functions.trip import trip_metrics
from farelens.operators.cleaning import nan_as_null
from farelens.reports.distributions import PERCENTILES
from farelens.schema import TRIP_SCHEMA

FILE_SKETCHES_SCHEMA = {
    "source_month": "string",
    "row_count": "bigint",
    "trips": "binary",
    "routes": "binary",
}

_NUM_SHARDS = 256
# KLL size for a rank error of about 0.04%, and HyperLogLog size for a standard error of about 0.4%.
_KLL_SIZE = 8192
_HLL_BITS = 16


def _group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("shard", spark_partition_id() % _NUM_SHARDS).groupBy(
        *keys, "shard"
    )


def approx_weekly_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate each metric's percentiles per week and overall (labelled ``all``) from merged KLL sketches."""
    metrics = trip_metrics()
    shard_sketches = _group_by_shard(
        trips.withColumn("week", week_start()), "week"
    ).agg(
        *(
            kll_sketch_agg_double(value, _KLL_SIZE).alias(name)
            for name, value in metrics.items()
        )
    )
    merged = (
        shard_sketches.unpivot("week", list(metrics), "metric", "sketch")
        .withColumn("year_week", explode(array(year_week("week"), lit("all"))))
        .groupBy("year_week", "metric")
        .agg(kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    )
    return merged.select(
        "year_week",
        "metric",
        kll_sketch_get_n_double("sketch").alias("services"),
        *(
            kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
            for name, rank in PERCENTILES.items()
        ),
    )


def sketch_files(raw_trips: DataFrame) -> DataFrame:
    """Compute each monthly file's row count and HLL sketches of its trips and routes (at most 64 KB each)."""
    normalized = nan_as_null(
        raw_trips.select("source_month", "pulocationid", "dolocationid", *TRIP_SCHEMA)
    )
    # Spark's hash functions skip nulls, so add null flags to distinguish nulls in different columns.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in TRIP_SCHEMA)
    hashed = normalized.selectExpr(
        "source_month",
        f"xxhash64({hash_args}) AS trips",
        "if(pulocationid IS NULL OR dolocationid IS NULL, NULL, xxhash64(pulocationid, dolocationid)) AS routes",
    )
    shard_sketches = _group_by_shard(hashed, "source_month").agg(
        expr("count(*) AS row_count"),
        *(hll_sketch_agg(name, _HLL_BITS).alias(name) for name in ("trips", "routes")),
    )
    return shard_sketches.groupBy("source_month").agg(
        expr("sum(row_count) AS row_count"),
        *(hll_union_agg(name).alias(name) for name in ("trips", "routes")),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-file and cumulative distinct trips and routes using only :func:`sketch_files` output."""
    cumulative_window = Window.orderBy("source_month")
    sketch_cols = ("trips", "routes")
    return sketches.select(
        "source_month",
        "row_count",
        *(hll_sketch_estimate(name).alias(f"distinct_{name}") for name in sketch_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in sketch_cols
        ),
    )


def find_frequent_amounts(
    trips: DataFrame, min_support: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Return all amounts with a row share of at least ``min_support``, and none below ``min_support - max_error``.

    A frequent-items sketch with m counters miscounts by at most 3.5 / m of the rows. The sketch is sized
    for a quarter of ``max_error``, and the threshold is the midpoint of the allowed range.
    """
    num_counters = ceil(4 * 3.5 / max_error)
    threshold = min_support - max_error / 2
    # Adding zero turns -0.0 into 0.0.
    amounts = (
        trips.select("total_amount").dropna().selectExpr("total_amount + 0D AS amount")
    )
    shard_sketches = _group_by_shard(amounts).agg(
        expr("count(*) AS total_rows"),
        expr(f"approx_top_k_accumulate(amount, {num_counters}) AS sketch"),
    )
    # Without a grouping key, a task with no shards would emit an untyped sketch, which fails on Spark 4.1.
    merged = shard_sketches.groupBy(lit("all")).agg(
        expr("sum(total_rows) AS total_rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {ceil(1 / (min_support - max_error))})) AS (total_amount, estimated_rows)",
        "total_rows",
    ).filter(col("estimated_rows") >= threshold * col("total_rows"))
