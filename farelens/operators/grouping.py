"""High-cardinality aggregation of wide rows, with a bounded number of groups per task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64, zeroifnull

# A task's hash table takes about 100 MB for this many full records.
_ROWS_PER_TASK = 400_000
_SAMPLED_SHARE = 0.001


def group_in_chunks(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct combination of ``keys``, with its ``aggregates``.

    A plain ``groupBy`` partially aggregates each task's input in a hash table, which saves nothing if most keys are
    unique. Here rows are first repartitioned by key, with the partition count based on the row count. Only hot keys
    that would skew a partition are aggregated map-side. An eagerly evaluated sample estimates the row count and
    detects those keys; it affects only the execution plan, never the result.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys).agg(*aggregates)
            if aggregates
            else df.select(*keys).distinct()
        )

    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.sample(fraction=_SAMPLED_SHARE, seed=0)
        .groupBy(key_hash.alias("_hash"))
        .count()
    )
    rows_per_key = col("count") / _SAMPLED_SHARE
    hot_hash = when(rows_per_key > _ROWS_PER_TASK, col("_hash"))
    estimated_rows, hot_hashes = sample_counts.agg(
        zeroifnull(F.sum(rows_per_key)), collect_list(hot_hash)
    ).first()

    num_partitions = ceil(estimated_rows / _ROWS_PER_TASK)
    if num_partitions <= 1:
        return aggregate(rows)
    if not hot_hashes:
        return aggregate(rows.repartition(num_partitions, *keys))
    is_hot = key_hash.isin(hot_hashes)
    return aggregate(rows.filter(~is_hot).repartition(num_partitions, *keys)).union(
        aggregate(rows.filter(is_hot))
    )


def distinct_in_chunks(rows: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns using :func:`group_in_chunks`."""
    return group_in_chunks(rows, rows.columns)
