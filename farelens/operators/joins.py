"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from farelens.sources.workspace import materialize

# Row limit that keeps the broadcast of a narrow table to about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

_MATCH_SALTS = 32
# A Bloom filter word holding this many hashes has a false positive rate of about one in six.
_MAX_HASHES_PER_WORD = 16


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a stored or checkpointed table and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(lookup) if lookup.count() <= max_rows else lookup


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to those matching a row of ``keys_df`` on its columns, allowing false positives.

    The caller must still do an exact match. ``keys_df`` is encoded as a Bloom filter, a table of 64-bit words. For up
    to 16 million keys the filter is broadcast and ``rows`` isn't shuffled. A larger filter is replicated for each
    salt, and rows are salted by input partition id so that duplicates don't all land in one task.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashes = materialize(keys_df.select(key_hash.alias("_hash")).distinct())
    num_hashes = hashes.count()
    word_index = pmod(
        "_hash",
        lit(
            max(
                1,
                min(num_hashes, MAX_BROADCAST_ROWS),
                num_hashes // _MAX_HASHES_PER_WORD,
            )
        ),
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom = materialize(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )

    hashed_rows = rows.withColumn("_hash", key_hash)
    lookup = broadcast_if_small(bloom)
    condition = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    if lookup is bloom:
        # Spark's size estimate ignores the salt replication, so without the hint it may still broadcast the table.
        lookup = bloom.withColumn(
            "_word_salt", expr(f"explode(sequence(0, {_MATCH_SALTS - 1}))")
        ).hint("merge")
        hashed_rows = hashed_rows.withColumn(
            "_salt", spark_partition_id() % _MATCH_SALTS
        )
        condition &= col("_salt") == col("_word_salt")
    return hashed_rows.join(lookup, condition, "semi").drop("_hash", "_salt")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt: Column,
    **aggs: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without shuffling a group into one task.

    ``salt`` splits large groups into buckets. Each aggregate is a pair of ``F.min``, ``F.max`` or ``F.sum``
    and the column to apply it to. Only one partially aggregated row per bucket is merged across the group;
    the result is then joined back on the keys and salt.
    """
    salted = rows.withColumn("_salt", salt)
    partials = salted.groupBy(*keys, "_salt").agg(
        *(func(value).alias(name) for name, (func, value) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partials.withColumns(
        {name: func(name).over(group_window) for name, (func, _) in aggs.items()}
    )
    return null_safe_join(salted, group_totals, [*keys, "_salt"], "left").drop("_salt")
