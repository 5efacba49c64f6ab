"""Partition rows into contiguous shards, minimizing the largest shard without splitting any group.

Groups are sorted and assigned offsets by cumulative size. A binary search finds the minimum capacity at which
greedy packing fits them into the requested number of shards.

There may be billions of groups, so only a sample is collected to the driver. Unsampled ranges are assumed to be
splittable at any offset, which gives a lower bound on the capacity. The groups around the resulting split points
are then fetched and the search is repeated. Once every split point is a real group boundary, the lower bound is
achievable and therefore optimal.
"""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    greatest,
    lit,
    named_struct,
    spark_partition_id,
    struct,
)

from farelens.config import InputError
from farelens.llm.text import columns_except
from farelens.operators.ordered import with_running_totals
from farelens.sources.workspace import stage_as_parquet


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | str,
    group: Column | str,
    order_by: Column | str = "doc_id",
    probes_per_cut: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a consecutive zero-based row index within the shard.

    Rows are sorted by ``group`` and then ``order_by``, nulls first. Rows with a null group key form a single group.
    Sizes that are null or below 1 are treated as 1. Duplicate rows get adjacent slots. Trailing shards stay empty if
    groups are too few or too large to fill them. ``probes_per_cut`` bounds the number of groups fetched per split
    point in each pass.
    """
    if num_shards < 1:
        raise InputError("there must be at least one shard")
    ranked_df = _with_rank_and_offset(df, size, group, order_by)
    groups_df = ranked_df.groupBy("group").agg(
        expr("min(stop - size) AS start"),
        expr("max(stop) AS stop"),
        expr("min(rank) AS start_rank"),
        expr("max(rank) + 1 AS stop_rank"),
    )
    start_ranks = np.array(
        _find_shard_start_ranks(
            stage_as_parquet(groups_df.drop("group"), "shard-groups"),
            num_shards,
            probes_per_cut,
        )
    )

    @arrow_udf("shard int, slot long")
    def get_shard_and_slot(ranks: pa.Array) -> pa.Array:
        shard = (
            np.searchsorted(start_ranks, ranks.to_numpy(), "right").astype(np.int32) - 1
        )
        return pa.StructArray.from_arrays(
            [shard, ranks.to_numpy() - start_ranks[shard]], ["shard", "slot"]
        )

    return ranked_df.select("row", get_shard_and_slot("rank").alias("place")).select(
        "row.*", "place.*"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to the new directory ``path``, with slots ascending in file name order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _with_rank_and_offset(
    df: DataFrame, size: Column | str, group: Column | str, order_by: Column | str
) -> DataFrame:
    """Return each ``row`` with its zero-based ``rank`` and its cumulative end offset, ``stop``."""
    keyed_df = df.select(
        struct(*columns_except(df, "shard", "slot")).alias("row"),
        named_struct(lit("group"), group, lit("order"), order_by).alias("key"),
        greatest(size, lit(1)).cast("long").alias("size"),
        lit(1).alias("one"),
    )
    # Range partitions can split a group, so a large group is summed across multiple tasks.
    partitioned_df = stage_as_parquet(keyed_df, "shard-keys").repartitionByRange("key")
    totals_df = with_running_totals(
        partitioned_df, [], "key", spark_partition_id(), ["size", "one"]
    )
    ranked_df = totals_df.selectExpr(
        "row", "key.group", "size", "running_size AS stop", "running_one - 1 AS rank"
    )
    return stage_as_parquet(ranked_df, "shard-axis")


class _GroupBoundaries:
    """The group boundary offsets fetched so far, each mapped to the rank of the next row."""

    def __init__(self, length: int, row_count: int) -> None:
        self.length = length
        self.ranks = {0: 0, length: row_count}
        self._group_starts: set[int] = set()
        self._boundaries = sorted(self.ranks)

    def learn(self, groups: list[tuple[int, int, int, int]]) -> None:
        for start, stop, start_rank, stop_rank in groups:
            self.ranks |= {start: start_rank, stop: stop_rank}
            self._group_starts.add(start)
        self._boundaries = sorted(self.ranks)

    def stretch(self, offset: int) -> tuple[int, int]:
        """Return the nearest known boundaries at or before and at or after ``offset``."""
        boundaries = self._boundaries
        return (
            boundaries[bisect_right(boundaries, offset) - 1],
            boundaries[bisect_left(boundaries, offset)],
        )

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest split points on either side of ``offset`` that aren't inside a known group."""
        offset = min(max(offset, 0), self.length)
        lower, upper = self.stretch(offset)
        return (lower, upper) if lower in self._group_starts else (offset, offset)


def _find_shard_start_ranks(
    groups_df: DataFrame, num_shards: int, probes_per_cut: int
) -> list[int]:
    """Return the rank of the first row in each shard."""
    total_size, row_count = groups_df.agg(F.max("stop"), F.max("stop_rank")).first()
    boundaries = _GroupBoundaries(total_size or 0, row_count or 0)
    probes = np.linspace(
        0, boundaries.length, num_shards * probes_per_cut, dtype=np.int64
    )
    while True:
        boundaries.learn(_find_groups_at_offsets(groups_df, probes))
        splits = _find_balanced_splits(
            boundaries, num_shards, _find_min_capacity(boundaries, num_shards)
        )
        unverified_splits = [split for split in splits if split not in boundaries.ranks]
        if not unverified_splits:
            return [boundaries.ranks[split] for split in splits]
        # Split points shift slightly as earlier ones are resolved, so probe the surrounding range too.
        nearby_probes = (
            np.linspace(
                2 * lower - upper, 2 * upper - lower, probes_per_cut, dtype=np.int64
            )
            for lower, upper in map(boundaries.stretch, unverified_splits)
        )
        probes = np.unique(np.concatenate([unverified_splits, *nearby_probes]))


def _find_groups_at_offsets(
    groups_df: DataFrame, offsets: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Collect the groups containing any of the sorted ``offsets``, at most one group per offset."""

    @arrow_udf("boolean")
    def contains_offset(start: pa.Array, stop: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(offsets, start.to_numpy())
            < np.searchsorted(offsets, stop.to_numpy())
        )

    return groups_df.filter(contains_offset("start", "stop")).collect()


def _find_min_capacity(boundaries: _GroupBoundaries, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset, _ = boundaries.cuts_around(offset + capacity)
        return offset == boundaries.length

    return bisect_left(range(boundaries.length), True, key=is_feasible)


def _find_balanced_splits(
    boundaries: _GroupBoundaries, num_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard such that no shard exceeds ``capacity``.

    Filling each shard to capacity would leave the last ones underfilled. Instead, each shard takes as close as
    possible to an equal share of the remaining size, but at least enough for the rest to fit in the later shards.
    """
    min_starts = [boundaries.length]
    for _ in range(num_shards - 1):
        min_starts.append(boundaries.cuts_around(min_starts[-1] - capacity)[1])
    splits = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = splits[-1]
        target = start + (boundaries.length - start) // (remaining_shards + 1)
        lower, upper = boundaries.cuts_around(target)
        nearest = lower if target - lower <= upper - target else upper
        first_group_end = boundaries.cuts_around(start + 1)[1]
        max_end = boundaries.cuts_around(start + capacity)[0]
        splits.append(
            min(max(nearest, first_group_end, min_starts[remaining_shards]), max_end)
        )
    return splits
