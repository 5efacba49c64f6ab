"""Build training batches that minimize padding for a given number of length buckets."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    size,
    sort_array,
    struct,
    xxhash64,
)

from farelens.config import InputError
from farelens.llm.text import lengths_to_offsets
from farelens.operators.ordered import with_running_totals
from farelens.sources.workspace import stage_as_parquet

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536

_SEQUENCES_PER_CHUNK = 100_000
_MIN_CHUNKS = 256


def batch_by_length(
    docs: DataFrame,
    n_tokens: Column | str,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign sequences to batches by padded length, returning one row per sequence.

    Each document is split into sequences of ``max_length`` tokens plus a remainder, so nothing is truncated. Bucket
    boundaries come from the full length histogram. Each bucket is randomly ordered by ``seed`` and split into
    batches of as many padded sequences as fit ``token_budget``; only its last batch can be partial.

    The columns are ``doc_id``, ``part``, ``first_token``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` and ``slot``; indices are zero-based. A null or negative token count is treated as 0 and yields
    one empty sequence in the first bucket. Null ids and duplicate rows are batched like any other row.
    """
    token_counts = docs.select(
        col(id_column).alias("doc_id"),
        greatest(n_tokens, lit(0)).cast("long").alias("total"),
    )
    return _plan_batches(token_counts, max_length, buckets, token_budget, seed)


def _plan_batches(
    token_counts: DataFrame, max_length: int, buckets: int, token_budget: int, seed: int
) -> DataFrame:
    """Plan batches from each ``doc_id`` and its ``total`` token count. Extra columns are kept and break ties."""
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise InputError(
            "there must be a bucket, and the longest sequence must fit the token budget"
        )
    sequences = stage_as_parquet(
        _split_into_sequences(token_counts, max_length), "sequences"
    )
    histogram = sorted(
        sequences.groupBy(expr("greatest(n_tokens, 1)")).count().collect()
    )
    lengths, counts = np.array(histogram or [(1, 0)]).T
    boundaries = optimal_bucket_boundaries(lengths, counts, buckets)
    batch_sizes = token_budget // boundaries
    bucket_sizes = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(lengths, boundaries, "right")],
        prepend=0,
    )
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))[:-1]

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist()).cast("array<long>")[col("bucket")]

    bucketed_df = sequences.withColumns(
        {
            "bucket": size(
                F.filter(
                    lit(boundaries.tolist()),
                    lambda boundary: boundary < col("n_tokens"),
                )
            ),
            "turn": struct(
                xxhash64("doc_id", "part", "n_tokens", lit(seed)).alias("draw"),
                *sequences.columns,
            ),
            "one": lit(1),
        }
    )
    chunk_id = pmod(
        "turn.draw",
        lit(max(_MIN_CHUNKS, int(bucket_sizes.max()) // _SEQUENCES_PER_CHUNK)),
    )
    rank = col("running_one") - 1
    return with_running_totals(
        bucketed_df, ["bucket"], "turn", chunk_id, ["one"]
    ).select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets)
            + call_function("div", rank, lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (rank % lookup_by_bucket(batch_sizes)).alias("slot"),
    )


def pack_batches(
    encoded_df: DataFrame,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    seed: int = 0,
    id_bytes: int | None = None,
) -> DataFrame:
    """Fill the batches planned by :func:`batch_by_length` with token ids, returning one row per batch.

    The columns are ``batch_id``, ``bucket``, ``padded_length`` and ``sequences``, an array of ``slot``, ``doc_id``,
    ``first_token``, ``n_tokens`` and ``ids`` right-padded with ``pad_id`` to that length. A row holds at most
    ``token_budget`` ids. A null or empty list yields one all-padding sequence. Null ids and duplicate rows are kept.

    If ``id_bytes`` is set, input and output ids are binary strings of little-endian integers of that width, not lists.
    The ids are staged once and shuffled twice, so a narrow width saves significant disk space.
    """
    if id_bytes is None:
        empty_ids, length_sql = array(), "size(ids)"
        sliced_ids = expr(f"slice(ids, first_token + 1, {max_length})")
        padded_ids = concat(
            "ids", array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
        )
    else:
        empty_ids = lit(b"")
        length_sql = f"length(ids) DIV {id_bytes}"
        sliced_ids = expr(
            f"substring(ids, first_token * {id_bytes} + 1, {max_length * id_bytes})"
        )
        padded_ids = rpad(
            "ids",
            expr(f"int(padded_length * {id_bytes})"),
            lit(pad_id.to_bytes(id_bytes, "little")),
        )
    key = col(id_column).alias("doc_id")
    ids = coalesce(ids_column, empty_ids).alias("ids")
    # Token ids rarely repeat in long runs, so they only compress with an entropy-coding codec such as zstd.
    staged_df = stage_as_parquet(
        encoded_df.select(key, ids, monotonically_increasing_id().alias("row")),
        "token-lists",
        "zstd",
    )
    # Row ids depend on the partitioning, so they must only break ties between otherwise identical rows.
    token_counts = staged_df.selectExpr(
        "doc_id", "xxhash64(ids) AS content", "row", f"bigint({length_sql}) AS total"
    )
    plan_df = _plan_batches(token_counts, max_length, buckets, token_budget, seed).drop(
        "doc_id"
    )
    # Slice before the shuffle to avoid sending a long list once for each of its sequences.
    exploded_df = staged_df.selectExpr(
        "*", f"explode({_sequence_offsets_sql(length_sql, max_length)}) AS first_token"
    )
    sliced_df = exploded_df.withColumn("ids", sliced_ids)
    sequence = struct(
        "slot", "doc_id", "first_token", "n_tokens", padded_ids.alias("ids")
    )
    return (
        sliced_df.join(plan_df, ["row", "first_token"])
        .repartition("batch_id")
        .groupBy("batch_id", "bucket", "padded_length")
        .agg(sort_array(collect_list(sequence)).alias("sequences"))
    )


def optimal_bucket_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return up to ``buckets`` ascending padded lengths that minimize the padded token count of a length histogram.

    ``lengths`` must be sorted in ascending order. Ties are broken in favour of lower boundaries.
    """
    buckets = min(buckets, len(lengths))
    prefix_sums = lengths_to_offsets(counts)
    infeasible_cost = int(lengths[-1] * prefix_sums[-1]) + 1
    # min_cost[k, n] is the minimum padded token count for the n shortest lengths in k buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), infeasible_cost)
    min_cost[0, 0] = 0
    last_bucket_start = np.zeros_like(min_cost)
    for end, boundary in enumerate(lengths, start=1):
        candidate_costs = min_cost[:-1, :end] + boundary * (
            prefix_sums[end] - prefix_sums[:end]
        )
        last_bucket_start[1:, end], min_cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = last_bucket_start[bucket, end]
    return np.array(boundaries[::-1])


def _split_into_sequences(token_counts: DataFrame, max_length: int) -> DataFrame:
    return (
        token_counts.selectExpr(
            "*",
            f"posexplode({_sequence_offsets_sql('total', max_length)}) AS (part, first_token)",
        )
        .selectExpr("*", f"least(total - first_token, {max_length}) AS n_tokens")
        .drop("total")
    )


def _sequence_offsets_sql(length_sql: str, max_length: int) -> str:
    """Build a SQL expression for the start offsets of a document's sequences. An empty document has one offset."""
    return f"sequence(0L, greatest({length_sql} - 1, 0), {max_length}L)"
