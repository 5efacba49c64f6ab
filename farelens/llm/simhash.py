"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

All fingerprint pairs within a given Hamming distance are found exactly, using an embedding:

1. Split each fingerprint into segments, whose popcounts form the coordinates of a *point*. Flipping a bit moves
   the point by one, so the Manhattan distance between points is a lower bound on the fingerprints' Hamming distance.
2. Assign the coordinates to groups round-robin. Points within distance ``d`` differ in at most ``d`` groups, so
   they share a unit cell in the grid over some combination of all but ``d`` groups. Each combination has one grid.
3. Within each cell, filter candidate pairs by Manhattan distance, then verify them against their fingerprints.

Each point is packed into a 64-bit integer, with each popcount unary-encoded in its segment. Manhattan distance is
then the Hamming distance between packed points, and a cell key is a point with a bitmask applied.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, struct, xxhash64

from farelens.config import InputError
from farelens.llm import linking
from farelens.llm.text import make_text_udf
from farelens.operators.joins import broadcast_if_small
from farelens.sources.workspace import stage_as_parquet

_BITS = 64
_SHINGLE_BATCH_SIZE = 50_000

# Shuffling one row costs about as much as this many comparisons within a cell.
_COMPARISONS_PER_SHUFFLED_ROW = 1000


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detection settings. ``segments`` and ``chunk_rows`` affect performance but not results."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segments: int = 32
    chunk_rows: int = linking.CHUNK_ROWS

    def __post_init__(self) -> None:
        if (
            self.segments not in (4, 8, 16, 32)
            or not 0 <= self.max_distance < self.segments
        ):
            raise InputError(
                "there must be 4, 8, 16 or 32 segments, and more of them than differing bits"
            )
        if self.shingle_words < 1:
            raise InputError("a shingle needs a word")


def fingerprint(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words is joined with spaces and hashed with XXH64.
    A fingerprint bit is set if it is set in more than half of the hashes. A text with fewer words is treated as a
    single shingle. Null texts and texts with no words return 0.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(seed))
        bit_counts = np.zeros(_BITS, np.int64)
        num_shingles = 0
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def hash_block(texts: pa.StringArray) -> dict:
        packed = b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist()))
        return {"fingerprint": np.frombuffer(packed, ">i8").astype(np.int64)}

    return make_text_udf(hash_block, pa.struct({"fingerprint": pa.int64()}))(text)[
        "fingerprint"
    ]


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprint_expr = fingerprint(text_column, settings.shingle_words, settings.seed)
    fingerprints_df = docs.select(
        col(id_column).alias("id"), fingerprint_expr.alias("fingerprint")
    )
    return group_fingerprints(fingerprints_df, settings).withColumnRenamed(
        "id", "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicate_groups` group, the one with the minimum id.

    Null ids sort last. Ties on id are broken by text hash, and any remaining ties are broken arbitrarily.
    """
    doc_id = col(id_column)
    text = col(text_column)
    row_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("key"),
        xxhash64(text).alias("text_hash"),
    )
    fingerprint_expr = fingerprint(text, settings.shingle_words, settings.seed)
    components_df = group_fingerprints(
        docs.select(row_key.alias("id"), fingerprint_expr.alias("fingerprint")),
        settings,
    )
    key_stats_df = components_df.groupBy("id").agg(
        expr("every(id = component_id) AS leads"), expr("count(*) AS repeats")
    )
    duplicates_df = stage_as_parquet(
        key_stats_df.filter("NOT leads OR repeats > 1"), "surplus"
    )

    keyed_df = docs.select(row_key.alias("id"), struct("*").alias("row"))
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select("id")), "id", "anti"
    )
    repeated_canonical_df = duplicates_df.filter("leads").select("id")
    if not repeated_canonical_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(repeated_canonical_df), "id", "semi"
            ).dropDuplicates(["id"])
        )
    return deduped_df.select("row.*")


def group_fingerprints(df: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Add ``component_id`` to (``id``, ``fingerprint``) rows. Fingerprints are deduplicated before the search."""
    df = stage_as_parquet(df.selectExpr("id", "fingerprint AS node"), "fingerprints")
    points_df = stage_as_parquet(
        df.select("node")
        .distinct()
        .withColumn("point", _encode_point("node", settings.segments)),
        "points",
    )
    masks = lit(_to_signed_int64(grid_masks(points_df.count(), settings))).cast(
        "array<long>"
    )
    members_df = points_df.select(
        "*", posexplode(masks).alias("grid", "mask")
    ).selectExpr(
        "grid",
        "point & mask AS cell",
        "node",
        "point",
        "1 AS weight",
        "false AS is_guest",
    )
    edges_df = linking.link_within_cells(
        members_df,
        ["grid", "cell"],
        _build_matcher(settings.max_distance),
        settings.chunk_rows,
    )
    return linking.with_component_ids(
        df, stage_as_parquet(edges_df, "links")
    ).withColumnRenamed("node", "fingerprint")


def grid_masks(num_points: int, settings: SimHash) -> list[int]:
    """Return one bitmask per grid, selecting the bits of a point that form its cell key.

    More groups produce more grids with sparser cells. The number of groups is chosen to minimize the expected cost
    for ``num_points`` points and doesn't affect which pairs are found.
    """
    num_segments = settings.segments
    max_distance = settings.max_distance
    width = _BITS // settings.segments
    collision_probability = comb(2 * width, width) / 4**width

    def estimate_cost_per_point(num_groups: int) -> float:
        cell_size = num_points * collision_probability ** (
            num_segments * (num_groups - max_distance) / num_groups
        )
        return comb(num_groups, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + cell_size
        )

    num_groups = min(
        range(max_distance + 1, num_segments + 1), key=estimate_cost_per_point
    )
    segment_masks = [((1 << width) - 1) << shift for shift in range(0, _BITS, width)]
    group_masks = [sum(segment_masks[group::num_groups]) for group in range(num_groups)]
    return [
        sum(masks) for masks in combinations(group_masks, num_groups - max_distance)
    ]


def _encode_point(column: str, num_segments: int) -> Column:
    width = _BITS // num_segments
    counts = {
        shift: f"bit_count(shiftright({column}, {shift}) & {2**width - 1})"
        for shift in range(0, _BITS, width)
    }
    unary_counts = (
        expr(f"shiftleft(shiftleft(1L, {count}) - 1, {shift})")
        for shift, count in counts.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), unary_counts)


def _build_matcher(max_distance: int) -> linking.Matcher:
    def match(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        def as_uint64(table: pa.Table, column: str) -> np.ndarray:
            return table[column].to_numpy().view(np.uint64)

        manhattan = np.bitwise_count(
            as_uint64(left, "point")[:, None] ^ as_uint64(right, "point")
        )
        left_idx, right_idx = np.divmod(
            np.flatnonzero(manhattan <= max_distance), len(right)
        )
        is_match = (
            np.bitwise_count(
                as_uint64(left, "node")[left_idx] ^ as_uint64(right, "node")[right_idx]
            )
            <= max_distance
        )
        return left_idx[is_match], right_idx[is_match]

    return match


def _to_signed_int64(values: list[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()
