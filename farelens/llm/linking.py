"""Shared helpers for near-duplicate joins: memory-bounded pairwise comparison within cells, and connected components.

Matched pairs are never shuffled. Each task emits one row per linked node, regardless of how many links it finds.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, pmod, xxhash64

from farelens.operators import joins
from farelens.sources.workspace import stage_as_parquet

# Chunks are large because a row is shuffled once per chunk it is compared with. Each task compares them in small
# tiles, so the pairs fit in memory even if all of them match.
CHUNK_ROWS = 8192
_TILES_PER_CHUNK = 16

# Returns the row indices of all matching pairs between two tables.
Matcher = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]

_SALT_BUCKETS = 1024


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup_df`` with unique keys, tolerating heavy key skew in ``df``.

    The lookup table is counted and broadcast if small. Otherwise the join is salted with a hash of ``salt_column``,
    and each lookup row is replicated once per salt value that occurs with its key.
    """
    if lookup_df.count() <= joins.MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_column), lit(_SALT_BUCKETS)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")


def link_within_cells(
    members: DataFrame, cell_columns: Sequence[str], matcher: Matcher, chunk_rows: int
) -> DataFrame:
    """Compare each cell's primary rows with each other and with its probe rows, which have ``is_guest`` set.

    ``members`` must have ``cell_columns``, a long ``node``, its ``weight``, ``is_guest`` and the columns ``matcher``
    reads. Large cells are split into chunks of about ``chunk_rows`` rows, and each pair of chunks is compared
    independently, which bounds memory and distributes the cell across many tasks.

    Returns one row per linked node and chunk pair: ``node``, a representative ``hub`` that it is connected to, and
    ``partners``, the total weight of its neighbours within that chunk pair.
    """
    chunk_counts = members.groupBy(*cell_columns).agg(
        expr(f"int(ceil(count_if(NOT is_guest) / {chunk_rows})) AS resident_chunks"),
        expr(f"int(ceil(count_if(is_guest) / {chunk_rows})) AS guest_chunks"),
    )
    split_cells = stage_as_parquet(
        chunk_counts.filter("resident_chunks > 1 OR guest_chunks > 0"), "divided-cells"
    )
    chunk_sql = "if(is_guest, resident_chunks + pmod(hash(node), guest_chunks), pmod(hash(node), resident_chunks))"
    paired_chunk_sql = (
        "explode(sequence(0, resident_chunks + if(is_guest, 0, guest_chunks) - 1))"
    )

    def link_chunks(table: pa.Table) -> pa.Table:
        return _summarise_links(
            table,
            _iter_linked_pairs(table, matcher, max(1, chunk_rows // _TILES_PER_CHUNK)),
        )

    return (
        skew_safe_lookup(members, split_cells, cell_columns, "node")
        .fillna({"resident_chunks": 1, "guest_chunks": 0})
        .filter("resident_chunks > 0")
        .selectExpr("*", f"{chunk_sql} AS chunk", f"{paired_chunk_sql} AS opposite")
        .selectExpr(
            "*", "least(chunk, opposite) AS low", "greatest(chunk, opposite) AS high"
        )
        .drop("is_guest", "resident_chunks", "guest_chunks", "opposite")
        .groupBy(*cell_columns, "low", "high")
        .applyInArrow(link_chunks, "node long, hub long, partners long")
    )


def _iter_linked_pairs(
    table: pa.Table, matcher: Matcher, tile_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each linked pair between two chunks or within one, exactly once, batched by tile pair."""
    chunk_ids = table["chunk"].to_numpy()
    low = table["low"][0].as_py()
    high = table["high"][0].as_py()

    def get_tiles(chunk_id: int) -> list[tuple[np.ndarray, pa.Table]]:
        indices = np.flatnonzero(chunk_ids == chunk_id)
        chunk = table.take(indices)
        starts = range(0, len(indices), tile_rows)
        return [
            (indices[start : start + tile_rows], chunk[start : start + tile_rows])
            for start in starts
        ]

    tile_pairs = (
        combinations_with_replacement(get_tiles(low), 2)
        if low == high
        else product(*map(get_tiles, (low, high)))
    )
    for (left_indices, left), (right_indices, right) in tile_pairs:
        src, dst = matcher(left, right)
        if left is right:
            src, dst = src[src < dst], dst[src < dst]
        if len(src):
            yield left_indices[src], right_indices[dst]


def _summarise_links(
    table: pa.Table, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    nodes = table["node"].to_numpy()
    weights = table["weight"].to_numpy()
    neighbour_weights = np.zeros(len(table))
    roots = np.arange(len(table))
    for src, dst in pairs:
        neighbour_weights += np.bincount(src, weights[dst], len(table)) + np.bincount(
            dst, weights[src], len(table)
        )
        roots = _merge_components(roots, src, dst)
    linked = np.flatnonzero(neighbour_weights)
    return pa.table(
        {
            "node": nodes[linked],
            "hub": nodes[roots[linked]],
            "partners": neighbour_weights[linked].astype(np.int64),
        }
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge edges into the union-find ``roots`` and return the lowest row index in each row's component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def components(links: DataFrame) -> DataFrame:
    """Return a materialized table mapping every ``node`` in the node-to-``hub`` edges to its connected ``component``.

    Each iteration contracts every node into its lowest-hash neighbour, which shrinks the graph by a constant
    factor. The minimum is partially aggregated before the shuffle, so high-degree nodes are safe.
    """
    edges = links.filter("node != hub").select("node", "hub")
    mappings = []
    while not mappings or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, node, hub, hub, node, node, node, hub, hub) AS (node, other)"
        )
        mapping = stage_as_parquet(
            neighbours.groupBy("node").agg(
                expr("min_by(other, xxhash64(other)) AS component")
            ),
            "merge",
        )
        mappings.append(mapping)
        contracted = _relabel(
            _relabel(edges, "node", mapping, "hub"), "hub", mapping, "node"
        )
        remaining_edges = contracted.filter("node != hub").selectExpr(
            "greatest(node, hub) AS node", "least(node, hub) AS hub"
        )
        edges = stage_as_parquet(remaining_edges.distinct(), "edges")
    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = stage_as_parquet(
            _relabel(previous_mapping, "component", labels, "node"), "components"
        )
    return labels


def with_component_ids(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each ``node``'s connected component, to a materialized ``df``.

    A row with a null node forms its own component.
    """
    labelled_df = skew_safe_lookup(df, components(links), ["node"], "id").withColumn(
        "component", coalesce("component", "node")
    )
    labelled_df = stage_as_parquet(labelled_df, "labelled")
    min_ids_df = labelled_df.groupBy("component").agg(
        expr("min(id) AS leader"), expr("count(*) AS members")
    )
    min_ids_df = stage_as_parquet(
        min_ids_df.filter("members > 1").drop("members"), "leaders"
    )
    joined_df = skew_safe_lookup(labelled_df, min_ids_df, ["component"], "id")
    return joined_df.select(*df.columns, coalesce("leader", "id").alias("component_id"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, salt_column: str
) -> DataFrame:
    joined_df = skew_safe_lookup(
        df,
        labels.selectExpr(f"node AS {column}", "component AS _label"),
        [column],
        salt_column,
    )
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")
