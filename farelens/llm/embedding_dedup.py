"""Near-duplicate detection for embeddings, using an exact range join in the metric space of unit vectors.

Random *pivots* partition each set of comparable vectors into Voronoi cells; a vector's *home* cell is that of its
nearest pivot. It is also replicated as a *guest* to other cells where the triangle inequality can't rule out a
match. Cells are then joined independently (Das Sarma, He and Chaudhuri, "ClusterJoin", 2014).

Pruning effectiveness depends on the data. Vectors in well-separated clusters are rarely replicated. For
uniformly distributed high-dimensional vectors, nothing can be pruned and the cost is quadratic, though the work
still runs in bounded chunks.
"""

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from farelens.config import InputError
from farelens.llm import linking
from farelens.llm.text import lengths_to_offsets
from farelens.schema import to_ddl
from farelens.sources.workspace import stage_as_parquet

# Exceeds the floating-point error in a distance, so rounding never causes a missed match.
_TOLERANCE = 1e-6

# Number of vectors whose distances to all pivots are held in memory at once.
_ASSIGNMENT_BATCH_SIZE = 1024


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    cell_rows: int = linking.CHUNK_ROWS,
    max_pivots: int = 2048,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (lowest id in its connected component) and ``kept``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``. They must have
    the same dimension and, if ``label_column`` is given, the same non-null label. Null, empty and zero vectors, and
    those with a null or non-finite element, are never linked. Duplicate rows link to each other and are all returned.
    ``kept`` is true if the row's id equals ``component_id``; a null id is kept only if its component has no other id.

    About one pivot is sampled per ``cell_rows`` vectors of a label, up to ``max_pivots``. Beyond that, cells
    grow and are compared in chunks. Neither parameter affects the result.
    """
    if not -1 <= min_cosine <= 1:
        raise InputError(f"{min_cosine} is not a cosine")
    keyed_df = _with_vector_keys(embeddings_df, id_column, vector_column, label_column)
    # Deduplicate identical vectors into one node, weighted by their count.
    distinct_df = (
        keyed_df.filter("space IS NOT NULL")
        .groupBy("space", "digest", "vector")
        .agg(expr("count(*) AS weight"))
    )
    nodes_df = stage_as_parquet(
        distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    assigned_df = stage_as_parquet(
        _assign_cells(
            nodes_df.drop("digest"), sqrt(2 - 2 * min_cosine), cell_rows, max_pivots
        ),
        "cells",
    )
    members_df = assigned_df.select(
        "*", posexplode("cells").alias("visit", "cell")
    ).selectExpr("space", "cell", "node", "weight", "vector", "visit > 0 AS is_guest")

    def find_matches(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _find_similar_pairs(
            _to_scaled_matrix(left), _to_scaled_matrix(right), min_cosine
        )

    links_df = stage_as_parquet(
        linking.link_within_cells(
            members_df, ["space", "cell"], find_matches, cell_rows
        ),
        "links",
    )
    degrees_df = links_df.groupBy("node").agg(expr("sum(partners) AS partners"))
    link_counts_df = nodes_df.join(degrees_df, "node", "left").selectExpr(
        "digest", "node", "weight - 1 + nvl(partners, 0) AS n_links"
    )
    joined_df = linking.skew_safe_lookup(
        keyed_df.select("id", "digest"),
        stage_as_parquet(link_counts_df.filter("n_links > 0"), "linked"),
        ["digest"],
        "id",
    )
    return linking.with_component_ids(
        stage_as_parquet(joined_df.drop("digest"), "rows"), links_df
    ).selectExpr(
        "id AS vec_id",
        "nvl(n_links, 0) AS n_links",
        "component_id",
        "id <=> component_id AS kept",
    )


def find_candidate_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of the other cells it must be replicated to.

    Let ``p`` be the vector's home pivot and ``q`` that of a neighbour within ``radius``. By the triangle
    inequality, ``q`` is at most ``2 * radius`` farther from the vector than ``p``. The hyperplane bisecting the
    pivots also separates the two vectors, so it is within ``radius``. Replication between any two cells goes in
    one direction only, so each matching pair is compared exactly once.
    """
    distances = _distances(vectors, pivots)
    home_cells = distances.argmin(axis=1)[:, None]
    home_distances = np.take_along_axis(distances, home_cells, axis=1)
    cell_ids = np.arange(len(pivots))
    unique_home_cells, inverse_idx = np.unique(home_cells.ravel(), return_inverse=True)
    pivot_distances = _distances(pivots[unique_home_cells], pivots)[inverse_idx]
    triangle_mask = distances <= home_distances + 2 * radius + _TOLERANCE
    hyperplane_mask = (
        distances**2 - home_distances**2 <= 2 * radius * pivot_distances + _TOLERANCE
    )
    direction_mask = (cell_ids != home_cells) & (
        (cell_ids < home_cells) == ((cell_ids + home_cells) % 2 == 0)
    )
    return home_cells.ravel(), triangle_mask & hyperplane_mask & direction_mask


def _with_vector_keys(
    embeddings_df: DataFrame,
    id_column: str,
    vector_column: str,
    label_column: str | None,
) -> DataFrame:
    """Return ids and vectors with a blocking key (``space``) and a hash (``digest``); both null for invalid rows."""
    label = lit(0) if label_column is None else col(label_column)
    vectors_df = embeddings_df.select(col(id_column), label, col(vector_column)).toDF(
        "id", "label", "vector"
    )
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_valid = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0) AND label IS NOT NULL"
    space_sql = (
        f"CASE WHEN {is_valid} THEN concat(size(vector), ' ', string(label)) END"
    )
    return vectors_df.selectExpr("id", "vector", f"{space_sql} AS space").selectExpr(
        "*", "unhex(sha2(concat(space, ' ', string(vector)), 256)) AS digest"
    )


def _assign_cells(
    nodes_df: DataFrame, radius: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Add ``cells``: the node's home cell, then its guest cells. Pivots are replicated to all chunks of their space."""
    space_counts_df = stage_as_parquet(
        nodes_df.groupBy("space").count().filter("count > 1"), "spaces"
    )
    with_counts_df = (
        linking.skew_safe_lookup(nodes_df, space_counts_df, ["space"], "node")
        .filter("count IS NOT NULL")
        .selectExpr("*", f"ceil(count / {cell_rows}) AS chunks")
    )
    chunked_df = with_counts_df.selectExpr(
        *nodes_df.columns, "pmod(xxhash64(node), chunks) AS chunk"
    )
    pivots_df = with_counts_df.filter(
        f"pmod(xxhash64(vector), count) < least(chunks, {max_pivots})"
    ).selectExpr(
        "space AS pivot_space",
        "explode(sequence(0L, chunks - 1)) AS pivot_chunk",
        "node AS pivot",
        "vector AS vector",
    )

    def assign_chunk_cells(rows: pa.Table, pivot_rows: pa.Table) -> pa.Table:
        if len(rows) == 0 or len(pivot_rows) == 0:
            cells = pa.repeat(pa.scalar([0], pa.list_(pa.int32())), len(rows))
        else:
            pivots = _to_scaled_matrix(pivot_rows.sort_by("pivot"))
            batches = (
                _to_scaled_matrix(rows[start : start + _ASSIGNMENT_BATCH_SIZE])
                for start in range(0, len(rows), _ASSIGNMENT_BATCH_SIZE)
            )
            cells = pa.concat_arrays(
                [
                    _build_cell_lists(*find_candidate_cells(batch, pivots, radius))
                    for batch in batches
                ]
            )
        return rows.drop_columns("chunk").append_column("cells", cells)

    cogrouped = chunked_df.groupBy("space", "chunk").cogroup(
        pivots_df.groupBy("pivot_space", "pivot_chunk")
    )
    return cogrouped.applyInArrow(
        assign_chunk_cells, to_ddl({**dict(nodes_df.dtypes), "cells": "array<int>"})
    )


def _build_cell_lists(home_cells: np.ndarray, guest_mask: np.ndarray) -> pa.ListArray:
    guest_counts = guest_mask.sum(axis=1)
    cells = np.insert(
        np.nonzero(guest_mask)[1], lengths_to_offsets(guest_counts)[:-1], home_cells
    ).astype(np.int32)
    return pa.ListArray.from_arrays(lengths_to_offsets(guest_counts + 1), cells)


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaled by powers of two to avoid overflow or underflow when squared."""
    matrix = (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left / np.sqrt(_squared_norms(left))[:, None]) @ (
        right / np.sqrt(_squared_norms(right))[:, None]
    ).T


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of pairs with similarity >= ``min_cosine``. Only pairs near or above it are normalized."""
    dot_products = left @ right.T
    left_sq_norms = _squared_norms(left)
    right_sq_norms = _squared_norms(right)
    thresholds = np.outer(
        (min_cosine - _TOLERANCE) * np.sqrt(left_sq_norms), np.sqrt(right_sq_norms)
    )
    left_idx, right_idx = np.divmod(
        np.flatnonzero(dot_products >= thresholds), len(right)
    )
    is_match = (
        dot_products[left_idx, right_idx]
        / np.sqrt(left_sq_norms[left_idx] * right_sq_norms[right_idx])
        >= min_cosine
    )
    return left_idx[is_match], right_idx[is_match]


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * _cosine_similarities(left, right)))
