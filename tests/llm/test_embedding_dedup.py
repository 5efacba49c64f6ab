"""Test the metric range join against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from farelens.llm import embedding_dedup, queries
from farelens.operators import joins
from tests.builders import INFINITY, NAN, collect_multiset, values
from tests.llm.corpus import min_component_ids, table, write_table


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(dimensions: int, count: int = 600) -> np.ndarray:
    """Generate clustered vectors with varying norms and many cosine similarities on either side of 0.93."""
    rng = np.random.default_rng(dimensions)
    centroids = l2_normalize(rng.normal(size=(12, dimensions)))[
        rng.integers(0, 12, count)
    ]
    vectors = centroids + rng.normal(size=(count, dimensions)) * 0.33 / np.sqrt(
        dimensions
    )
    return (vectors * rng.uniform(0.1, 9, (count, 1))).astype(np.float32).astype(float)


@pytest.mark.parametrize(
    ("dimensions", "max_pivots", "broadcast_limit"), [(3, 100, 10**6), (48, 3, -1)]
)
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, dimensions, max_pivots, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    vectors = make_clustered_vectors(dimensions)
    vectors = np.vstack([vectors, np.tile(vectors[5], (300, 1))])
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    labels = np.arange(len(vectors)) % 5 // 4
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = min_component_ids(ids, np.argwhere(adjacency))
    expected = zip(
        ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids)
    )

    embeddings_df = table(
        spark, zip(ids, vectors.tolist(), labels.tolist()), "embeddings"
    )
    result_df = embedding_dedup.find_near_duplicate_vectors(
        embeddings_df, label_column="label", cell_rows=40, max_pivots=max_pivots
    )
    assert sorted(values(result_df)) == sorted(expected)


def test_close_pairs_are_compared_once_and_most_cells_are_pruned():
    vectors = l2_normalize(make_clustered_vectors(3))
    home_cells, candidate_mask = embedding_dedup.find_candidate_cells(
        vectors, vectors[:30], radius=0.2
    )
    comparisons = (
        (home_cells[:, None] == home_cells).astype(int)
        + candidate_mask[:, home_cells]
        + candidate_mask[:, home_cells].T
    )
    assert np.all(
        comparisons[np.linalg.norm(vectors[:, None] - vectors, axis=2) <= 0.2] == 1
    )
    assert candidate_mask.mean() < 0.1


def test_query_does_not_link_invalid_or_mismatched_vectors(spark, tmp_path):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [INFINITY, 1]] * 2
    singletons = (
        [(vector, 1) for vector in invalid_vectors]
        + [([1, 1], None)] * 2
        + [([1, 1], 2), ([1, 1, 0], 1), ([-1, -1], 1)]
    )
    duplicates = [([1, 1], 1), ([1e38, 1e38], 1), ([1e-44, 1e-44], 1)]
    write_table(
        tmp_path,
        "embeddings",
        [(vec_id, *row) for vec_id, row in enumerate(duplicates + singletons)],
    )
    assert sorted(values(queries.group_similar_embeddings(spark, str(tmp_path)))) == [
        *[(vec_id, 2, 0, vec_id == 0) for vec_id in range(3)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(3, 3 + len(singletons))],
    ]


def test_handles_null_ids_duplicate_rows_and_cosine_at_threshold(spark):
    rows = [(None, [3, 4]), (2, [1, 0]), (2, [1, 0]), (None, [-1, 0])]
    result_df = embedding_dedup.find_near_duplicate_vectors(
        table(spark, rows, "embeddings"), min_cosine=0.6
    )
    assert collect_multiset(result_df) == {
        (None, 2, 2, False): 1,
        (2, 2, 2, True): 2,
        (None, 0, None, True): 1,
    }


def test_dense_cluster_links_are_counted_once_across_tiles_and_chunks(spark):
    vectors = 1 + np.random.default_rng(0).normal(size=(5000, 8)) / 100
    embeddings_df = table(spark, enumerate(vectors.tolist()), "embeddings")
    result_df = embedding_dedup.find_near_duplicate_vectors(
        embeddings_df, cell_rows=1500, max_pivots=2
    )
    assert collect_multiset(result_df, "n_links", "component_id") == {(4999, 0): 5000}
