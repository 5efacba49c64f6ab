"""Test k-nearest-neighbour quality voting against brute force and on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from farelens.llm import quality_vote, queries, sampling, tfidf
from farelens.sources.tables import read_table
from tests.builders import values
from tests.llm.corpus import make_prose, table


def make_spam(seed: int, num_words: int = 40) -> str:
    """Generate synthetic spam text."""
    return make_prose(num_words, seed).upper().replace(" ", "$$$ ")


def test_blockwise_vote_matches_full_sort():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 6))
    query_vectors, train_vectors = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [600]
    )
    labels = rng.integers(0, 2, len(train_vectors)).astype(float)
    neighbours = [
        sorted(zip(train_vectors @ query, labels))[-7:] for query in query_vectors
    ]
    expected = [
        sum(cosine * label for cosine, label in top_k)
        / sum(cosine for cosine, _ in top_k)
        for top_k in neighbours
    ]
    assert quality_vote.weighted_vote(
        query_vectors, train_vectors, labels, 7
    ) == pytest.approx(expected)


def test_vote_includes_ties_and_excludes_dissimilar_neighbours():
    train_vectors = np.array([[1.0, 0]] * 4 + [[0, 1]])
    labels = np.array([1.0, 1, 1, 0, 0])
    query_vectors = np.array([[1.0, 0], [-1, 0], [0, 0]])
    assert list(
        quality_vote.weighted_vote(query_vectors, train_vectors, labels, 2)
    ) == [0.75, 0.6, 0.6]


def test_ignores_invalid_labels_and_scores_edge_case_texts(spark):
    rows = (
        [(n, make_prose(40, n)) for n in range(20)]
        + [(n, make_spam(n)) for n in range(20, 40)]
        + [(40, None), (None, "x")]
    )
    labels = [(n, int(n < 20)) for n in range(41)] * 2 + [
        (0, None),
        (1, 7),
        (None, 1),
        (999, 0),
    ]
    model = quality_vote.fit_neighbours(
        table(spark, rows * 2), table(spark, labels, "labels")
    )
    assert (len(model.labels), model.labels.sum()) == (41, 20)

    texts = [
        make_prose(40, 77),
        make_prose(40, 77),
        make_prose(100_000, 78),
        make_prose(30, 79) + make_spam(79, 50_000),
        make_spam(80),
    ]
    texts += ["", " ", None]
    scored_df = quality_vote.predict_quality(
        table(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    scores, predicted = zip(*values(scored_df, "score", "predicted"))
    assert predicted == (1, 1, 1, 0, 0, 0, 0, 0)
    assert scores[0] == scores[1] and scores[-3:] == (0, 0, 0)


def test_model_without_labels_returns_neutral_score(spark):
    docs_df = table(spark, [(1, make_prose(20))])
    model = quality_vote.fit_neighbours(docs_df, table(spark, [], "labels"))
    assert values(
        quality_vote.predict_quality(docs_df, model), "score", "predicted"
    ) == [(0.5, 1)]


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs_df = table(spark, [(n, f"text {n:05}", "aa") for n in range(200)])
    row_limited_sample, byte_limited_sample = (
        sampling.collect_labelled_sample(
            df,
            "text",
            sampling.text_keys(df, "text", label="lang"),
            30,
            max_bytes,
            balanced=False,
        )
        for df, max_bytes in [(docs_df, 10_000), (docs_df.repartition(5), 125)]
    )
    assert len(row_limited_sample) == 30
    assert byte_limited_sample == row_limited_sample[:12]


def test_predicts_held_out_labels(spark, typical_dir):
    scored_df = queries.score_quality(spark, typical_dir).join(
        read_table(spark, typical_dir, "labels"), "doc_id"
    )
    labels, predicted = np.array(
        values(scored_df.filter("held_out"), "quality", "predicted")
    ).T
    assert (predicted[labels == 1] == 1).mean() > 0.95
    assert (predicted[labels == 0] == 0).mean() > 0.85


def test_detects_low_quality_documents_when_a_third_of_rows_duplicate_one_long_text(
    spark, typical_dir
):
    docs_df = read_table(spark, typical_dir, "documents").select("doc_id", "text")
    labels_df = read_table(spark, typical_dir, "labels")
    duplicates_df = spark.range(-docs_df.count() // 2, 0).select(
        col("id").alias("doc_id"), lit(make_prose(6000)).alias("text")
    )
    model = quality_vote.fit_neighbours(
        docs_df.union(duplicates_df), labels_df.filter(~queries.is_held_out())
    )
    scored_df = quality_vote.predict_quality(
        docs_df.filter(queries.is_held_out()), model
    ).join(labels_df, "doc_id")
    labels, predicted = np.array(values(scored_df, "quality", "predicted")).T
    assert (predicted[labels == 1] == 1).mean() > 0.95
    assert (predicted[labels == 0] == 0).mean() > 0.85


@pytest.mark.parametrize("distinct", [1, 3, 150])
def test_sparse_svd_matches_dense_svd_over_all_terms(distinct):
    counts = quality_vote.count_style_terms(
        pa.array([make_prose(60, seed) for seed in range(distinct)] * 2 + [""])
    )
    terms = np.unique(counts.terms)
    matrix = tfidf.apply_tfidf(counts, np.ones(tfidf.NUM_TERMS)).over(terms)
    expected = np.linalg.svd(matrix.times(np.eye(len(terms))), full_matrices=False).Vh[
        : min(distinct, 6)
    ]
    basis = quality_vote.singular_vectors(matrix, len(terms), 6)
    assert np.abs(expected @ basis) == pytest.approx(np.eye(len(expected), 6), abs=1e-6)
    assert not basis[:, len(expected) :].any()


def test_words_differing_only_in_the_middle_map_to_distinct_terms():
    words = [f"documentation{middle}page" for middle in ("ab", "ba", "cd", "dc")]
    counts = quality_vote.count_style_terms(pa.array(words))
    # One term per word, plus the word-shape term they all share.
    assert len(set(counts.terms)) == len(words) + 1
