"""Document quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic space.

The features are words, word shapes and repetition flags. Each text's TF-IDF vector is projected onto the top
singular vectors of the labelled examples (Deerwester et al., "Indexing by latent semantic analysis", 1990).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelens.config import InputError
from farelens.llm import tfidf
from farelens.llm.sampling import collect_labelled_sample, text_keys
from farelens.llm.text import (
    iter_blocks,
    in_range,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    make_text_udf,
    utf8_buffers,
    with_struct_fields,
)
from farelens.llm.text_measures import count_words, duplicate_mask, factorize_rows

_PREDICTION = pa.struct({"score": pa.float64(), "predicted": pa.int32()})
_MATMUL_BATCH_ROWS = 256
_EPSILON = 1e-12

# Values below this fraction of the largest eigenvalue are treated as rounding error.
_SVD_TOLERANCE = 1e-10


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """An LSA projection. ``basis`` has one row per entry in ``terms``; all other terms project to zero."""

    idf: np.ndarray
    terms: np.ndarray
    basis: np.ndarray

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        """Return an L2-normalized embedding for each text, or a zero vector if it has no known terms."""
        return _normalize_rows(
            _tfidf_vectors(texts, self.idf).over(self.terms).times(self.basis)
        )


@dataclass(frozen=True, eq=False)
class NeighbourModel:
    """A k-NN model: training examples as unit ``vectors`` in a latent ``space``, with ``labels`` of 0 or 1."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 4000,
    max_bytes: int = 16_000_000,
    dimensions: int = 48,
) -> NeighbourModel:
    """Fit a k-NN model by sampling and embedding labelled documents.

    The vocabulary includes every term in the sample. Document frequencies are computed over all ``docs`` and used
    only for weighting, so duplicate texts can't push terms out of the vocabulary. The sample is limited to
    ``max_rows`` distinct texts and ``max_bytes`` in total, which also bounds the size of the broadcast model.
    Labels other than 0 and 1, and labels with no matching document, are ignored. A text with both labels votes
    for both.
    """
    idf = tfidf.inverse_document_frequencies(docs, text_column, count_style_terms)
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    keys_df = text_keys(docs, text_column, id=id_column).join(
        labels_df.filter("label IN (0, 1)").distinct(), "id"
    )
    sample = collect_labelled_sample(
        docs, text_column, keys_df, max_rows, max_bytes, balanced=False
    )
    vectors = tfidf.stack(
        [
            _tfidf_vectors(block, idf)
            for block in iter_blocks(sample["text"].combine_chunks())
        ]
    )
    terms = np.unique(vectors.terms)
    matrix = vectors.over(terms)
    basis = singular_vectors(matrix, len(terms), dimensions)
    embeddings = _normalize_rows(matrix.times(basis))
    return NeighbourModel(
        LatentSpace(idf, terms, basis), embeddings, np.array(sample["label"], float)
    )


def predict_quality(
    docs: DataFrame,
    model: NeighbourModel,
    num_neighbours: int = 9,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5) without a shuffle.

    The score depends only on the document's full text. It is the mean label of the nearest neighbours by exact
    cosine similarity, weighted by that similarity. Examples tied with the k-th neighbour are included. Null texts
    and texts with no words score 0. A text with no similar examples falls back to the mean training label, or to
    0.5 if the model has no examples.
    """
    if num_neighbours < 1:
        raise InputError("at least one neighbour must vote")
    # Broadcast only arrays, because executors may not be able to import the model classes.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(model.space), model.vectors, model.labels)
    )

    def score_block(texts: pa.StringArray) -> dict:
        space_fields, *examples = broadcast_model.value
        scores = weighted_vote(
            LatentSpace(**space_fields).embed(texts), *examples, num_neighbours
        ) * (count_words(texts) > 0)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs, make_text_udf(score_block, _PREDICTION)(text_column), _PREDICTION
    )


def weighted_vote(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of the nearest ``vectors`` for each unit vector in ``queries``."""
    if len(labels) == 0:
        return np.full(len(queries), 0.5)
    scores = np.full(len(queries), labels.mean())
    kth = -min(num_neighbours, len(labels))
    for start in range(0, len(queries), _MATMUL_BATCH_ROWS):
        similarities = queries[start : start + _MATMUL_BATCH_ROWS] @ vectors.T
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
        )
        query_idx, neighbour_idx = np.nonzero(similarities >= thresholds)
        weights = similarities[query_idx, neighbour_idx]
        total_weight, positive_weight = (
            np.bincount(query_idx, votes, len(similarities))
            for votes in (weights, weights * labels[neighbour_idx])
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + _MATMUL_BATCH_ROWS],
            where=total_weight > 0,
        )
    return scores


def singular_vectors(
    matrix: tfidf.SparseRows, num_columns: int, num_components: int
) -> np.ndarray:
    """Return the top ``num_components`` right singular vectors, zero-padded beyond the rank of the matrix.

    Uses block Lanczos iteration to find the eigenvectors of the row Gram matrix without materializing it. The
    Krylov subspace grows until they converge or it spans all rows.
    """
    num_rows = len(matrix.offsets) - 1
    subspace = gram_products = np.zeros((num_rows, 0))
    block = np.random.default_rng(0).normal(size=(num_rows, num_components))
    scaled_left_vectors = np.zeros((num_rows, num_components))
    while num_columns and subspace.shape[1] < num_rows:
        new_basis = np.linalg.qr(np.hstack([subspace, block])).Q[:, subspace.shape[1] :]
        block = matrix.times(matrix.transposed_times(new_basis, num_columns))
        subspace = np.hstack([subspace, new_basis])
        gram_products = np.hstack([gram_products, block])
        eigvals, eigvecs = np.linalg.eigh(subspace.T @ gram_products)
        tolerance = _SVD_TOLERANCE * eigvals[-1]
        top_idx = np.flatnonzero(eigvals > tolerance)[::-1][:num_components]
        eigvals = eigvals[top_idx]
        eigvecs = eigvecs[:, top_idx]
        scaled_left_vectors[:, : len(top_idx)] = subspace @ eigvecs / np.sqrt(eigvals)
        if (
            np.linalg.norm(
                gram_products @ eigvecs - subspace @ eigvecs * eigvals, axis=0
            ).max()
            <= tolerance
        ):
            break
    return matrix.transposed_times(scaled_left_vectors, num_columns)


def count_style_terms(texts: pa.StringArray) -> tfidf.SparseRows:
    """Count three kinds of hashed terms per text: words, word shapes and word-shape bigrams.

    A word's shape is the character class of its first, second and last characters. The shape is hashed to a
    different term when the word ends a bigram that already occurred in the same text.
    """
    words = split_words(texts)
    data, offsets = utf8_buffers(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    position_hashes = tfidf.extend_hash(
        1, np.arange(len(data)) - first[offsets_to_segment_ids(offsets)]
    )
    byte_hashes = tfidf.extend_hash(tfidf.extend_hash(position_hashes, data), data)
    word_hashes = tfidf.extend_hash(1, segment_sums(byte_hashes, offsets))
    shape_hashes = 2
    for position in (first, np.minimum(first + 1, last), last):
        shape_hashes = tfidf.extend_hash(
            shape_hashes, _to_character_classes(data[position])
        )
    row_ids = offsets_to_segment_ids(words.offsets)
    shapes = shape_hashes[words.codes]
    bigram_ends = np.flatnonzero(row_ids[1:] == row_ids[:-1]) + 1
    is_repeat = np.zeros(len(row_ids), bool)
    is_repeat[bigram_ends] = duplicate_mask(
        factorize_rows(
            row_ids[bigram_ends], words.codes[bigram_ends - 1], words.codes[bigram_ends]
        )
    )
    keys = [
        tfidf.term_keys(row_ids, word_hashes[words.codes]),
        tfidf.term_keys(row_ids, tfidf.extend_hash(shapes, is_repeat)),
        tfidf.term_keys(
            row_ids[bigram_ends],
            tfidf.extend_hash(shapes[bigram_ends - 1], shapes[bigram_ends]),
        ),
    ]
    return tfidf.count_terms(keys, len(texts))


def _to_character_classes(data: np.ndarray) -> np.ndarray:
    """Map uppercase to ``A``, digits to ``0``, and lowercase or non-ASCII bytes to ``a``. Punctuation is unchanged."""
    class_masks = [
        in_range(data, "A", "Z"),
        in_range(data, "0", "9"),
        in_range(data, "a", "z") | (data >= 0x80),
    ]
    return np.select(class_masks, np.frombuffer(b"A0a", np.uint8), data)


def _tfidf_vectors(texts: pa.StringArray, idf: np.ndarray) -> tfidf.SparseRows:
    """Return L2-normalized TF-IDF vectors for a block of texts."""
    counts = count_style_terms(texts)
    # Square-root TF scaling lets a short low-quality span stand out, in short and long texts alike.
    return tfidf.apply_tfidf(counts._replace(values=np.sqrt(counts.values)), idf)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)
