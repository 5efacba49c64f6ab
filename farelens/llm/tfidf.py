"""Sparse TF-IDF vectors over hashed terms, with document frequencies counted over a whole corpus."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelens.llm.text import (
    iter_blocks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    sanitize_utf8,
)

TERM_BITS = 18
NUM_TERMS = 1 << TERM_BITS

# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A CSR matrix with ``NUM_TERMS`` columns. Row ``i`` spans entries ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per term, one column at a time to limit memory use."""
        return np.column_stack(
            [
                segment_sums(column[self.terms] * self.values, self.offsets)
                for column in dense.T
            ]
        )

    def transposed_times(self, dense: np.ndarray, num_terms: int) -> np.ndarray:
        """Multiply the transpose, which has ``num_terms`` rows, by a dense matrix with one row per sparse row."""
        row_ids = offsets_to_segment_ids(self.offsets)
        product = np.empty((num_terms, dense.shape[1]), order="F")
        for i, column in enumerate(dense.T):
            product[:, i] = np.bincount(
                self.terms, column[row_ids] * self.values, num_terms
            )
        return product

    def over(self, terms: np.ndarray) -> "SparseRows":
        """Select the columns for ``terms``, which must be distinct, and reindex them in that order."""
        term_to_column = np.full(NUM_TERMS, -1)
        term_to_column[terms] = np.arange(len(terms))
        columns = term_to_column[self.terms]
        is_selected = columns >= 0
        return SparseRows(
            lengths_to_offsets(is_selected)[self.offsets],
            columns[is_selected],
            self.values[is_selected],
        )


TermCounter = Callable[[pa.StringArray], SparseRows]


def extend_hash(hashes: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
    """Update each sequence's 32-bit hash with its next symbol."""
    return (
        ((hashes >> 15) ^ hashes) + symbols.astype(np.uint32, copy=False)
    ) * _HASH_MULTIPLIER


def term_keys(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack the row index and term hash of each term occurrence in a block into a 32-bit key."""
    return (row_ids.astype(np.uint32, copy=False) << TERM_BITS) | (
        hashes >> (32 - TERM_BITS)
    )


def count_terms(keys: list[np.ndarray], row_count: int) -> SparseRows:
    """Compute per-row term frequencies from arrays of :func:`term_keys`."""
    if row_count > 1 << (32 - TERM_BITS):
        raise ValueError("too many rows for one block")
    sorted_keys = np.sort(np.concatenate(keys))
    is_first = np.ones(len(sorted_keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    run_starts = np.flatnonzero(is_first)
    return _from_keys(
        sorted_keys[run_starts], np.diff(run_starts, append=len(sorted_keys)), row_count
    )


def add_counts(first: SparseRows, second: SparseRows) -> SparseRows:
    """Add two :func:`count_terms` results for the same rows element-wise."""
    keys = [
        (offsets_to_segment_ids(matrix.offsets).astype(np.intp) << TERM_BITS)
        | matrix.terms
        for matrix in (first, second)
    ]
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(inverse, np.concatenate([first.values, second.values])).astype(
        np.int64
    )
    return _from_keys(unique_keys, sums, len(first.offsets) - 1)


def stack(matrices: list[SparseRows]) -> SparseRows:
    """Stack one or more matrices vertically."""
    offsets, terms, values = zip(*matrices)
    lengths = np.concatenate([np.diff(row_offsets) for row_offsets in offsets])
    return SparseRows(
        lengths_to_offsets(lengths), np.concatenate(terms), np.concatenate(values)
    )


def _from_keys(
    sorted_keys: np.ndarray, values: np.ndarray, row_count: int
) -> SparseRows:
    offsets = np.searchsorted(
        sorted_keys >> TERM_BITS, np.arange(row_count + 1, dtype=np.uint32)
    )
    return SparseRows(offsets, (sorted_keys & (NUM_TERMS - 1)).astype(np.intp), values)


def apply_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Convert term counts to L2-normalized TF-IDF vectors."""
    values = counts.values * idf[counts.terms]
    norms = np.sqrt(segment_sums(values * values, counts.offsets))
    return counts._replace(
        values=values / norms[offsets_to_segment_ids(counts.offsets)]
    )


def inverse_document_frequencies(
    docs: DataFrame, text_column: str, term_counter: TermCounter
) -> np.ndarray:
    """Compute each term's smoothed IDF over all rows. Values are at least 1 and highest for unseen terms."""
    doc_count_index = NUM_TERMS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            doc_counts[doc_count_index] += len(batch)
            for block in iter_blocks(batch["text"]):
                np.add.at(doc_counts, term_counter(block).terms, 1)
        seen_terms = np.flatnonzero(doc_counts)
        yield pa.record_batch({"term": seen_terms, "holders": doc_counts[seen_terms]})

    totals = (
        docs.select(sanitize_utf8(text_column).alias("text"))
        .mapInArrow(count_partition, "term long, holders long")
        .groupBy("term")
        .agg(expr("sum(holders) AS holders"))
        .toArrow()
    )
    doc_frequencies = np.zeros(NUM_TERMS + 1)
    doc_frequencies[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return 1 + np.log(
        (1 + doc_frequencies[doc_count_index]) / (1 + doc_frequencies[:NUM_TERMS])
    )
