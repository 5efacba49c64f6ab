"""Exact count metrics over full texts. Each metric takes a block of texts and returns one count per text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farelens.llm.text import (
    in_range,
    is_space,
    is_one_of,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    make_text_udf,
    utf8_buffers,
    with_struct_fields,
    word_start_mask,
)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


def count_words(texts: pa.StringArray) -> np.ndarray:
    """Count whitespace-delimited words."""
    data, offsets = utf8_buffers(texts)
    return segment_sums(word_start_mask(data, offsets), offsets)


def count_word_characters(texts: pa.StringArray) -> np.ndarray:
    """Count code points, excluding ASCII whitespace."""
    data, offsets = utf8_buffers(texts)
    return segment_sums(~is_space(data) & (data & 0xC0 != 0x80), offsets)


def count_symbols(texts: pa.StringArray) -> np.ndarray:
    """Count occurrences of the characters in ``SYMBOLS``."""
    data, offsets = utf8_buffers(texts)
    return segment_sums(is_one_of(data, SYMBOLS), offsets)


def count_uppercase(texts: pa.StringArray) -> np.ndarray:
    """Count uppercase ASCII letters."""
    data, offsets = utf8_buffers(texts)
    return segment_sums(in_range(data, "A", "Z"), offsets)


def count_letters(texts: pa.StringArray) -> np.ndarray:
    """Count ASCII letters, plus all non-ASCII code points so that non-Latin scripts aren't penalized."""
    data, offsets = utf8_buffers(texts)
    return segment_sums(in_range(data | 0x20, "a", "z") | (data >= 0xC0), offsets)


def count_lines(texts: pa.StringArray) -> np.ndarray:
    """Count non-blank lines, splitting on line feeds."""
    lines = pc.split_pattern(texts, "\n")
    return segment_sums(_has_word(lines.values), lines.offsets.to_numpy())


def count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    codes = lines.values.dictionary_encode().indices.to_numpy()
    return segment_sums(
        duplicate_mask(factorize_rows(offsets_to_segment_ids(offsets), codes))
        & _has_word(lines.values),
        offsets,
    )


def count_repeated_words(texts: pa.StringArray) -> np.ndarray:
    """Count words covered by n-grams (n = ``WINDOW_WORDS``) that repeat within a text, including first occurrences."""
    words = split_words(texts)
    row_ids = offsets_to_segment_ids(words.offsets)
    lookahead = WINDOW_WORDS - 1
    starts = np.flatnonzero(row_ids[lookahead:] == row_ids[:-lookahead])
    ngram_codes = factorize_rows(
        row_ids[starts], *(words.codes[shift:][starts] for shift in range(WINDOW_WORDS))
    )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(row_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return segment_sums(is_covered, words.offsets)


def count_consecutive_repeats(texts: pa.StringArray) -> np.ndarray:
    """Count words that are identical to the previous word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    is_repeat = pc.binary_length(words).to_numpy() > 0
    is_repeat[1:] &= pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat[offsets[:-1]] = False
    return segment_sums(is_repeat, offsets)


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign each distinct row of the 32-bit ``columns`` a zero-based code, in order of first appearance."""
    matrix = np.column_stack(columns).astype(np.int32, copy=False)
    rows = pa.Array.from_buffers(
        pa.binary(4 * len(columns)),
        len(matrix),
        [None, pa.py_buffer(matrix.reshape(-1))],
    )
    return rows.dictionary_encode().indices.to_numpy()


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the duplicates in :func:`factorize_rows` codes, excluding first occurrences."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _has_word(lines: pa.StringArray) -> np.ndarray:
    return (pc.binary_length(lines).to_numpy() > 0) & ~pc.ascii_is_space(
        lines
    ).to_numpy(zero_copy_only=False)


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (0 for null texts)."""
    metrics = {
        "n_words": count_words,
        "word_chars": count_word_characters,
        "n_symbols": count_symbols,
        "n_dup_lines": count_duplicate_lines,
        "n_repeat_words": count_repeated_words,
    }
    schema = pa.struct(dict.fromkeys(metrics, pa.int64()))
    metrics_udf = make_text_udf(
        lambda texts: {name: count_fn(texts) for name, count_fn in metrics.items()},
        schema,
    )
    return with_struct_fields(docs, metrics_udf(text_column), schema)
