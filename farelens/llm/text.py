"""Vectorized text utilities for Spark tasks: size-limited blocks, UTF-8 buffers, word splitting and Arrow UDFs.

Words are delimited by ASCII whitespace. Null texts are treated as empty strings.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 1 << 19

# Per-row overhead added to the text size, which limits the row count in blocks of very short texts.
_ROW_BYTES = 256


class Words(NamedTuple):
    """Dictionary-encoded words of a block. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def slice_by_bytes(row_bytes: np.ndarray, block_bytes: int) -> list[slice]:
    """Split rows into contiguous slices, each exceeding ``block_bytes`` by at most one row."""
    splits = (
        np.flatnonzero(np.diff(np.cumsum(row_bytes + _ROW_BYTES) // block_bytes)) + 1
    )
    return [
        slice(start, stop) for start, stop in pairwise([0, *splits, len(row_bytes)])
    ]


def iter_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive blocks of about ``block_bytes`` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("").cast(pa.string())
    return (
        texts[row_slice]
        for row_slice in slice_by_bytes(pc.binary_length(texts).to_numpy(), block_bytes)
    )


def utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets that delimit each text."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between ASCII characters ``first`` and ``last``, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


def is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of ASCII ``characters``."""
    return np.logical_or.reduce([data == ord(character) for character in characters])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of each word."""
    space_mask = is_space(data)
    follows_boundary = np.concatenate([[True], space_mask])
    follows_boundary[offsets] = True
    return follows_boundary[:-1] & ~space_mask


def split_at_starts(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> Words:
    """Split bytes into words at the positions in ``start_mask``, which must include :func:`word_start_mask`."""
    in_word = ~is_space(data)
    word_bytes = data[in_word]
    word_offsets = np.append(
        np.flatnonzero(start_mask[in_word]), len(word_bytes)
    ).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(segment_sums(start_mask, offsets)),
    )


def split_words(texts: pa.StringArray) -> Words:
    """Split a block of texts into dictionary-encoded words."""
    data, offsets = utf8_buffers(texts)
    return split_at_starts(data, offsets, word_start_mask(data, offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to 0."""
    dtype = np.result_type(values, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def make_text_udf(
    kernel: Callable[[pa.StringArray], Mapping[str, object]],
    schema: pa.StructType,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build a struct-returning Arrow UDF from ``kernel``, which maps a block of texts to one array per field."""

    def apply_kernel(block: pa.StringArray) -> pa.StructArray:
        result = kernel(block)
        return pa.StructArray.from_arrays(
            [pa.array(result[field.name], field.type) for field in schema],
            fields=schema,
        )

    @arrow_udf(from_arrow_type(schema))
    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [apply_kernel(block) for block in iter_blocks(texts, block_bytes)]
        )

    return lambda text: process_blocks(sanitize_utf8(text))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences in a text column with the Unicode replacement character."""
    return make_valid_utf8(text)


def with_struct_fields(
    df: DataFrame, struct: Column, schema: pa.StructType
) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same name. Spark evaluates the struct only once."""
    return df.withColumns({name: struct[name] for name in schema.names})


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive), quoted to handle special characters."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]
