"""Byte-pair encoding via a lookup table of distinct words, and decoding via a vocabulary table.

A corpus has far fewer distinct words than total words, so each is encoded once and its ids are joined back to
every occurrence. Word frequencies are heavily skewed, so the lookup table is split in two:

- *Common* words are limited in number and length. Their table is broadcast and joined map-side.
- All other words are *rare* and go through a shuffle join, which is salted for those too long to be common.
  Until then, each document is held as a *template* (the ``outline`` column): a compressed list of its words'
  indices in the common table, with a placeholder for each rare word.

The choice of common words affects performance only, never the resulting ids.

Encoding and decoding in one stage need two Python workers per core, and those workers outlive the stage. To limit
memory use, only tasks that encode words receive the tokenizer, and every task releases freed memory to the OS.
"""

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    lit,
    octet_length,
    posexplode,
    shiftrightunsigned,
    split,
    struct,
    substring_index,
    xxhash64,
)

from farelens.config import InputError
from farelens.llm.sampling import sample_texts
from farelens.llm.text import (
    BLOCK_BYTES,
    iter_blocks,
    columns_except,
    lengths_to_offsets,
    segment_sums,
    slice_by_bytes,
    utf8_buffers,
    sanitize_utf8,
)
from farelens.llm.tokenizer import (
    Encoder,
    WordSplitter,
    load_encoder,
    find_indices,
    broadcast_encoder,
)
from farelens.operators.joins import MAX_BROADCAST_ROWS
from farelens.sources.workspace import stage_as_parquet

_MAX_COMMON_WORD_BYTES = 40
_SALT_BITS = 10
_PLACEHOLDER = -1

# Splitting a block uses about 20x its size in memory, but each block also costs a scan of the common words.
_SPLIT_BYTES = 1 << 20

# Maximum varint length in bytes. Enough to index more common words than could ever be broadcast.
_MAX_DIGITS = 4

_Value = TypeVar("_Value")


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = 500_000,
    sample_rows: int = 30_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching the tokenizer's output without special tokens.

    The tokenizer must drop whitespace between words. The ``common_words`` most frequent short words in a sample of
    about ``sample_rows`` documents are broadcast. A null or empty text yields no ids. Null document ids and
    duplicate ids or rows are supported: every input row produces one output row.
    """
    encoder = load_encoder(tokenizer_path)
    if not encoder.by_word:
        raise InputError(
            f"{tokenizer_path} doesn't encode words independently of the white space around them"
        )
    spark = docs.sparkSession
    id_dtype = np.min_scalar_type(max(encoder.tokenizer.get_vocab().values()))
    encode_words = _make_word_encoder(
        broadcast_encoder(spark, tokenizer_path), id_dtype
    )
    top_words = _frequent_words(
        sample_texts(docs, text_column, sample_rows), encoder.split, common_words
    )
    # Templates compress best when the most frequent words have the lowest indices.
    common_table = (
        top_words.withColumn("ids", encode_words("word"))
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    get_common_words, get_common_ids = (
        _broadcast_per_task(spark, common_table[name].combine_chunks())
        for name in ("word", "ids")
    )

    templates = docs.select(
        col(id_column), _build_template(text_column, encoder.split, get_common_words)
    ).toDF("doc_id", "outline")
    # All consumers of the templates reuse this shuffle, so texts are split only once.
    keyed_templates = _with_row_keys(templates).repartition("key")
    rare_word_array = split(
        substring_index(col("outline").cast("string"), "\n", 1), " "
    )
    rare_words = keyed_templates.select(
        "key", posexplode(rare_word_array).alias("gap", "word")
    ).filter("word != ''")
    rare_ids = (
        _encode_rare_words(rare_words, encode_words)
        # A document's rare words are spread across all tasks, so map-side partial aggregation wouldn't help.
        .repartition("key")
        .groupBy("key")
        .agg(expr("sort_array(collect_list(struct(gap, ids))).ids AS fillings"))
    )
    joined = keyed_templates.join(rare_ids, "key", "left")
    return joined.select(
        "key.doc_id", _fill_template(get_common_ids, id_dtype).alias("ids")
    )


def decode(
    encoded: DataFrame, tokenizer_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Replace each row's ids with ``text``: the token pieces, including special tokens, joined by spaces.

    This matches the library's output for a tokenizer without a decoder; tokenizers with one are rejected. Null and
    out-of-vocabulary ids are skipped, and a null or empty list yields an empty string.
    """
    other_columns = columns_except(encoded, ids_column, "text")
    rows = encoded.select(
        struct(*other_columns, col(ids_column).alias("text")),
        array_distinct(ids_column),
    )
    schema = encoded.select(*other_columns, lit("").alias("text")).schema.toNullable()
    # The broadcast join keeps each row's distinct ids contiguous and ordered. Only the last carries the row struct.
    return (
        rows.toDF("row", "used")
        .selectExpr("row", "size(used) AS count", "posexplode_outer(used) AS (at, id)")
        .join(
            broadcast(_build_vocab_table(encoded.sparkSession, tokenizer_path)),
            "id",
            "left",
        )
        .selectExpr(
            "id", "piece", "CASE WHEN at IS NULL OR at = count - 1 THEN row END AS row"
        )
        .mapInArrow(
            lambda batches: _iter_then_release_memory(_map_ids_to_pieces(batches)),
            schema,
        )
    )


def _broadcast_per_task(
    spark: SparkSession, column: pa.Array
) -> Callable[[], pa.Array]:
    """Broadcast a compressed column that each task deserializes lazily and drops on completion."""
    compressed = spark.sparkContext.broadcast(zstandard.compress(pickle.dumps(column)))
    cache = []

    def get_column() -> pa.Array:
        if not cache:
            cache.append(pickle.loads(zstandard.decompress(compressed.value)))
        return cache[0]

    return get_column


def _release_memory() -> None:
    """Release freed memory to the OS from Arrow's pool and from the C heap used by numpy and the tokenizer."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _iter_then_release_memory(results: Iterator[_Value]) -> Iterator[_Value]:
    yield from results
    _release_memory()


def _with_row_keys(templates: DataFrame) -> DataFrame:
    """Assign each template a unique ``key``, kept small because it is shuffled with every rare word.

    The key includes a row number only if there are duplicate document ids. In that case the rows are staged as
    Parquet so the numbers stay stable across retries.
    """
    if templates.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return templates.selectExpr("struct(doc_id) AS key", "outline")
    numbered = templates.selectExpr(
        "struct(doc_id, monotonically_increasing_id() AS number) AS key", "outline"
    )
    return stage_as_parquet(numbered, "outlines")


def _encode_rare_words(
    rare_words: DataFrame, encode_words: Callable[[str], Column]
) -> DataFrame:
    """Return the ``ids`` for each rare word occurrence (``key``, ``gap``), encoding each distinct word once.

    A long word, such as a link in a footer, can appear in any fraction of the documents, so the join key is salted
    for long words to avoid skew.
    """
    is_long = octet_length("word") > _MAX_COMMON_WORD_BYTES
    short_words = rare_words.filter(~is_long)
    short_lookup = (
        short_words.select("word").distinct().withColumn("ids", encode_words("word"))
    )
    # Avoid modulo: its result is nullable, so Spark would infer a not-null filter that prevents shuffle reuse.
    long_words = rare_words.filter(is_long).withColumn(
        "salt", shiftrightunsigned(xxhash64("key"), 64 - _SALT_BITS)
    )
    long_lookup = (
        long_words.groupBy("word")
        .agg(expr("collect_set(salt) AS salts"))
        .withColumn("ids", encode_words("word"))
        .selectExpr("word", "ids", "explode(salts) AS salt")
    )
    long_encoded = long_words.join(long_lookup, ["word", "salt"]).drop("salt")
    return short_words.join(short_lookup, "word").unionByName(long_encoded).drop("word")


def _frequent_words(texts: DataFrame, splitter: WordSplitter, limit: int) -> DataFrame:
    """Return the most frequent short words, with their occurrence counts in ``uses``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(splitter, iter_blocks(batch["text"], _SPLIT_BYTES)):
                yield pa.record_batch(
                    {"word": words.vocabulary, "uses": np.bincount(words.codes)}
                )

    return (
        texts.mapInArrow(
            lambda batches: _iter_then_release_memory(count_words(batches)),
            "word string, uses long",
        )
        .filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
        .groupBy("word")
        .agg(expr("sum(uses) AS uses"))
        .orderBy(desc("uses"), octet_length("word"), "word")
        .limit(limit)
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
    )


def _make_word_encoder(
    get_encoder: Callable[[], Encoder], id_dtype: np.dtype
) -> Callable[[str], Column]:
    """Build a UDF that encodes words to binary token ids, which are half the size of an array in a shuffle."""

    @arrow_udf("binary")
    def encode_words(words: pa.Array) -> pa.Array:
        ids = get_encoder().encode_each(words)
        _release_memory()
        buffers = (
            ids.offsets.to_numpy() * id_dtype.itemsize,
            ids.values.to_numpy().astype(id_dtype),
        )
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )

    return encode_words


def _build_template(
    text_column: str, splitter: WordSplitter, get_common_words: Callable[[], pa.Array]
) -> Column:
    """Build each text's template: a line of rare words, then the compressed common-word indices and placeholders."""

    def build_block(texts: pa.StringArray) -> pa.BinaryArray:
        words = splitter(texts)
        compressor = zstandard.ZstdCompressor(level=1)
        indices = find_indices(get_common_words(), words.vocabulary).astype(np.int32)[
            words.codes
        ]
        rare_offsets = lengths_to_offsets(
            segment_sums(indices == _PLACEHOLDER, words.offsets)
        )
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, words.vocabulary.take(words.codes[indices == _PLACEHOLDER])
        )
        headers = pc.binary_join(rare_words, " ").cast(pa.binary()).to_pylist()
        varints, varint_offsets = _encode_varints(indices - _PLACEHOLDER)
        payloads = np.split(varints, varint_offsets[words.offsets[1:-1]])
        templates = [
            header + b"\n" + compressor.compress(payload.tobytes())
            for header, payload in zip(headers, payloads)
        ]
        return pa.array(templates, pa.binary())

    @arrow_udf("binary")
    def build_templates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_then_release_memory(
            pa.concat_arrays([*map(build_block, iter_blocks(texts, _SPLIT_BYTES))])
            for texts in batches
        )

    return build_templates(sanitize_utf8(text_column))


def _fill_template(
    get_common_ids: Callable[[], pa.Array], id_dtype: np.dtype
) -> Column:
    """Expand the template in ``outline`` to token ids, replacing placeholders with the ids in ``fillings``."""

    def fill_block(templates: pa.Array, rare_ids: pa.Array) -> pa.ListArray:
        decompress = zstandard.ZstdDecompressor().decompress
        payloads = [
            decompress(template.partition(b"\n")[2])
            for template in templates.to_pylist()
        ]
        values, starts = _decode_varints(b"".join(payloads))
        indices = values + _PLACEHOLDER
        flat_rare_ids = rare_ids.flatten()
        indices[indices == _PLACEHOLDER] = len(get_common_ids()) + np.arange(
            len(flat_rare_ids)
        )
        data, word_offsets = utf8_buffers(
            pa.concat_arrays([get_common_ids(), flat_rare_ids])
            .cast(pa.binary())
            .take(indices)
        )
        doc_offsets = (
            word_offsets[
                np.searchsorted(
                    starts, lengths_to_offsets([len(payload) for payload in payloads])
                )
            ]
            // id_dtype.itemsize
        )
        return pa.ListArray.from_arrays(
            doc_offsets, data.view(id_dtype).astype(np.int32)
        )

    @arrow_udf("array<int>")
    def fill_templates(templates: pa.Array, rare_ids: pa.Array) -> pa.Array:
        blocks = slice_by_bytes(pc.binary_length(templates).to_numpy(), BLOCK_BYTES)
        ids = pa.concat_arrays(
            [fill_block(templates[block], rare_ids[block]) for block in blocks]
        )
        _release_memory()
        return ids

    return fill_templates("outline", "fillings")


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return little-endian base-128 varints and their offsets. The high bit marks the first byte of each value."""
    offsets = lengths_to_offsets(
        1 + sum(values >= 128**byte_index for byte_index in range(1, _MAX_DIGITS))
    )
    buffer = np.zeros(offsets[-1] + _MAX_DIGITS, np.uint8)
    # Write high-order bytes first: a short value's leading zeros overlap later values and are then overwritten.
    for byte_index in reversed(range(_MAX_DIGITS)):
        buffer[byte_index:][offsets[:-1]] = (values >> 7 * byte_index) & 127 | (
            0 if byte_index else 128
        )
    return buffer[: offsets[-1]], offsets


def _decode_varints(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode bytes from :func:`_encode_varints`, returning the values and their start offsets."""
    buffer = np.frombuffer(data + b"\x80", np.uint8)
    offsets = np.flatnonzero(buffer >= 128)
    starts, lengths = offsets[:-1], np.diff(offsets)
    values = (buffer[starts] & 127).astype(np.int32)
    for byte_index in range(1, _MAX_DIGITS):
        incomplete = np.flatnonzero(lengths > byte_index)
        values[incomplete] |= (
            buffer[starts[incomplete] + byte_index].astype(np.int32) << 7 * byte_index
        )
    return values, starts


def _build_vocab_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Build a lookup table from token ``id`` to ``piece`` that is small enough to broadcast."""
    tokenizer = load_encoder(tokenizer_path).tokenizer
    if tokenizer.decoder is not None:
        raise InputError(
            f"{tokenizer_path} has a decoder, so its texts are not its pieces in a row"
        )
    vocabulary = tokenizer.get_vocab()
    if len(vocabulary) > MAX_BROADCAST_ROWS:
        raise InputError(f"{tokenizer_path} has more than {MAX_BROADCAST_ROWS} pieces")
    return spark.createDataFrame(
        pa.table(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
        )
    )


def _map_ids_to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild each row's text by replacing its token ids with the pieces from the vocabulary join."""
    _release_memory()
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        row_ends = pc.indices_nonzero(batch["row"].is_valid())
        if len(row_ends) == 0:
            continue
        lookup = pa.concat_batches(buffered)
        rows = pa.RecordBatch.from_struct_array(batch["row"].take(row_ends))
        pieces = lookup["piece"].take(
            pc.index_in(rows["text"].flatten(), value_set=lookup["id"])
        )
        offsets = lengths_to_offsets(
            rows["text"].value_lengths().fill_null(0).to_numpy()
        )
        null_indices = pc.indices_nonzero(pieces.is_null()).to_numpy()
        row_pieces = pa.ListArray.from_arrays(
            offsets - np.searchsorted(null_indices, offsets), pieces.drop_null()
        )
        yield rows.drop_columns("text").append_column(
            "text", pc.binary_join(row_pieces, " ")
        )
        buffered = [batch[row_ends[-1].as_py() + 1 :]]
