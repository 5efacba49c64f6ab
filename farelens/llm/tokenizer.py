"""A wrapper around the ``tokenizers`` library that broadcasts a tokenizer to executors and caches word encodings."""

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from farelens.llm.text import (
    Words,
    split_at_starts,
    in_range,
    lengths_to_offsets,
    make_text_udf,
    utf8_buffers,
    word_start_mask,
)

TOKEN_IDS = pa.list_(pa.int32())

# Larger than the default block size, to amortize looking up each block's words in a large table.
ENCODER_BLOCK_BYTES = 1 << 21

_MEMO_BYTES = 32 << 20
_STRINGS_PER_CALL = 4096


@dataclass(frozen=True, eq=False)
class WordSplitter:
    """Splits texts at boundaries a tokenizer never merges across. Holds no vocabulary, to save worker memory.

    ``ends_word`` flags the bytes that start a new word after a letter. If ``folds_case`` is set, ASCII letters are
    lowercased in all words that don't match the ``case_matters`` regex.
    """

    ends_word: np.ndarray
    folds_case: bool
    case_matters: str

    def __call__(self, texts: pa.StringArray) -> Words:
        """Split a block into words. "WORD!!" becomes "word" and "!!" if that yields the same token ids."""
        # Arrow would otherwise retain memory from earlier blocks, even while the worker is idle.
        pa.default_memory_pool().release_unused()
        data, offsets = utf8_buffers(texts)
        is_start = word_start_mask(data, offsets)
        is_letter = in_range(data | 0x20, "a", "z")
        candidate_starts = (
            np.flatnonzero(
                is_letter[:-1] & ~is_letter[1:] & in_range(data[1:], "!", "~")
            )
            + 1
        )
        is_start[candidate_starts] |= self.ends_word[data[candidate_starts]]
        words = split_at_starts(data, offsets, is_start)
        if not self.folds_case:
            return words
        preserve_case = pc.match_substring_regex(
            words.vocabulary, self.case_matters, ignore_case=True
        )
        normalized = pc.if_else(
            preserve_case, words.vocabulary, pc.ascii_lower(words.vocabulary)
        ).dictionary_encode()
        return Words(
            normalized.dictionary,
            normalized.indices.to_numpy()[words.codes],
            words.offsets,
        )


class Encoder:
    """Encodes text like the ``tokenizers`` library with special tokens, truncation and padding disabled.

    Many tokenizers drop whitespace and never merge across it, or across the punctuation after a word. For
    those (``by_word``), a text's ids are the concatenated ids of the words from ``split``, so each distinct
    word is encoded only once.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = not set("".join(added_tokens)) & set(string.whitespace) and all(
            self._parts(f"{space}ab{space}cd{space}") == self._parts("ab", "cd")
            for space in string.whitespace
        )
        ends_word = np.zeros(256, bool)
        for char in set(string.punctuation) - set("".join(added_tokens)):
            ends_word[ord(char)] = all(
                self._parts(f"ab{suffix}") == self._parts("ab", suffix)
                for suffix in (char, f"{char}s")
            )
        # Added tokens are case-sensitive, and a combining accent may compose with only the lowercase form of a letter.
        case_sensitive_pattern = "|".join(
            [r"[\x{300}-\x{36F}]", *map(re.escape, added_tokens)]
        )
        self.split = WordSplitter(
            ends_word, self._parts("aAB") == self._parts("aab"), case_sensitive_pattern
        )
        self._seen_words = pa.array([], pa.string())
        self._seen_ids = pa.array([], TOKEN_IDS)

    def encode_each(self, strings: pa.StringArray) -> pa.ListArray:
        """Encode each string directly with the tokenizer, bypassing the cache."""
        chunks = [pa.array([], TOKEN_IDS)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], TOKEN_IDS))
        return pa.concat_arrays(chunks)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text in a block, using a size-bounded cache for previously seen words."""
        if not self.by_word:
            return self.encode_each(texts)
        while self._seen_words.nbytes + self._seen_ids.nbytes > _MEMO_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._seen_words) // 2
            self._seen_words, self._seen_ids = (
                self._seen_words[:half],
                self._seen_ids[:half],
            )
        words = self.split(texts)
        cache_indices = find_indices(self._seen_words, words.vocabulary)
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._seen_words) + np.arange(
            len(uncached_words)
        )
        self._seen_words = pa.concat_arrays([self._seen_words, uncached_words])
        self._seen_ids = pa.concat_arrays(
            [self._seen_ids, self.encode_each(uncached_words)]
        )
        return concatenate_lists(
            self._seen_ids.take(cache_indices).take(words.codes), words.offsets
        )

    def _parts(self, *texts: str) -> list[str]:
        """Normalize and pre-tokenize the texts, returning a flat list of the inputs to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = [
            text if normalizer is None else normalizer.normalize_str(text)
            for text in texts
        ]
        return (
            normalized
            if pre_tokenizer is None
            else [
                part
                for text in normalized
                for part, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
        )


def find_indices(table: pa.StringArray, keys: pa.StringArray) -> np.ndarray:
    """Return the index in ``table`` of each of the distinct ``keys``, or -1 if missing. Only ``keys`` is hashed."""
    key_indices = pc.index_in(table, value_set=keys).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(key_indices >= 0)
    table_indices = np.full(len(keys), -1)
    table_indices[key_indices[matched_rows]] = matched_rows
    return table_indices


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment defined by ``offsets``, preserving order."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a local tokenizer file for use in the current process."""
    return Encoder(Path(path).read_text("utf-8"))


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file and return a function that gets the worker process's singleton encoder."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's cache persists too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder


def bytes_per_id(tokenizer_path: str) -> int:
    """Return the number of bytes (2 or 4) needed to store any of the tokenizer's ids."""
    return (
        2
        if max(load_encoder(tokenizer_path).tokenizer.get_vocab().values()) < 1 << 16
        else 4
    )


def tokenize_to_bytes(
    spark: SparkSession, tokenizer_path: str, width: int, text: Column | str = "text"
) -> Column:
    """Tokenize text into little-endian ids of ``width`` bytes (see :func:`bytes_per_id`). Null text yields no ids."""
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode(texts: pa.StringArray) -> dict:
        ids = get_encoder().encode(texts)
        values = ids.flatten().to_numpy().astype(f"<u{width}")
        return {
            "ids": [
                values[a:b].tobytes()
                for a, b in pairwise(lengths_to_offsets(ids.value_lengths().to_numpy()))
            ]
        }

    return make_text_udf(encode, pa.struct({"ids": pa.binary()}), ENCODER_BLOCK_BYTES)(
        text
    )["ids"]


def unpack_token_ids(ids: Column | str, width: int) -> Column:
    """Unpack a binary column from :func:`tokenize_to_bytes` into arrays of token ids."""

    @arrow_udf("array<int>")
    def unpack(packed_ids: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(packed_ids.to_pylist()), f"<u{width}").astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(pc.binary_length(packed_ids).to_numpy() // width), values
        )

    return unpack(ids)
