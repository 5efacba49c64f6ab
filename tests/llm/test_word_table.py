"""Test word-level encoding against full-text encoding by the tokenizers library."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, length, spark_partition_id

from farelens import InputError
from farelens.llm import queries, word_table
from farelens.llm import tokenizer as encoders
from farelens.sources.tables import read_table
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_prose, table

FRAGMENTS = [*"aAJZzé́̌'sS1,.;:!?<|> \t\n Σİ漢", "'re", "<|endoftext|>", "The", "word"]


def test_memoization_preserves_token_ids_for_random_texts(
    tokenizer, tokenizer_path, monkeypatch
):
    monkeypatch.setattr(encoders, "_MEMO_BYTES", 5000)
    encoder = encoders.load_encoder(tokenizer_path)
    rng = random.Random(0)
    assert encoder.by_word
    for _ in range(20):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(500)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            tokenizer.encode(text).ids for text in texts
        ]


@pytest.mark.parametrize("common_words", [0, 40])
def test_token_ids_are_independent_of_common_word_count(
    spark, tokenizer, tokenizer_path, common_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_prose(30, 3)),
        (None, make_prose(30, 4)),
        *[(99, make_prose(30, 5))] * 2,
        (99, "other"),
    ]
    encoded_df = word_table.encode(
        table(spark, rows), tokenizer_path, common_words=common_words
    )
    expected = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    assert sorted(values(encoded_df), key=repr) == sorted(expected, key=repr)


@pytest.fixture
def large_scale(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def max_partition_rows(df) -> int:
    return max(
        values(df.groupBy(spark_partition_id()).agg(count("ids").alias("rows")), "rows")
    )


def test_long_word_in_every_document_does_not_skew_partitions(large_scale):
    rare_words_df = large_scale.range(1000).selectExpr(
        "struct(id) AS key", "0 AS gap", "repeat('=', 72 + id DIV 1000) AS word"
    )
    encoded_df = word_table._encode_rare_words(rare_words_df, lambda word: length(word))
    assert values(encoded_df, "ids") == [72] * 1000
    assert max_partition_rows(encoded_df) < 400


def test_duplicate_rows_do_not_skew_partitions(large_scale, tokenizer, tokenizer_path):
    text = f"{make_prose(30)} {'=' * 72}"
    encoded_df = word_table.encode(
        table(large_scale, [(7, text)] * 1000), tokenizer_path, common_words=5
    )
    assert values(encoded_df) == [(7, tokenizer.encode(text).ids)] * 1000
    assert max_partition_rows(encoded_df) < 400


def test_varints_round_trip_at_byte_boundaries():
    numbers = np.random.default_rng(0).choice(
        [0, 1, 127, 128, 2**14 - 1, 2**14, 2**21, 2**28 - 1], 500
    )
    encoded, offsets = word_table._encode_varints(numbers)
    assert [list(array) for array in word_table._decode_varints(encoded.tobytes())] == [
        list(numbers),
        list(offsets[:-1]),
    ]


def test_decoding_skips_unknown_ids_and_keeps_other_columns(
    spark, tokenizer, tokenizer_path
):
    id_lists = [
        None,
        [],
        [5, 49_407, 600],
        [None, 5, 60_000, 6, -1],
        [60_000],
        [5, 49_407, 600],
    ]
    schema = "id int, row string, text string, ids array<int>"
    df = spark.createDataFrame(
        [(row_id, "x", "y", ids) for row_id, ids in enumerate(id_lists)], schema
    )
    filtered_id_lists = [
        [id_ for id_ in ids or [] if id_ is not None and id_ >= 0] for ids in id_lists
    ]
    assert sorted(values(word_table.decode(df, tokenizer_path))) == [
        (row_id, "x", tokenizer.decode(ids, skip_special_tokens=False))
        for row_id, ids in enumerate(filtered_id_lists)
    ]


def test_rejects_whitespace_preserving_tokenizer(spark, tokenizer_path):
    path = str(Path(tokenizer_path).with_name("byte_bpe_50k.json"))
    with pytest.raises(InputError, match="white space"):
        word_table.encode(table(spark, []), path)
    with pytest.raises(InputError, match="decoder"):
        word_table.decode(spark.createDataFrame([], "ids array<int>"), path)


def test_encode_and_decode_matches_reference_tokenizer(
    spark, corpus, corpus_dir, tokenizer
):
    expected = []
    for doc in corpus:
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(values(queries.encode_and_decode(spark, corpus_dir))) == expected


def test_texts_are_scanned_once_and_never_shuffled(
    spark, corpus_dir, tokenizer_path, capsys
):
    encoded_df = word_table.encode(
        read_table(spark, corpus_dir, "documents"), tokenizer_path, common_words=1000
    )
    encoded_df.collect()
    encoded_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    plan_above_scan, _ = plan.split("FileScan")
    assert "ArrowEvalPython" in plan_above_scan.rpartition("Exchange")[2]
