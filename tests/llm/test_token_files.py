"""Round-trip tests for bit packing and token files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farelens.llm import bit_packing, queries, token_files
from tests.builders import values
from tests.llm.corpus import make_prose, table


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_round_trip_as_packed_little_endian_integer(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1)
    block = bit_packing.pack(ids, bits)
    assert block == sum(
        int(id_) << bits * index for index, id_ in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert list(bit_packing.unpack(block, bits, len(ids))) == list(ids)


def test_bit_width_is_minimal_and_out_of_range_ids_are_rejected():
    assert [
        bit_packing.required_bit_width(max_id)
        for max_id in (0, 1, 2, 31_999, 49_407, 65_536)
    ] == [1, 1, 2, 15, 16, 17]
    for invalid_id in (-1, 8):
        with pytest.raises(ValueError, match="3 bits"):
            bit_packing.pack(np.array([invalid_id]), 3)


def test_reads_any_range_across_variable_length_blocks():
    stream = pa.BufferOutputStream()
    ids = np.arange(30) * 61
    writer = bit_packing.PackedWriter(stream, bits=11, block_ids=7)
    for chunk in np.split(ids, [3, 3, 20]):
        writer.append(chunk)
    writer.finish()
    content = stream.getvalue()
    reader = bit_packing.PackedReader(pa.BufferReader(content))
    assert all(
        list(reader.read(start, end)) == list(ids[start:end])
        for end in range(31)
        for start in range(end + 1)
    )
    with pytest.raises(IndexError):
        reader.read(0, 31)
    with pytest.raises(ValueError, match="not a complete file"):
        bit_packing.PackedReader(pa.BufferReader(content[:-1]))


def test_store_token_ids_matches_reference_tokenizer(
    spark, corpus, corpus_dir, tokenizer
):
    expected, offset = [], 0
    for doc in corpus:
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert sorted(values(queries.store_token_ids(spark, corpus_dir))) == expected


def test_handles_null_ids_duplicate_rows_and_orphan_files(
    spark, tmp_path, tokenizer, tokenizer_path
):
    docs_df = table(spark, [(7, "b"), (None, "a"), (7, "b"), (-3, None)])
    token_files.write_token_files(
        docs_df, str(tmp_path / "a corpus"), tokenizer_path, end_id=1
    )
    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "a corpus" / "ids" / "00000000-lost.bits").write_bytes(b"\xff" * 9)
    a_id, b_id = tokenizer.encode("a b").ids
    stored_df = token_files.read_token_files(spark, str(tmp_path / "a corpus"))
    assert values(stored_df.orderBy("start")) == [
        (None, 0, [a_id, 1]),
        (-3, 2, [1]),
        (7, 3, [b_id, 1]),
        (7, 5, [b_id, 1]),
    ]


def test_reads_filtered_documents_with_whitespace_preserving_tokenizer(
    spark, tmp_path, tokenizer_path
):
    path = str(Path(tokenizer_path).with_name("byte_bpe_50k.json"))
    texts = [make_prose(30, seed) for seed in range(12)]
    token_files.write_token_files(
        table(spark, enumerate(texts)), str(tmp_path), path, end_id=70_000, block_ids=16
    )
    filtered_df = token_files.read_token_files(
        spark, str(tmp_path), "doc_id IN (3, 5, 6)"
    )
    encode = Tokenizer.from_file(path).encode
    assert dict(values(filtered_df, "doc_id", "ids")) == {
        i: [*encode(texts[i]).ids, 70_000] for i in (3, 5, 6)
    }
    assert {
        bit_packing.PackedReader(pa.OSFile(str(file))).bits
        for file in (tmp_path / "ids").iterdir()
    } == {17}
