"""Test length bucketing against an exhaustive search, and the batches packed from the buckets."""

from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, size

from farelens import InputError
from farelens.llm import packing, queries
from tests.builders import collect_multiset, values
from tests.llm.corpus import table


@pytest.mark.parametrize("buckets", [1, 2, 4, 12, 20])
def test_bucket_boundaries_minimize_padding(buckets):
    rng = np.random.default_rng(buckets)
    lengths = np.sort(rng.choice(500, 12, replace=False)) + 1
    counts = rng.integers(1, 50, 12)

    def count_padded_tokens(boundaries) -> int:
        return sum(
            count * min(boundary for boundary in boundaries if boundary >= n)
            for n, count in zip(lengths, counts)
        )

    boundaries = packing.optimal_bucket_boundaries(lengths, counts, buckets)
    assert len(set(boundaries)) == min(buckets, 12)
    assert count_padded_tokens(boundaries) == min(
        count_padded_tokens([*splits, lengths[-1]])
        for splits in combinations(lengths, len(boundaries) - 1)
    )


def test_batches_long_empty_null_and_duplicate_documents(spark):
    docs_df = table(
        spark,
        [
            (1, "x" * 19),
            (2, "x" * 16),
            (3, ""),
            (4, None),
            (None, "xx"),
            (5, "xx"),
            (5, "xx"),
        ],
    )
    plan_df = packing.batch_by_length(
        docs_df, F.length("text"), max_length=8, buckets=2, token_budget=16
    )
    # Bucket boundaries (2, 8) and (3, 8) tie at 50 tokens including padding.
    assert collect_multiset(
        plan_df, "doc_id", "part", "first_token", "n_tokens", "bucket", "padded_length"
    ) == {
        **{
            (doc_id, part, 8 * part, 8, 1, 8): 1 for doc_id in (1, 2) for part in (0, 1)
        },
        (1, 2, 16, 3, 1, 8): 1,
        (3, 0, 0, 0, 0, 2): 1,
        (4, 0, 0, 0, 0, 2): 1,
        (None, 0, 0, 2, 0, 2): 1,
        (5, 0, 0, 2, 0, 2): 2,
    }
    assert sorted(values(plan_df, "bucket", "batch_id", "slot")) == [
        *[(0, 0, slot) for slot in range(5)],
        *[(1, batch_id, slot) for batch_id in (1, 2) for slot in (0, 1)],
        (1, 3, 0),
    ]


def test_packed_batches_contain_each_token_once_plus_padding(spark):
    rows = [(i, list(range(i, 3 * i))) for i in range(1, 40)] + [
        (40, list(range(5000)))
    ]
    rows += [
        (None, [7, None]),
        (None, [8]),
        (50, [9] * 20),
        (50, [9] * 20),
        (51, []),
        (52, None),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").withColumn(
        "row", lit("extra")
    )
    actual = Counter()
    for batch in packing.pack_batches(
        encoded_df, pad_id=-1, max_length=16, buckets=3, token_budget=64
    ).collect():
        assert [sequence.slot for sequence in batch.sequences] == list(
            range(len(batch.sequences))
        )
        assert len(batch.sequences) * batch.padded_length <= 64
        for _, doc_id, first_token, n_tokens, ids in batch.sequences:
            assert ids[n_tokens:] == [-1] * (batch.padded_length - n_tokens)
            actual[doc_id, first_token, tuple(ids[:n_tokens])] += 1
    docs = [(doc_id, tuple(ids or ())) for doc_id, ids in rows]
    assert actual == Counter(
        (key, start, ids[start : start + 16])
        for key, ids in docs
        for start in range(0, len(ids) or 1, 16)
    )
    assert packing.pack_batches(encoded_df.limit(0), pad_id=-1).collect() == []


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(InputError, match="budget"):
        packing.batch_by_length(
            table(spark, []), "doc_id", max_length=9, token_budget=8
        )


def test_query_packs_all_tokens_into_full_batches_within_budget(
    spark, corpus, corpus_dir, tokenizer
):
    token_counts = Counter()
    batches = defaultdict(list)
    for row in queries.batch_documents(spark, corpus_dir).collect():
        token_counts[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert token_counts == {
        doc["doc_id"]: len(tokenizer.encode(doc["text"] or "")) + 1 for doc in corpus
    }
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for rows in batches.values():
        (length,) = {row.padded_length for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert max(row.n_tokens for row in rows) <= length <= 65_536 / len(rows)
        partial_batch_counts[length] += len(rows) < 65_536 // length
    assert max(partial_batch_counts.values()) == 1


def test_query_returns_checksum_of_padded_token_ids_per_slot(
    spark, corpus, corpus_dir, tokenizer
):
    token_ids_by_doc = {
        doc["doc_id"]: tokenizer.encode(doc["text"] or "").ids + [queries.END_ID]
        for doc in corpus
    }
    for row in queries.batch_documents(spark, corpus_dir).collect():
        ids = token_ids_by_doc[row.doc_id][
            row.first_token : row.first_token + packing.MAX_LENGTH
        ]
        assert row.ids_crc32 == crc32(
            np.array(ids + [queries.PAD_ID] * (row.padded_length - len(ids)), "<u4")
        )


def test_packed_batches_match_plan_regardless_of_partitioning(spark):
    rows = [(i % 5 or None, [i] * (i % 4 * 7)) for i in range(60)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    options = {"max_length": 16, "buckets": 3, "token_budget": 64}
    packed_df, repartitioned_packed_df = (
        packing.pack_batches(df, -1, **options)
        for df in (encoded_df, encoded_df.repartition(3))
    )
    assert sorted(packed_df.collect()) == sorted(repartitioned_packed_df.collect())
    plan_df = packing.batch_by_length(encoded_df, size("ids"), **options).drop("part")
    assert collect_multiset(
        packed_df.select("*", inline("sequences")), *plan_df.columns
    ) == collect_multiset(plan_df)


def test_checkpointed_token_ids_are_smaller_than_raw_bytes(spark, tmp_path):
    # Synthetic token IDs with a Zipf-like distribution, as in natural language.
    ids = (49_000 ** np.random.default_rng(0).random((400, 1000))).astype("<u2")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    encoded_df = session.createDataFrame(
        [(doc_id, row.tobytes()) for doc_id, row in enumerate(ids)],
        "doc_id long, ids binary",
    )
    packing.pack_batches(encoded_df, pad_id=0, id_bytes=2)
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("*token-lists*/*.parquet"))
        < 0.85 * ids.nbytes
    )
