"""Test shard assignment against an exhaustive search for the optimal contiguous partitioning."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql.functions import length

from farelens import InputError
from farelens.llm import queries, sharding
from tests.builders import values
from tests.llm.corpus import table


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_max_size(stop: int, num_parts: int) -> int:
        if num_parts == 1:
            return prefix_sums[stop]
        return min(
            max(
                min_max_size(start, num_parts - 1),
                prefix_sums[stop] - prefix_sums[start],
            )
            for start in range(stop + 1)
        )

    return min_max_size(len(sizes), num_shards)


@pytest.mark.parametrize(("shards", "hot_rows"), [(7, 0), (12, 150)])
def test_minimizes_max_shard_size_with_few_probes(spark, shards, hot_rows):
    rng = random.Random(shards)
    rows = [
        (i, rng.randrange(200), int(rng.paretovariate(1.5) * 20)) for i in range(300)
    ]
    rows += [(1000 + i, 77, 30) for i in range(hot_rows)]
    df = spark.createDataFrame(rows, "doc_id long, kin long, bytes long")
    assignments = values(
        sharding.assign_shards(df, shards, "bytes", "kin", probes_per_cut=2).orderBy(
            "shard", "slot"
        )
    )

    assert [row[:3] for row in assignments] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )
    group_bytes = Counter()
    shard_bytes = Counter()
    slots_by_shard = defaultdict(list)
    for _, group_key, size, shard, slot in assignments:
        group_bytes[group_key] += size
        shard_bytes[shard] += size
        slots_by_shard[shard].append(slot)
    assert len(
        {(group_key, shard) for _, group_key, _, shard, _ in assignments}
    ) == len(group_bytes)
    assert max(shard_bytes.values()) == optimal_max_shard_size(
        list(group_bytes.values()), shards
    )
    assert list(slots_by_shard) == list(range(shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    docs_df = table(
        spark, [(2, "b"), (2, "b"), (None, "b"), (5, None), (4, None), (3, "")]
    )
    sharded_df = sharding.assign_shards(docs_df, 5, length("text"), "text")
    assert values(sharded_df.orderBy("shard", "slot"), "doc_id", "shard", "slot") == [
        *[(4, 0, 0), (5, 0, 1)],
        (3, 1, 0),
        *[(None, 2, 0), (2, 2, 1), (2, 2, 2)],
    ]
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert set(values(sharded_df, "size", "group", "row")) == {("extra",) * 3}


def test_shards_are_written_in_slot_order(spark, tmp_path):
    df = spark.range(20).selectExpr("id AS doc_id", "1 AS bytes")
    sharding.write_shards(
        sharding.assign_shards(df, 2, "bytes", "doc_id"), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        doc_id
        for path in files
        for doc_id in values(spark.read.parquet(str(path)), "doc_id")
    ] == list(range(10, 20))


def test_rejects_zero_shards(spark):
    with pytest.raises(InputError):
        sharding.assign_shards(table(spark, []), 0, "doc_id", "text")


def test_query_returns_metadata_for_every_document_and_colocates_duplicates(
    spark, corpus, corpus_dir
):
    rows_by_id = {
        row.doc_id: row for row in queries.shard_documents(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(corpus)
    shards_by_text = defaultdict(set)
    for doc in corpus:
        row, text_bytes = rows_by_id[doc["doc_id"]], (doc["text"] or "").encode()
        assert (row.size, row.law, row.grown_shard) == (
            len(text_bytes) + 16,
            "bytes",
            None,
        )
        assert row.text_crc32 == zlib.crc32(text_bytes)
        shards_by_text[text_bytes].add(row.shard)
    assert all(
        len(shards) == 1 and shards <= set(range(40))
        for shards in shards_by_text.values()
    )
