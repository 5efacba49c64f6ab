"""Test SimHash grouping against an all-pairs comparison of reference fingerprints computed bit by bit."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from farelens import InputError
from farelens.llm import linking, queries, simhash
from farelens.operators import joins
from tests.builders import collect_multiset, values
from tests.llm.corpus import (
    min_component_ids,
    lower_ascii,
    make_prose,
    table,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_group_ids(
    ids: list[int], fingerprints: list[int], max_distance: int = 4
) -> list[int]:
    pairs = combinations(range(len(ids)), 2)
    return min_component_ids(
        ids,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def test_query_matches_brute_force(spark, corpus, corpus_dir):
    ids = [doc["doc_id"] for doc in corpus]
    fingerprints = [reference_simhash(doc["text"]) for doc in corpus]
    expected = list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            reference_group_ids(ids, fingerprints),
        )
    )
    assert sorted(values(queries.group_similar_texts(spark, corpus_dir))) == expected


@pytest.mark.parametrize(
    ("settings", "broadcast_limit"),
    [
        (simhash.SimHash(), 10**6),
        (simhash.SimHash(max_distance=3, segments=8, chunk_rows=40), -1),
    ],
    ids=["broadcast", "chunked and salted"],
)
def test_grouping_is_exact_for_chains_dense_clusters_and_near_misses(
    spark, monkeypatch, settings, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(0)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randint(3, 5))
        )
    fingerprints += [flip_random_bits(fingerprints[7], 2) for _ in range(150)] + [
        fingerprints[8]
    ] * 300
    # These two have the same popcount in every segment but differ in every bit.
    fingerprints += [0x5555555555555555, 0xAAAAAAAAAAAAAAAA]
    ids = rng.sample(range(-500, 5000), len(fingerprints))
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    df = spark.createDataFrame(
        list(zip(ids, signed_fingerprints)), "id long, fingerprint long"
    )
    component_by_id = dict(
        values(simhash.group_fingerprints(df, settings), "id", "component_id")
    )
    assert [component_by_id[id_] for id_ in ids] == reference_group_ids(
        ids, fingerprints, settings.max_distance
    )


@pytest.mark.parametrize("points", [0, 10**7, 10**10])
def test_any_four_segments_are_excluded_by_at_least_one_grid_mask(points):
    masks = simhash.grid_masks(points, simhash.SimHash())
    for segments in combinations(range(32), 4):
        changed_bits = sum(3 << 2 * segment for segment in segments)
        assert any(mask & changed_bits == 0 for mask in masks)


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    edges = [*pairwise(range(300)), *((leaf, 1000) for leaf in range(1000, 3000))]
    components_df = linking.components(
        spark.createDataFrame(edges, "node long, hub long")
    )
    labels = dict(values(components_df, "node", "component"))
    assert (
        len({labels[node] for node in range(300)})
        == len({labels[node] for node in range(1000, 3000)})
        == 1
    )
    assert labels[0] != labels[1000]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    long_text = make_prose(3000, 1)
    short_text_a = make_prose(50, 2)
    short_text_b = make_prose(50, 3)
    expected_rows = [
        (3, long_text.replace("k", "K") + " more"),
        (5, short_text_a),
        (5, short_text_b),
        (7, None),
        (None, make_prose(50, 4)),
    ]
    duplicate_rows = [
        (4, long_text),
        (None, long_text),
        (5, short_text_a),
        (6, short_text_a),
        (8, ""),
        (None, make_prose(50, 4)),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, duplicate_rows + expected_rows)
    )
    assert deduplicated_df.columns == table(spark, []).columns
    assert collect_multiset(deduplicated_df) == collect_multiset(
        table(spark, expected_rows)
    )


def test_groups_include_null_ids_and_duplicate_rows(spark):
    groups_df = simhash.find_near_duplicate_groups(
        table(spark, [(None, "a"), (2, "a"), (2, "a"), (None, "b")])
    )
    assert collect_multiset(groups_df, "doc_id", "component_id") == {
        (None, 2): 1,
        (2, 2): 2,
        (None, None): 1,
    }


def test_rejects_max_distance_too_large_for_segment_count():
    with pytest.raises(InputError, match="segments"):
        simhash.SimHash(max_distance=8, segments=8)
