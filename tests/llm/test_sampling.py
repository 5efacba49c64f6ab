"""Test that training samples respect row and byte budgets and allocate them fairly."""

from collections import Counter

import pytest

from farelens.llm import sampling
from tests.llm.corpus import make_prose, table

MAX_BYTES = 100_000


def collect_sample(docs_df, balanced: bool, max_rows: int = 1000) -> list[dict]:
    keys = sampling.text_keys(docs_df, "text", label="lang")
    return sampling.collect_labelled_sample(
        docs_df, "text", keys, max_rows, MAX_BYTES, balanced
    ).to_pylist()


@pytest.mark.parametrize("balanced", [True, False])
def test_long_texts_do_not_displace_short_texts(spark, balanced):
    short_texts = [make_prose(40, seed) for seed in range(100)]
    long_texts = [make_prose(4000, seed)[: MAX_BYTES // 5] for seed in range(100)]
    sampled_texts = [
        row["text"]
        for row in collect_sample(
            table(spark, [(None, text, "aa") for text in short_texts + long_texts]),
            balanced,
        )
    ]
    assert set(short_texts) < set(sampled_texts) <= {*short_texts, *long_texts}
    assert sum(map(len, sampled_texts)) <= MAX_BYTES


def test_byte_budget_is_balanced_across_labels_regardless_of_text_length(spark):
    word_counts = {"long": 1000, "short": 50}
    rows = [
        (None, make_prose(count, seed), label)
        for label, count in word_counts.items()
        for seed in range(300)
    ]
    bytes_by_label = Counter()
    for row in collect_sample(
        table(spark, [*rows, (None, make_prose(20), "rare")]), balanced=True
    ):
        bytes_by_label[row["label"]] += len(row["text"])
    assert bytes_by_label["rare"] > 0
    assert [bytes_by_label["long"], bytes_by_label["short"]] == pytest.approx(
        [MAX_BYTES / 2] * 2, rel=0.15
    )


def test_sample_is_independent_of_duplicates_and_partitioning(spark):
    rows = [(seed, make_prose(20, seed), "aa") for seed in range(200)]
    baseline = collect_sample(table(spark, rows), balanced=False, max_rows=30)
    duplicated_df = table(
        spark, [*rows[::-1], *[rows[0]] * 100, (1, make_prose(9), None)]
    ).repartition(7)
    assert len(baseline) == 30
    assert collect_sample(duplicated_df, balanced=False, max_rows=30) == baseline
