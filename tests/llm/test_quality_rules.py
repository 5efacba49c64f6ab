"""Test text metrics against a pure-Python reference, and rule ordering and short-circuiting in the cascade."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from farelens.llm import quality_rules, queries, text_measures
from farelens.llm.quality_rules import PROSE_RULES, Rule, CascadeStep
from farelens.sources.tables import read_table
from tests.builders import collect_multiset, values
from tests.llm.corpus import make_prose, table, split_words

STEPS_IN_DECLARED_ORDER = [CascadeStep(rule, 0, 0) for rule in PROSE_RULES]

# Synthetic low-quality texts, keyed by the first rule each one fails in declared order.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(9),
    "repeated_passages": make_prose(39) + " a b c d e" * 2,
    "repeated_lines": make_prose(36)
    + "".join(f"\nRead more\nitem{n}x" for n in range(20)),
    "stutter": " ".join(f"{word} {word}" for word in make_prose(12).split()),
    "symbols": make_prose(40).replace(" ", " | "),
    "mostly_capitals": make_prose(40).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
    "odd_word_length": " ".join(word * 21 for word in make_prose(12).split()),
}


def reference_text_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_repetition_counts_do_not_cross_text_boundaries():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " ", "é"], k=rng.randrange(30)))
        for _ in range(2000)
    ]
    batch = pa.array(texts)[1:]
    actual = zip(
        text_measures.count_duplicate_lines(batch),
        text_measures.count_repeated_words(batch),
    )
    assert list(actual) == [reference_text_counts(text)[3:] for text in texts[1:]]
    consecutive_repeats = [
        sum(a == b for a, b in pairwise(split_words(text))) for text in texts[1:]
    ]
    assert list(text_measures.count_consecutive_repeats(batch)) == consecutive_repeats


def test_query_counts_match_python_reference(spark, corpus, corpus_dir):
    rows = sorted(values(queries.apply_quality_rules(spark, corpus_dir)))
    assert [row[:6] for row in rows] == [
        (doc["doc_id"], *reference_text_counts(doc["text"])) for doc in corpus
    ]
    for _, num_words, *_, num_repeated, base_failed, kept in rows:
        assert base_failed == (num_words < 10 or 100 * num_repeated > 20 * num_words)
        assert not (base_failed and kept)


def test_each_rule_rejects_its_example_and_thresholds_are_inclusive(spark):
    boundary_texts = [make_prose(10), make_prose(40) + " a b c d e" * 2]
    cases = [
        *LOW_QUALITY_TEXTS.items(),
        ("too_short", None),
        ("too_short", ""),
        *[(None, text) for text in boundary_texts * 2],
    ]
    docs_df = table(spark, [(None, text, rule_name) for rule_name, text in cases])
    actual = values(
        quality_rules.evaluate_rules(docs_df, STEPS_IN_DECLARED_ORDER),
        "lang",
        "rejected_by",
        "kept",
    )
    assert actual == [
        (rule_name, rule_name, rule_name is None) for rule_name, _ in cases
    ]
    assert collect_multiset(
        quality_rules.filter_by_rules(docs_df, STEPS_IN_DECLARED_ORDER[::-1])
    ) == collect_multiset(docs_df.filter("lang IS NULL"))


def test_cascade_skips_already_rejected_texts():
    calls = []

    def make_rejecting_step(word: str) -> CascadeStep:
        def contains_word(texts):
            calls.append(texts.to_pylist())
            return np.array([word in text for text in calls[-1]])

        return CascadeStep(Rule(word, contains_word), 0, 0)

    failed_rules = quality_rules.find_first_failed_rule(
        pa.array(["ab", "b", "a"]),
        [make_rejecting_step("a"), make_rejecting_step("b"), make_rejecting_step("c")],
    )
    assert (list(failed_rules), calls) == (["a", "b", "a"], [["ab", "b", "a"], ["b"]])


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, None) for name in ("dear", "cheap", "twin_of_cheap", "idle")]
    steps = quality_rules.order_rules(
        rules, [10, 1, 2, 1], {0b0001: 50, 0b0110: 20, 0: 30}
    )
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.2),
        ("dear", 50 / 80),
        ("idle", 0),
        ("twin_of_cheap", 0),
    ]


def test_plan_cascade_measures_costs_and_rejection_rates(spark):
    def is_too_short_slow(texts):
        sum(range(3_000_000))
        return text_measures.count_words(texts) < 10

    docs_df = table(spark, [(n, make_prose(5 if n < 10 else 20, n)) for n in range(40)])
    fast_step, slow_step = quality_rules.plan_cascade(
        docs_df, [Rule("slow", is_too_short_slow), PROSE_RULES[0]]
    )
    assert (fast_step.rule.name, fast_step.rejection, slow_step.rejection) == (
        "too_short",
        pytest.approx(0.25),
        0,
    )
    assert 0 < fast_step.seconds < slow_step.seconds


def test_additional_rules_separate_high_and_low_quality_documents(spark, typical_dir):
    result_df = queries.apply_quality_rules(spark, typical_dir).join(
        read_table(spark, typical_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        result_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
