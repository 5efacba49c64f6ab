"""Test language identification on held-out documents, and the FTRL optimiser against the published update rule."""

from collections import Counter
from dataclasses import replace
from math import copysign, exp, sqrt

import numpy as np
import pyarrow as pa
import pytest

from farelens.llm import ftrl, language, queries, tfidf
from farelens.sources.tables import read_table
from tests.builders import collect_multiset, values
from tests.llm.corpus import make_prose, table


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 300, "bb": 30, "cc": 2}
    rows = [
        (None, make_prose(60, seed, lang), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [(1, make_prose(60), None), (2, None, "dd"), (3, "123", "dd")] + [
        rows[0]
    ] * 200
    return language.fit_language_model(table(spark, rows), max_rows=40)


def test_small_sample_model_identifies_rare_languages_and_edge_cases(spark, model):
    mostly_bb = make_prose(50, 1, "aa") + " " + make_prose(150_000, 1, "bb")
    cases = [(make_prose(8, 999, lang), lang) for lang in ("aa", "bb", "cc")] + [
        (mostly_bb, "bb"),
        ("KALOMI!", "aa"),
    ] * 2
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 = 15", "́", "😀")]
    docs_df = table(
        spark, [(doc_id, text, "wrong") for doc_id, (text, _) in enumerate(cases)]
    )
    predictions = values(
        language.identify_language(docs_df, model).orderBy("doc_id"),
        "lang_pred",
        "score",
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [lang for lang, _ in predictions] == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for lang, score in predictions
    )


@pytest.mark.parametrize(("main", "quoted"), [("aa", "bb"), ("bb", "aa")])
def test_predicts_dominant_language_for_mixed_text(spark, model, main, quoted):
    docs_df = table(
        spark, [(1, make_prose(400, 500, main) + make_prose(40, 500, quoted))]
    )
    assert values(language.identify_language(docs_df, model), "lang_pred") == [main]


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    docs_df = table(spark, [(1, make_prose(20)), (2, "漢字かな交じり文"), (3, None)])
    assert collect_multiset(
        language.filter_identified_languages(docs_df, model)
    ) == collect_multiset(docs_df.filter("doc_id = 1"))


@pytest.mark.parametrize("unlearned", ["de", "es"])
def test_filter_drops_unseen_language_in_known_script(spark, typical_dir, unlearned):
    docs_df = read_table(spark, typical_dir, "documents").filter("length(text) > 300")
    model = language.fit_language_model(
        docs_df.filter(~queries.is_held_out() & (docs_df.lang != unlearned))
    )
    input_counts = collect_multiset(docs_df, "lang")
    output_counts = collect_multiset(
        language.filter_identified_languages(docs_df, model), "lang"
    )
    assert output_counts[unlearned] < 0.05 * input_counts.pop(unlearned)
    assert all(
        output_counts[lang] > 0.97 * count for lang, count in input_counts.items()
    )


def test_filter_keeps_mixed_rare_and_short_texts_in_known_languages(spark, model):
    texts = [
        make_prose(200, 900, "aa") + " " + make_prose(200, 900, "bb"),
        make_prose(400, 900, "cc"),
        make_prose(3, 900, "bb"),
    ]
    docs_df = table(spark, enumerate(texts))
    assert collect_multiset(
        language.filter_identified_languages(docs_df, model)
    ) == collect_multiset(docs_df)


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=model.weights * 0)
    result_df = language.identify_language(
        table(spark, [(1, "text")]), zero_weight_model
    )
    assert values(result_df, "lang_pred", "score") == [("aa", pytest.approx(1 / 3))]


def test_model_without_labels_predicts_undetermined_and_keeps_all_rows(spark):
    docs_df = table(spark, [(1, make_prose(20), None)])
    model = language.fit_language_model(docs_df)
    assert values(language.identify_language(docs_df, model), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert language.filter_identified_languages(docs_df, model).count() == 1


def test_held_out_predictions_are_accurate_and_calibrated(spark, typical_dir):
    result_df = queries.identify_languages(spark, typical_dir).join(
        read_table(spark, typical_dir, "documents"), "doc_id"
    )
    is_correct, scores = np.array(
        values(
            result_df.filter("held_out").selectExpr("double(lang_pred = lang)", "score")
        )
    ).T
    assert len(is_correct) > 300
    assert is_correct.mean() > 0.98
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.02)


def test_ngram_counts_and_idf_match_reference(spark):
    texts = ["Abab, ab!", "", "b ÄB 1", "abab"]
    padded_words = [
        [f" {word} " for word in words]
        for words in (["abab", "ab"], [], ["b", "äb"], ["abab"])
    ]
    expected = [
        Counter(
            word[start : start + n]
            for word in words
            for n in (1, 2, 3)
            for start in range(len(word) - n + 1)
        )
        for words in padded_words
    ]
    for ngrams in expected:
        del ngrams[" "]
    counts = language.count_ngrams(pa.array(texts))
    assert [sorted(row) for row in np.split(counts.values, counts.offsets[1:-1])] == [
        sorted(ngrams.values()) for ngrams in expected
    ]
    doc_frequencies = np.array(
        list(Counter(ngram for ngrams in expected for ngram in ngrams).values())
    )
    idf = tfidf.inverse_document_frequencies(
        table(spark, enumerate(texts)), "text", language.count_ngrams
    )
    assert sorted(idf[idf < idf.max()]) == pytest.approx(
        sorted(1 + np.log(5 / (1 + doc_frequencies)))
    )


@pytest.mark.parametrize("characters", [1, 2, 7, 100])
def test_counts_ngrams_across_chunk_boundaries(monkeypatch, characters):
    texts = pa.array(
        [make_prose(30, 1, "cc"), "", "!", "漢字" * 60, "a", make_prose(30, 2, "bb")]
    )
    expected = language.count_ngrams(texts)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", characters)
    assert [list(array) for array in language.count_ngrams(texts)] == [
        list(array) for array in expected
    ]


def test_online_ftrl_matches_published_update_and_zeroes_weak_features():
    optimiser = ftrl.Ftrl(l1=0.3, l2=0.2, learning_rate=0.5, smoothing=1, epochs=1)
    rng = np.random.default_rng(0)
    examples = [
        ({label: 1.0, 3: rng.random(), 4: 0.001}, label)
        for label in rng.integers(0, 3, 60)
    ]
    z, n = Counter(), Counter()

    def reference_weight(key) -> float:
        return (
            0.0
            if abs(z[key]) <= 0.3
            else -(z[key] - copysign(0.3, z[key])) / ((1 + sqrt(n[key])) / 0.5 + 0.2)
        )

    for features, label in examples:
        exp_logits = [
            exp(
                sum(
                    reference_weight((term, class_id)) * x
                    for term, x in features.items()
                )
            )
            for class_id in range(3)
        ]
        for key in [(term, class_id) for term in features for class_id in range(3)]:
            gradient = (
                exp_logits[key[1]] / sum(exp_logits) - (key[1] == label)
            ) * features[key[0]]
            z[key] += gradient - (
                sqrt(n[key] + gradient**2) - sqrt(n[key])
            ) / 0.5 * reference_weight(key)
            n[key] += gradient**2

    batches = [
        (
            tfidf.SparseRows(
                np.array([0, 3]), np.array([*features]), np.array([*features.values()])
            ),
            np.array([label]),
        )
        for features, label in examples
    ]
    weights = optimiser.fit(batches, classes=3)
    assert weights[:5] == pytest.approx(
        np.array(
            [
                [reference_weight((term, class_id)) for class_id in range(3)]
                for term in range(5)
            ]
        )
    )
    assert weights[:3].any() and not weights[4:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert ftrl.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.06)
