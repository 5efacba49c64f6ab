"""Language identification by logistic regression on the TF-IDF of character n-grams."""

import unicodedata
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farelens.llm import tfidf
from farelens.llm.ftrl import Ftrl, fit_temperature, softmax
from farelens.llm.sampling import collect_labelled_sample, text_keys
from farelens.llm.text import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    make_text_udf,
    with_struct_fields,
)

UNDETERMINED = "und"

_PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_PREDICTION_WITH_FAMILIARITY = pa.struct(
    [*_PREDICTION, pa.field("is_familiar", pa.bool_())]
)
_CHARACTERS_AT_ONCE = 1 << 20
_TEXTS_PER_BATCH = 64
_CALIBRATION_INTERVAL = 5

# A language's rarest n-grams, up to this fraction of its text, are outliers that may come from foreign quotations.
_OUTLIER_FRACTION = 0.01

# Minimum familiar n-gram ratio: _MIN_FAMILIARITY * expected ratio - _SHORT_TEXT_ALLOWANCE / sqrt(n-gram count).
_MIN_FAMILIARITY = 0.9
_SHORT_TEXT_ALLOWANCE = 1.5


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier. Only the n-grams in ``terms`` have ``weights``, one per entry in ``languages``.

    ``familiar`` is a mask of the n-grams that are common in any training language. ``usual_shares`` holds each
    language's expected ratio of familiar n-grams in unseen text, or 0 if there were too few examples to estimate it.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    temperature: float
    familiar: np.ndarray
    usual_shares: np.ndarray

    def prediction(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely language, ``lang_pred``, and its probability, ``score``."""
        return make_text_udf(self._predict, _PREDICTION)(text)

    def _predict(self, texts: pa.StringArray) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        counts = count_ngrams(texts)
        vectors = tfidf.apply_tfidf(counts, self.idf)
        # All n-grams without a weight share one row of zeros.
        weight_indices = np.full(tfidf.NUM_TERMS, len(self.terms), np.int32)
        weight_indices[self.terms] = np.arange(len(self.terms))
        logits = vectors._replace(terms=weight_indices[vectors.terms]).times(
            np.pad(self.weights, [(0, 1), (0, 0)])
        )
        probs = softmax(logits / self.temperature)
        has_letter = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        familiar_ratios, ngram_totals = _familiar_ngram_ratios(counts, self.familiar)
        thresholds = _MIN_FAMILIARITY * self.usual_shares[probs.argmax(axis=1)]
        return {
            "lang_pred": np.where(
                has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
            ),
            "score": np.where(has_letter, probs.max(axis=1), 0.0),
            "is_familiar": familiar_ratios
            >= thresholds - _SHORT_TEXT_ALLOWANCE / np.sqrt(ngram_totals),
        }


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_rows: int = 4000,
    max_bytes: int = 2_000_000,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Fit a language classifier on the labelled rows whose text contains at least one letter.

    Document frequencies are computed over all those rows. The weights are fitted on a sample of at most ``max_rows``
    distinct texts and ``max_bytes`` bytes, balanced across languages; allow about 200 kB per language. Every fifth
    sampled text of a language is held out to calibrate the temperature and the expected ratio of familiar n-grams.
    """
    labelled_df = docs.filter(
        col(label_column).isNotNull() & col(text_column).rlike(r"\p{L}")
    )
    idf = tfidf.inverse_document_frequencies(labelled_df, text_column, count_ngrams)
    keys = text_keys(labelled_df, text_column, label=label_column)
    texts_by_language: dict[str, list[str]] = {}
    for row in collect_labelled_sample(
        labelled_df, text_column, keys, max_rows, max_bytes, balanced=True
    ).to_pylist():
        texts_by_language.setdefault(str(row["label"]), []).append(row["text"])
    languages = tuple(sorted(texts_by_language))

    training, calibration = [], []
    for label, language in enumerate(languages):
        for position, text in enumerate(texts_by_language[language], start=1):
            split = training if position % _CALIBRATION_INTERVAL else calibration
            split.append((text, label))
    weights = optimiser.fit(_build_batches(training, idf), len(languages))
    calibration_batches = _build_batches(calibration, idf)
    temperature = fit_temperature(
        np.array(
            [
                logits
                for vectors, _ in calibration_batches
                for logits in vectors.times(weights)
            ]
        ),
        np.array([label for _, labels in calibration_batches for label in labels]),
    )
    terms = np.flatnonzero(weights.any(axis=1))
    familiar_mask, expected_ratios = _fit_familiarity(
        training, calibration, len(languages)
    )
    return LanguageModel(
        languages,
        idf,
        terms,
        weights[terms],
        temperature,
        familiar_mask,
        expected_ratios,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only the full text. Requires no shuffle.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model had no
    training data. Ties between languages are broken alphabetically.
    """
    return with_struct_fields(docs, model.prediction(text_column), _PREDICTION)


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that score above ``min_score`` and resemble a training language.

    The default threshold is 4/3 of chance level, capped at 0.5, which keeps texts that mix two known languages and
    drops texts in an unknown script. Texts that are null or have no letters are also dropped. If the model has no
    languages, all rows are kept.

    The score only compares known languages, so an unknown language in the same alphabet can score high. Such texts
    are dropped for having too few familiar n-grams. Texts of only a few words are too short to assess and are kept.
    """
    if not model.languages:
        return docs
    if min_score is None:
        min_score = min(0.5, 4 / 3 / len(model.languages))
    prediction = make_text_udf(model._predict, _PREDICTION_WITH_FAMILIARITY)(
        text_column
    )
    return docs.filter((prediction["score"] > min_score) & prediction["is_familiar"])


def count_ngrams(texts: pa.StringArray) -> tfidf.SparseRows:
    """Count the lowercase character 1- to 3-grams in each word, treating both word boundaries as characters.

    Counting uses about 50 bytes of memory per character, so very long texts are counted in chunks and summed.
    """
    strings = texts.to_pylist()
    # Each text's offsets include its leading space. N-grams that start in a chunk extend two characters past it.
    joined_text = " ".join(["", *strings, " "])
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])

    def count_chunk(start: int) -> tfidf.SparseRows:
        row_ids = offsets_to_segment_ids(
            np.clip(offsets - start, 0, _CHARACTERS_AT_ONCE)
        )
        return tfidf.count_terms(
            _ngram_keys(joined_text[start : start + len(row_ids) + 2], row_ids),
            len(strings),
        )

    return reduce(
        tfidf.add_counts,
        map(count_chunk, range(0, max(1, offsets[-1]), _CHARACTERS_AT_ONCE)),
    )


def _ngram_keys(chunk: str, rows: np.ndarray) -> list[np.ndarray]:
    """Return term keys for the n-grams starting at all but the last two characters, whose row ids are in ``rows``."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.intp)
    lowercase_table = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    normalized = lowercase_table[code_points]
    first = normalized[:-2]
    second = normalized[1:-1]
    third = normalized[2:]
    keys, hashes = [], 1
    for last_chars, in_word in (
        (first, first != 0),
        (second, (first | second) != 0),
        (third, second != 0),
    ):
        hashes = tfidf.extend_hash(hashes, last_chars)
        keys.append(tfidf.term_keys(rows.view(np.uint32), hashes)[in_word])
    return keys


def _fit_familiarity(
    training: list[tuple[str, int]],
    calibration: list[tuple[str, int]],
    num_languages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the model's familiar n-gram mask (``familiar``) and expected ratios (``usual_shares``)."""

    def count_language_ngrams(
        examples: list[tuple[str, int]], language: int
    ) -> tfidf.SparseRows:
        return count_ngrams(
            pa.array([text for text, label in examples if label == language])
        )

    familiar_mask, expected_ratios = np.zeros(tfidf.NUM_TERMS, bool), np.zeros(
        num_languages
    )
    for language in range(num_languages):
        counts = count_language_ngrams(training, language)
        totals = np.bincount(counts.terms, counts.values, tfidf.NUM_TERMS)
        sorted_totals = np.sort(totals)
        familiar_mask |= (
            totals
            >= sorted_totals[
                np.searchsorted(
                    np.cumsum(sorted_totals), _OUTLIER_FRACTION * totals.sum()
                )
            ]
        )
    if labels := sorted({label for _, label in calibration}):
        # A text may mix languages, so use the lowest per-language median for all of them.
        ratios = (
            _familiar_ngram_ratios(
                count_language_ngrams(calibration, label), familiar_mask
            )[0]
            for label in labels
        )
        expected_ratios[labels] = min(map(np.median, ratios))
    return familiar_mask, expected_ratios


def _familiar_ngram_ratios(
    counts: tfidf.SparseRows, familiar_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of familiar n-grams and its total n-gram count, clamped to at least 1."""
    totals = np.maximum(segment_sums(counts.values, counts.offsets), 1)
    return (
        segment_sums(counts.values * familiar_mask[counts.terms], counts.offsets)
        / totals,
        totals,
    )


def _build_batches(
    examples: list[tuple[str, int]], idf: np.ndarray
) -> list[tuple[tfidf.SparseRows, np.ndarray]]:
    order = np.random.default_rng(0).permutation(len(examples))
    batches = []
    for start in range(0, len(order), _TEXTS_PER_BATCH):
        texts, labels = zip(
            *(examples[index] for index in order[start : start + _TEXTS_PER_BATCH])
        )
        batches.append(
            (tfidf.apply_tfidf(count_ngrams(pa.array(texts)), idf), np.array(labels))
        )
    return batches
