"""Apply quality rules as a cascade: cheap, selective rules run first, and evaluation stops at the first failure.

Rules are ordered by profiling a sample (Babu et al., "Adaptive ordering of pipelined stream filters", 2004).
The order affects the cost and which of several failed rules is reported, but never which texts are kept.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelens.config import InputError
from farelens.llm import text_measures as measures
from farelens.llm.sampling import sample_texts
from farelens.llm.text import iter_blocks, make_text_udf, with_struct_fields

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_RESULT_TYPE = pa.struct({"kept": pa.bool_(), "rejected_by": pa.string()})
_MAX_RULES = 63
_MIN_SECONDS = 1e-9


class Rule(NamedTuple):
    """A named predicate. ``rejects`` returns one boolean per text in a block and must evaluate each independently."""

    name: str
    rejects: Callable[[pa.StringArray], np.ndarray]


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its cost per text and its rejection rate among texts that pass the earlier rules."""

    rule: Rule
    seconds: float
    rejection: float


def _is_too_short(texts: pa.StringArray) -> np.ndarray:
    return measures.count_words(texts) < MIN_WORDS


def _has_repeated_passages(texts: pa.StringArray) -> np.ndarray:
    return 100 * measures.count_repeated_words(
        texts
    ) > MAX_REPEATED_PERCENT * measures.count_words(texts)


def _has_repeated_lines(texts: pa.StringArray) -> np.ndarray:
    """Flag texts with over 30% duplicate lines. Two duplicates are always allowed, for refrains or headings."""
    return measures.count_duplicate_lines(texts) > np.maximum(
        2, 0.3 * measures.count_lines(texts)
    )


def _has_consecutive_repeats(texts: pa.StringArray) -> np.ndarray:
    """Flag texts in which over a third of the words repeat the previous word."""
    return 3 * measures.count_consecutive_repeats(texts) > measures.count_words(texts)


def _has_too_many_symbols(texts: pa.StringArray) -> np.ndarray:
    """Flag texts with more than one symbol per four words, as in markup, menus and spam."""
    return 4 * measures.count_symbols(texts) > measures.count_words(texts)


def _is_mostly_uppercase(texts: pa.StringArray) -> np.ndarray:
    return 2 * measures.count_uppercase(texts) > measures.count_word_characters(texts)


def _has_too_few_letters(texts: pa.StringArray) -> np.ndarray:
    return 2 * measures.count_letters(texts) < measures.count_word_characters(texts)


def _has_abnormal_word_length(texts: pa.StringArray) -> np.ndarray:
    """Flag texts with a mean word length below 2 or above 20 characters, as in spaced-out letters and encoded data."""
    word_counts = measures.count_words(texts)
    char_counts = measures.count_word_characters(texts)
    return (char_counts < 2 * word_counts) | (char_counts > 20 * word_counts)


PROSE_RULES = (
    Rule("too_short", _is_too_short),
    Rule("repeated_passages", _has_repeated_passages),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("stutter", _has_consecutive_repeats),
    Rule("symbols", _has_too_many_symbols),
    Rule("mostly_capitals", _is_mostly_uppercase),
    Rule("few_letters", _has_too_few_letters),
    Rule("odd_word_length", _has_abnormal_word_length),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    text_column: str = "text",
    sample_rows: int = 5000,
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_rows`` texts on the executors and order them by rejections per unit cost."""
    if not 1 <= len(rules) <= _MAX_RULES:
        raise InputError(f"a cascade takes 1 to {_MAX_RULES} rules")

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in iter_blocks(batch["text"])
        ):
            failure_masks = np.zeros(len(block), np.int64)
            seconds = []
            for bit, rule in enumerate(rules):
                start_time = time.thread_time()
                failure_masks |= rule.rejects(block).astype(np.int64) << bit
                seconds.append((time.thread_time() - start_time) / len(block))
            yield pa.record_batch(
                {"broken": failure_masks, "seconds": pa.repeat(seconds, len(block))}
            )

    profile_rows = (
        sample_texts(docs, text_column, sample_rows)
        .mapInArrow(profile_rules, "broken long, seconds array<double>")
        .groupBy("broken")
        .agg(F.count("*"), *(F.sum(col("seconds")[bit]) for bit in range(len(rules))))
        .collect()
    )
    counts_by_mask = {mask: count for mask, count, *_ in profile_rows}
    total_seconds = sum(
        (np.array(seconds) for _, _, *seconds in profile_rows), np.zeros(len(rules))
    )
    return order_rules(
        rules, total_seconds / max(1, sum(counts_by_mask.values())), counts_by_mask
    )


def order_rules(
    rules: Sequence[Rule], seconds: Sequence[float], counts_by_mask: Mapping[int, int]
) -> list[CascadeStep]:
    """Order rules greedily by how many of the remaining texts they reject per second.

    A failure mask has bit ``i`` set if rule ``i`` rejects the text, so texts rejected by an earlier rule don't count
    towards later ones. Ties are broken by lower cost and then by input order.
    """
    steps, pending_bits, remaining = [], list(range(len(rules))), dict(counts_by_mask)
    while pending_bits:
        rejections = {
            bit: sum(count for mask, count in remaining.items() if mask >> bit & 1)
            for bit in pending_bits
        }
        best = min(
            pending_bits,
            key=lambda bit: (
                -rejections[bit] / max(seconds[bit], _MIN_SECONDS),
                seconds[bit],
            ),
        )
        steps.append(
            CascadeStep(
                rules[best],
                float(seconds[best]),
                rejections[best] / max(1, sum(remaining.values())),
            )
        )
        pending_bits.remove(best)
        remaining = {
            mask: count for mask, count in remaining.items() if not mask >> best & 1
        }
    return steps


def evaluate_rules(
    docs: DataFrame, cascade: Sequence[CascadeStep], text_column: str = "text"
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule that the full text fails, or null. Requires no shuffle.

    A null text is treated as empty, which ``PROSE_RULES`` reject as too short. Identical texts get the same result.
    """
    return with_struct_fields(docs, _cascade_result(cascade, text_column), _RESULT_TYPE)


def filter_by_rules(
    docs: DataFrame, cascade: Sequence[CascadeStep], text_column: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, that :func:`evaluate_rules` would mark as kept."""
    return docs.filter(_cascade_result(cascade, text_column)["kept"])


def find_first_failed_rule(
    texts: pa.StringArray, cascade: Sequence[CascadeStep]
) -> np.ndarray:
    """Return the name of the first failed rule for each text in a block, or None. Rejected texts skip later rules."""
    rule_names = np.full(len(texts), None, object)
    remaining_indices = np.arange(len(texts))
    for rule, *_ in cascade:
        if len(texts) and (rejected := rule.rejects(texts)).any():
            rule_names[remaining_indices[rejected]] = rule.name
            texts = texts.filter(~rejected)
            remaining_indices = remaining_indices[~rejected]
    return rule_names


def _cascade_result(cascade: Sequence[CascadeStep], text_column: str) -> Column:
    def evaluate_block(texts: pa.StringArray) -> dict:
        rule_names = pa.array(find_first_failed_rule(texts, cascade), pa.string())
        return {"kept": rule_names.is_null(), "rejected_by": rule_names}

    return make_text_udf(evaluate_block, _RESULT_TYPE)(text_column)
