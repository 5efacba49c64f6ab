"""Detect licence notices and SPDX tags with a single Aho-Corasick pass over each text.

Phrases are matched on words, defined as runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. Matching therefore ignores case, punctuation, line breaks and comment markers inside a notice.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelens.llm.license_expressions import (
    ALL_RIGHTS_RESERVED,
    RESTRICTION_SCORES,
    UNKNOWN,
    LicenseTerms,
    evaluate,
)
from farelens.llm.text import make_text_udf, with_struct_fields

# Maps licence notice phrases to licence labels.
NOTICES = {
    "under the mit license": "mit",
    "under the mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "under the isc license": "isc",
    "mozilla public license v 2": "mpl-2",
    "mozilla public license version 2": "mpl-2",
    "eclipse public license v 2": "epl-2",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": ALL_RIGHTS_RESERVED,
}

SPDX_TAG = "spdx license identifier"

_FINDING = pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
_SCAN = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(_FINDING), "restriction": pa.float64()}
)
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SPDX_TAG_PATTERN = re.compile(r"spdx.license.identifier[ \t]*:", re.IGNORECASE)


def scan_licenses(
    docs: DataFrame, text_column: str = "text", notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``findings`` and ``restriction``. Requires no shuffle.

    A finding holds a ``phrase``, its zero-based starting ``word`` index and its ``label``. Repeated and overlapping
    matches are all reported. An ``SPDX-License-Identifier:`` tag yields one finding per licence in its expression.

    ``restriction`` is the highest score of any notice or tag, from 0 to 1. "All rights reserved" counts only if
    nothing else matches, since many free licences also begin with it. A null text has no words or findings and scores 0.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        pattern = _join_with_spaces(
            phrase.encode().translate(_NORMALIZATION_TABLE).split()
        )
        automaton.add_word(pattern, (phrase, label, pattern.count(" ") - 1))
    automaton.make_automaton()

    def scan_block(texts: pa.StringArray) -> dict:
        results = [
            _scan(data, automaton) for data in texts.cast(pa.binary()).to_pylist()
        ]
        return {
            name: [result[index] for result in results]
            for index, name in enumerate(_SCAN.names)
        }

    return with_struct_fields(
        docs, make_text_udf(scan_block, _SCAN)(text_column), _SCAN
    )


def _join_with_spaces(words: list[bytes]) -> str:
    """Join and surround words with single spaces, decoding as Latin-1 to get one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _find_phrase_matches(
    words: list[bytes], automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, str, str | None]]:
    joined_text = _join_with_spaces(words)
    previous_end = 0
    word_count = 0
    for end, (phrase, label, phrase_length) in automaton.iter(joined_text):
        word_count += joined_text.count(" ", previous_end, end)
        previous_end = end
        yield word_count - phrase_length, phrase, label


def _scan(
    data: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, list[tuple[int, str, str]], float]:
    normalized = data.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    matches = list(_find_phrase_matches(words, automaton))
    notices = [
        (index, phrase, label) for index, phrase, label in matches if phrase != SPDX_TAG
    ]
    findings = list(notices)
    scores = []
    tag_word_indices = set()
    for span, terms in _parse_spdx_tags(
        data, normalized, [index for index, phrase, _ in matches if phrase == SPDX_TAG]
    ):
        findings.extend((span.start, SPDX_TAG, label) for label in terms.labels)
        scores.append(terms.restriction)
        tag_word_indices.update(span)
    # Don't score notices inside an SPDX expression, where a licence may be only one of several alternatives.
    notice_labels = {
        label for index, _, label in notices if index not in tag_word_indices
    }
    scores.extend(
        RESTRICTION_SCORES.get(label, RESTRICTION_SCORES[UNKNOWN])
        for label in notice_labels - {ALL_RIGHTS_RESERVED}
    )
    return (
        len(words),
        sorted(findings),
        max(
            scores,
            default=RESTRICTION_SCORES[ALL_RIGHTS_RESERVED] if notice_labels else 0.0,
        ),
    )


def _parse_spdx_tags(
    data: bytes, normalized: bytes, candidates: list[int]
) -> Iterator[tuple[range, LicenseTerms]]:
    """Yield the word span and licence terms of each SPDX tag, skipping plain mentions of the tag name."""
    if not candidates:
        return
    in_word = np.frombuffer(b" " + normalized, np.uint8) != ord(" ")
    text = data.decode("latin-1")
    word_offsets = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    for word_index in candidates:
        if tag_match := _SPDX_TAG_PATTERN.match(text, word_offsets[word_index]):
            terms, end = evaluate(text, tag_match.end())
            yield range(word_index, np.searchsorted(word_offsets, end)), terms
