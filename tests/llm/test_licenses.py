"""Test license scanning against a naive phrase search, and SPDX expression evaluation against expression trees."""

import random
import re

import pytest

from farelens.llm import licenses, queries
from farelens.llm.license_expressions import RESTRICTION_SCORES, evaluate
from tests.builders import values
from tests.llm.corpus import lower_ascii, make_prose, table, write_table

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Synthetic license notices.
NOTICES = [
    "UNDER the\n * MIT_License",
    "cc by nc CC-BY-NC-SA cc by cc by nc",
    "thunder the mit license, under the mit licensed, écc by nc, apache license version 20",
    make_prose(100_000) + " Größe (Apache License, Version 2.0)",
    "SPDX-License-Identifier: MIT OR CC-BY-NC-4.0",
]


def test_query_matches_naive_phrase_search(spark, corpus, tmp_path):
    texts = [doc["text"] for doc in corpus] + NOTICES
    write_table(tmp_path, "documents", list(enumerate(texts)))
    rows = sorted(values(queries.find_licenses(spark, str(tmp_path))))
    assert len(rows) == len(texts)
    for text, (_, *base_fields, labels, score) in zip(texts, rows):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = [
            (start, label)
            for phrase, label in BASE_LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        matched_labels = sorted({label for _, label in matches})
        assert base_fields == [
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(matched_labels),
        ]
        assert set(matched_labels) <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_spdx_tags_and_notices_determine_restriction_score(spark):
    cases = [
        (
            "é /* SPDX-License-Identifier: MIT OR CC-BY-NC-4.0 */ AND more",
            {"mit", "cc-by-nc"},
            0.2,
        ),
        (
            "# spdx-license-identifier:GPL-2.0+\n# SPDX-License-Identifier: ISC",
            {"gpl-2", "isc"},
            0.6,
        ),
        ("SPDX-License-Identifier:", {"unknown"}, 0.9),
        ("Add an SPDX license identifier to each file.", set(), 0),
        ("All rights reserved.", {"all-rights-reserved"}, 1),
        (
            "All rights reserved. Released under the MIT license.",
            {"all-rights-reserved", "mit"},
            0.2,
        ),
        ("the GNU General Public License, version 3", {"gpl", "gpl-3"}, 0.6),
        *[(None, set(), 0)] * 2,
    ]
    scanned_df = licenses.scan_licenses(
        table(spark, [(None, text) for text, *_ in cases])
    )
    actual = values(scanned_df, "text", "findings.label", "restriction")
    assert [
        (text, set(labels), restriction) for text, labels, restriction in actual
    ] == cases


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("MIT OR GPL-3.0-only AND AGPL-3.0-or-later", 0.2),
        ("(MIT or GPL-3.0-only) and AGPL-3.0-or-later", 0.7),
        ("MIT AND GPL-2.0-only WITH Classpath-exception-2.0", 0.4),
        ("GPL-2.0 WITH Bison-exception-2.2", 0.6),
        ("CC-BY-NC-4.0 WITH Classpath-exception-2.0", 0.8),
        ("LicenseRef-mine OR CC0-1.0-->", 0.1),
        ("Apache-2.0. See the notice OR ask", 0.2),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, 0.2, id="deep"),
        *[
            (malformed, 0.9)
            for malformed in (
                "",
                "MIT OR",
                "AND MIT",
                "(MIT",
                "MIT)",
                "()",
                "MIT WITH (a OR b)",
            )
        ],
    ],
)
def test_expression_evaluates_to_least_restrictive_option(expression, restriction):
    assert evaluate(expression)[0].restriction == restriction


def test_random_expressions_match_tree_evaluation():
    rng = random.Random(0)

    def make_expression(depth: int) -> tuple[str, float, str]:
        if depth == 0 or rng.random() < 0.2:
            label = rng.choice(["cc0", "mit", "mpl-2", "gpl-3", "agpl-3", "cc-by-nd"])
            return label, RESTRICTION_SCORES[label], "licence"
        operator = rng.choice(["AND", "OR"])
        operands = [make_expression(depth - 1), make_expression(depth - 1)]
        texts = [
            f"({text})" if (operator, child_operator) == ("AND", "OR") else text
            for text, _, child_operator in operands
        ]
        return (
            f" {operator} ".join(texts),
            (max if operator == "AND" else min)(operand[1] for operand in operands),
            operator,
        )

    for text, restriction, _ in (make_expression(4) for _ in range(300)):
        assert evaluate(text)[0].restriction == restriction
