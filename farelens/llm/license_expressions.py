"""Licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, and how much they restrict."""

import re
from typing import NamedTuple

UNKNOWN = "unknown"
ALL_RIGHTS_RESERVED = "all-rights-reserved"

# How restrictive each licence is, from 0 (no conditions) to 1 (no reuse). For ranking only; not legal advice.
RESTRICTION_SCORES = {
    **dict.fromkeys(["cc0", "unlicense", "0bsd", "public-domain"], 0.1),
    **dict.fromkeys(
        [
            "mit",
            "isc",
            "zlib",
            "bsd",
            "bsd-2-clause",
            "bsd-3-clause",
            "apache-2",
            "cc-by",
        ],
        0.2,
    ),
    **dict.fromkeys(
        ["mpl-2", "epl-1", "epl-2", "lgpl", "lgpl-2", "lgpl-2.1", "lgpl-3"], 0.4
    ),
    **dict.fromkeys(["gpl", "gpl-2", "gpl-3", "gfdl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["agpl", "agpl-3"], 0.7),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"], 0.8),
    UNKNOWN: 0.9,
    ALL_RIGHTS_RESERVED: 1.0,
}

# Exceptions that permit linking, which lowers a GPL-family licence to the LGPL restriction score.
_LINKING_EXCEPTIONS = {
    "classpath-exception-2.0",
    "gcc-exception-2.0",
    "gcc-exception-3.1",
    "linux-syscall-note",
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """An evaluated expression: its licence labels and the lowest restriction score that satisfies it."""

    labels: frozenset[str]
    restriction: float


_UNKNOWN_TERMS = LicenseTerms(frozenset([UNKNOWN]), RESTRICTION_SCORES[UNKNOWN])


def get_license_label(identifier: str) -> str:
    """Map a case-insensitive SPDX identifier to its label or ``unknown``, e.g. ``GPL-3.0-or-later`` to ``gpl-3``."""
    name = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower())
    if name.startswith(("cc", "gfdl")):
        name = re.sub(r"-[0-9.]+$", "", name)
    return name if name in RESTRICTION_SCORES else UNKNOWN


def evaluate(text: str, start: int = 0) -> tuple[LicenseTerms, int]:
    """Return the terms and end offset of the expression at ``start``. Parsing stops at a newline or unrelated text.

    WITH binds tighter than AND, and AND tighter than OR. OR takes the lower restriction score and AND the higher.
    A malformed expression is treated as an unknown licence.
    """
    tokens, end = _tokenize(text, start)
    try:
        return _evaluate_postfix(_to_postfix(tokens)), end
    except ValueError:
        return _UNKNOWN_TERMS, end


def _tokenize(text: str, position: int) -> tuple[list[str], int]:
    """Read tokens while operands and operators alternate, and return them with the end offset."""
    tokens, expects_operand = [], True
    while match := _TOKEN.match(text, position):
        token = match[1].lower()
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            break
        tokens.append(token)
        position = match.end()
        expects_operand = token in _PRECEDENCE or token == "("
    return tokens, position


def _to_postfix(tokens: list[str]) -> list[str]:
    """Convert to postfix with Dijkstra's shunting-yard algorithm. It is iterative, so any nesting depth is safe."""
    if not tokens or tokens[-1] in _PRECEDENCE:
        raise ValueError("an operand is missing")
    output, operator_stack = [], []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError("a bracket was never opened")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    if "(" in operator_stack:
        raise ValueError("a bracket was never closed")
    return output + operator_stack[::-1]


def _evaluate_postfix(postfix: list[str]) -> LicenseTerms:
    operands: list[LicenseTerms | str] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            operands.append(token)
            continue
        right = operands.pop()
        left = _resolve_terms(operands.pop())
        if token == "with":
            operands.append(_apply_exception(left, right))
        else:
            right = _resolve_terms(right)
            combine = min if token == "or" else max
            operands.append(
                LicenseTerms(
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
    return _resolve_terms(operands.pop())


def _resolve_terms(operand: LicenseTerms | str) -> LicenseTerms:
    if isinstance(operand, LicenseTerms):
        return operand
    label = get_license_label(operand)
    return LicenseTerms(frozenset([label]), RESTRICTION_SCORES[label])


def _apply_exception(
    terms: LicenseTerms, exception: LicenseTerms | str
) -> LicenseTerms:
    if isinstance(exception, LicenseTerms):
        raise ValueError("WITH takes the name of one exception")
    if exception in _LINKING_EXCEPTIONS and all(
        "gpl" in label for label in terms.labels
    ):
        return LicenseTerms(terms.labels, RESTRICTION_SCORES["lgpl"])
    return terms
