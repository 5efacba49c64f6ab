"""Tests for reporting period parsing and validation."""

import pytest

from farelens import InputError, Period


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        ("2022-01-01", "2022-03-31", ["2022-01", "2022-02", "2022-03"]),
        ("2022-01-15", "2022-03-10", ["2022-01", "2022-02", "2022-03"]),
        ("2022-01-15", "2022-01-15", ["2022-01"]),
        ("2021-12-31", "2022-01-01", ["2021-12", "2022-01"]),
    ],
)
def test_period_includes_all_overlapping_months(start, end, months):
    assert Period.parse(start, end).months == months


def test_period_rejects_start_after_end():
    with pytest.raises(InputError, match="after its end"):
        Period.parse("2022-03-01", "2022-01-01")


@pytest.mark.parametrize(
    "text",
    ["2022-02-30", "2022-1-5", "20220105", " 2022-01-05", "2022-01-05\n", "", "today"],
)
def test_period_rejects_invalid_or_malformed_dates(text):
    with pytest.raises(InputError):
        Period.parse(text, "2022-12-31")
