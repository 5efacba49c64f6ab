"""Job configuration: reporting period, validation thresholds and week label format."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import date
from enum import Enum

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


class InputError(ValueError):
    """Raised when a job receives invalid parameters or input files."""


class WeekStyle(str, Enum):
    """Week label format.

    ``ISO`` combines the ISO year and ISO week, so 2022-01-01 falls in ``2021-52``. ``LEGACY`` combines the
    calendar year and a three-digit ISO week, so the same date falls in ``2022-052`` and sorts last
    in its year. It is kept for backward compatibility with consumers of old report files.
    """

    ISO = "iso"
    LEGACY = "legacy"


def parse_date(text: str) -> date:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    if not re.fullmatch(DATE_PATTERN, text):
        raise InputError(f"{text!r} is not written as YYYY-MM-DD")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InputError(f"{text!r} is not a real date") from error


@dataclass(frozen=True)
class Period:
    """The reporting date range of a run.

    A trip is in the period if it starts at or after 00:00 on ``start`` and ends at or before 00:00
    on ``end``. This excludes nearly all of the end date; set ``include_end_day`` to include it.
    """

    start: date
    end: date
    include_end_day: bool = False

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise InputError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str, include_end_day: bool = False) -> Period:
        """Build a period from two ``YYYY-MM-DD`` strings."""
        return cls(parse_date(start), parse_date(end), include_end_day)

    @property
    def months(self) -> list[str]:
        """All calendar months that overlap the period, as ``YYYY-MM``."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        return [
            f"{month // 12:04d}-{month % 12 + 1:02d}"
            for month in range(first_month, last_month + 1)
        ]


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules a trip must pass to be included in reports. Thresholds are inclusive."""

    period: Period
    min_seconds: float = 60
    max_mph: float = 100
    max_amount: float = 5000

    def as_json(self) -> str:
        """Serialize to canonical JSON, so equal rules produce identical strings."""
        thresholds = {
            name: float(value) for name, value in vars(self).items() if name != "period"
        }
        return json.dumps({**vars(self.period), **thresholds}, default=str)


# Used by the built-in queries unless the caller passes its own rules.
DEFAULT_RULES = CleaningRules(Period(date(2022, 1, 1), date(2022, 3, 31)))
