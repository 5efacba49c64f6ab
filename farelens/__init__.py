"""Cleaning, reporting and monitoring of taxi trip records on Apache Spark."""

from farelens.config import CleaningRules, InputError, Period, WeekStyle

__all__ = ["CleaningRules", "InputError", "Period", "WeekStyle"]
