"""Helpers for inspecting executed Spark query plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


def get_explicit_partition_counts(plan: str) -> list[int]:
    """Return the shuffle partition counts that are set explicitly rather than by the session config."""
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]
