"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory. Here value counts are computed
first and ranked in parallel, and a quantile is an ordinary aggregate over the ranked counts::

    rank_values(count_values(rows, keys), keys).groupBy(*keys).agg(group_size(), quantile(0.5))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farelens.operators.ordered import with_running_totals


def value_bucket() -> Column:
    """Return a monotonic log-scale bucket id for ``value``. Buckets are about 0.1% wide and need no known range."""
    return expr("floor(signum(value) * log1p(abs(value)) * 1024)")


def count_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each ``value`` in each group."""
    return rows.groupBy(*keys, "value").agg(expr("count(*) AS frequency"))


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the running and group totals that this module's aggregates need. Other columns are preserved."""
    weighted = counts.withColumn("mass", expr("double(value) * frequency"))
    return with_running_totals(
        weighted, keys, "value", value_bucket(), ["frequency", "mass"]
    )


def rank_few_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank low-cardinality values. Cheaper than :func:`rank_values`, but each group is sorted in one task."""
    group_window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "running_frequency": F.sum("frequency").over(group_window.orderBy("value")),
            "total_frequency": F.sum("frequency").over(group_window),
            "total_mass": expr("sum(double(value) * frequency)").over(group_window),
        }
    )


def _value_at(position: str) -> str:
    return f"min(CASE WHEN running_frequency > {position} THEN value END)"


def group_size() -> Column:
    """Return the number of values in the group, including duplicates."""
    return F.max("total_frequency")


def quantile(fraction: float) -> Column:
    """Return the quantile, linearly interpolated at zero-based index ``fraction * (n - 1)`` of the sorted values."""
    position = f"(double({fraction!r}) * (total_frequency - 1))"
    lower = _value_at(f"floor{position}")
    upper = _value_at(f"ceil{position}")
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor{position})")


def lower_median() -> Column:
    """Return the median, taking the lower of the two middle values when the count is even."""
    return expr(_value_at("(total_frequency - 1) DIV 2"))


def standard_deviation() -> Column:
    """Return the population standard deviation, computed from mean-centred values for numerical stability."""
    deviation = "value - try_divide(total_mass, total_frequency)"
    return expr(
        f"sqrt(try_divide(sum(frequency * pow({deviation}, 2)), sum(frequency)))"
    )
