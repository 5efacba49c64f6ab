"""Ordered window operations over groups that are too large for one task.

A plain window sorts a whole group in one task. These operators take a ``bucket`` expression that must be
non-decreasing in the order column, such as a timestamp truncated to the hour. Buckets are sorted in parallel,
and only one or two rows per bucket are combined to propagate results across bucket boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, lead, zeroifnull

from farelens.operators.joins import null_safe_join
from farelens.sources.workspace import materialize


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive cumulative sum, ``running_<col>``, and total, ``total_<col>``, for ``sum_cols``.

    ``rows`` is checkpointed because it is read twice.
    """
    rows = materialize(rows.withColumn("_piece", bucket))
    group_window = Window.partitionBy(*keys)
    preceding_buckets = group_window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = (
        rows.groupBy(*keys, "_piece")
        .agg(*(F.sum(col).alias(col) for col in sum_cols))
        .select(
            *keys,
            "_piece",
            *(
                zeroifnull(F.sum(col).over(preceding_buckets)).alias(f"running_{col}")
                for col in sum_cols
            ),
            *(F.sum(col).over(group_window).alias(f"total_{col}") for col in sum_cols),
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "_piece")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{col}": F.col(f"running_{col}") + F.sum(col).over(bucket_window)
        for col in sum_cols
    }
    return (
        null_safe_join(rows, bucket_offsets, [*keys, "_piece"], "left")
        .withColumns(running_totals)
        .drop("_piece")
    )


def with_next_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    output_col: str,
) -> DataFrame:
    """Add the group's next value of ``order_col`` as ``output_col``, which is null for the group's last row.

    ``order_col`` must be unique within a group and never null.
    """
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(order_col)
    bucketed = rows.withColumn("_piece", bucket).withColumns(
        {
            output_col: lead(order_col).over(bucket_window),
            "_previous": lag(order_col).over(bucket_window),
        }
    )
    is_boundary = expr(f"{output_col} IS NULL OR _previous IS NULL")
    next_value = coalesce(
        output_col, lead(order_col).over(Window.partitionBy(*keys).orderBy(order_col))
    )
    boundary_rows = bucketed.filter(is_boundary).withColumn(output_col, next_value)
    return (
        bucketed.filter(~is_boundary)
        .unionByName(boundary_rows)
        .drop("_piece", "_previous")
    )
