"""Weekly report and its breakdown by rate category, built from a daily summary.

The windows in this module are intentionally unpartitioned because their input has only one row per week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from farelens.config import WeekStyle
from farelens.functions.calendar import year_week
from farelens.functions.numeric import percent_change, round_half_even
from farelens.reports.summary import METRICS
from farelens.schema import RATE_CATEGORIES


def compute_weekly_stats(
    summary: DataFrame,
    style: WeekStyle = WeekStyle.ISO,
    per: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute each week's trip count and the minimum, maximum and mean duration, distance and amount.

    ``per`` lists additional grouping columns, and ``extra`` lists additional aggregate expressions.
    """
    metric_aggs = (
        F.expr(expr)
        for metric in METRICS
        for expr in (
            f"min(min_{metric}) AS min_trip_{metric}",
            f"max(max_{metric}) AS max_trip_{metric}",
            f"sum(sum_{metric}) / sum(services) AS mean_trip_{metric}",
        )
    )
    return summary.groupBy(*per, year_week("day", style).alias("year_week")).agg(
        *metric_aggs, F.expr("sum(services) AS total_services"), *extra
    )


def previous_week(column: str, per: Sequence[str] = ()) -> Column:
    """Lag a column by one row in ``year_week`` order. If weeks are missing, the value is from an older week."""
    return lag(column).over(Window.partitionBy(*per).orderBy("year_week"))


def with_variation(weekly_stats: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add ``percentage_variation``, the change in ``total_services`` from the preceding row."""
    change = percent_change(col("total_services"), previous_week("total_services", per))
    return weekly_stats.withColumn("percentage_variation", change)


def round_double_columns(report: DataFrame) -> DataFrame:
    """Round every double column to two decimal places."""
    return report.withColumns(
        {
            name: round_half_even(name)
            for name, dtype in report.dtypes
            if dtype == "double"
        }
    )


def weekly_report(summary: DataFrame, style: WeekStyle = WeekStyle.ISO) -> DataFrame:
    """Build the published weekly report, rounded and sorted by week label. Partial weeks aren't adjusted."""
    return round_double_columns(
        with_variation(compute_weekly_stats(summary, style))
    ).orderBy("year_week")


def compute_variation_by_category(summary: DataFrame) -> DataFrame:
    """Compute each rate category's weekly trip count and percentage-point contribution to the weekly change."""
    weekly_counts = summary.groupBy(year_week("day").alias("year_week")).agg(
        *(
            F.expr(
                f"sum(if(rate_category = '{category}', services, 0)) AS {category}_services"
            )
            for category in RATE_CATEGORIES
        ),
        F.expr("sum(services) AS total_services"),
    )

    def compute_contribution(count_col: str) -> Column:
        return (
            (col(count_col) - previous_week(count_col))
            / previous_week("total_services")
            * 100
        )

    return weekly_counts.withColumns(
        {
            f"{name}_points": compute_contribution(f"{name}_services")
            for name in RATE_CATEGORIES
        }
    )
