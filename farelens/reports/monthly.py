"""Monthly report of trips, miles and passengers by rate category, month and day type."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farelens.config import CleaningRules
from farelens.functions.calendar import day_type, year_month
from farelens.operators.cleaning import clean_trips, within_period
from farelens.reports.summary import build_daily_summary
from farelens.schema import MONTHLY_METRICS, MONTHLY_KEYS, MONTHLY_SHEET_SCHEMA


def _with_report_columns(summary: DataFrame) -> DataFrame:
    return summary.withColumns(
        {
            "year_month": year_month("day"),
            "day_type": day_type("day"),
            "distances": col("sum_distance"),
        }
    )


def _metric_sums() -> list[Column]:
    return [expr(f"sum({metric}) AS {metric}") for metric in MONTHLY_METRICS]


def group_by_report_keys(summary: DataFrame, *extra_keys: str) -> GroupedData:
    """Add the report columns to a daily summary and group by the monthly keys and any ``extra_keys``."""
    return _with_report_columns(summary).groupBy(*MONTHLY_KEYS, *extra_keys)


def compute_monthly_totals(summary: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a daily summary into unsorted monthly report rows, including any ``extra_aggs``."""
    return group_by_report_keys(summary).agg(*_metric_sums(), *extra_aggs)


def monthly_report(summary: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the monthly report, sorted by rate category, month and day type. Values are not rounded."""
    return compute_monthly_totals(summary, *extra_aggs).orderBy(*MONTHLY_KEYS)


def sheet(report: DataFrame, category: str) -> DataFrame:
    """Filter the monthly report to one rate category and select the published columns."""
    return report.filter(col("rate_category") == category).select(*MONTHLY_SHEET_SCHEMA)


def report_with_end_day(raw_trips: DataFrame, rules: CleaningRules) -> DataFrame:
    """Build the monthly report from raw trips, including the entire last day of the period.

    ``end_day_services`` counts the trips that the default cutoff at 00:00 on that day would exclude.
    """
    inclusive_rules = replace(rules, period=replace(rules.period, include_end_day=True))
    within_cutoff = within_period(replace(rules.period, include_end_day=False))
    summary = build_daily_summary(
        clean_trips(raw_trips, inclusive_rules).withColumn(
            "by_midnight", within_cutoff
        ),
        "by_midnight",
    )
    return monthly_report(
        summary, expr("sum(if(by_midnight, 0, services)) AS end_day_services")
    )


def compute_subtotals(summary: DataFrame) -> DataFrame:
    """Compute the monthly report with all subtotals, the grand total, trips per active day and trip shares.

    Rolled-up dimensions are labelled ``all``, or 0 for the day type. The cube runs on the daily summary
    to avoid expanding every trip into eight grouping sets.
    """
    cube = (
        _with_report_columns(summary)
        .cube(*MONTHLY_KEYS)
        .agg(*_metric_sums(), expr("count(DISTINCT day) AS active_days"))
    )
    grand_total = F.max("services").over(Window.partitionBy())
    return cube.fillna(
        {"rate_category": "all", "year_month": "all", "day_type": 0}
    ).withColumns(
        {
            "services_per_day": expr("services / active_days"),
            "service_share": col("services") / grand_total,
        }
    )
