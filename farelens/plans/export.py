"""End-to-end report job: read a period's monthly trip files and publish the weekly and monthly reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelens.config import CleaningRules, WeekStyle
from farelens.operators.cleaning import clean_trips
from farelens.reports import monthly, weekly
from farelens.reports.summary import build_daily_summary
from farelens.schema import MONTHLY_SHEET_SCHEMA, SHEET_NAMES, WEEKLY_REPORT_SCHEMA
from farelens.sources.monthly_files import load_period
from farelens.sources.report_files import read_delimited, write_delimited
from farelens.sources.workspace import materialize


def weekly_file_path(folder: str) -> str:
    """Return the path of the published weekly report."""
    return f"{folder}/weekly.csv"


def sheet_file_path(folder: str, sheet: str) -> str:
    """Return the path of a published monthly sheet."""
    return f"{folder}/monthly/{sheet}.csv"


def export_reports(
    spark: SparkSession,
    path_template: str,
    folder: str,
    rules: CleaningRules,
    style: WeekStyle = WeekStyle.ISO,
) -> None:
    """Publish ``weekly.csv`` and ``monthly/{JFK,Regular,Others}.csv`` for a period, overwriting existing files.

    Trips are read and cleaned once. All four files are derived from the daily summary, which avoids
    caching trip-level data.
    """
    trips_df = clean_trips(load_period(spark, path_template, rules.period), rules)
    # The summary has only three rows per day. Coalesce to one partition so the reports need no further shuffle.
    summary_df = materialize(build_daily_summary(trips_df)).coalesce(1)
    publish_weekly(weekly.weekly_report(summary_df, style), folder)
    publish_monthly(monthly.compute_monthly_totals(summary_df), folder)


def publish_weekly(report: DataFrame, folder: str) -> None:
    """Write the weekly report sorted by ``year_week``."""
    write_delimited(report, weekly_file_path(folder), order=["year_week"])


def publish_monthly(report: DataFrame, folder: str) -> None:
    """Write one sheet per rate category. Empty categories get a header-only file to overwrite stale data."""
    for category, sheet in SHEET_NAMES.items():
        write_delimited(
            monthly.sheet(report, category),
            sheet_file_path(folder, sheet),
            order=["year_month", "day_type"],
        )


def read_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published weekly report."""
    return read_delimited(spark, weekly_file_path(folder), WEEKLY_REPORT_SCHEMA)


def read_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the three published monthly sheets, tagging each row with its ``sheet``."""
    sheet_dfs = (
        read_delimited(
            spark, sheet_file_path(folder, sheet), MONTHLY_SHEET_SCHEMA
        ).select(lit(sheet).alias("sheet"), "*")
        for sheet in SHEET_NAMES.values()
    )
    return reduce(DataFrame.unionByName, sheet_dfs)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union all four published files. Weekly rows have ``day_type`` 0, and missing columns are null."""
    weekly_df = read_weekly(spark, folder).selectExpr(
        "'weekly' AS output_name",
        "year_week AS period_label",
        "0 AS day_type",
        "total_services AS services",
        "* EXCEPT (year_week, total_services)",
    )
    monthly_df = read_monthly(spark, folder).withColumnsRenamed(
        {"sheet": "output_name", "year_month": "period_label"}
    )
    return weekly_df.unionByName(monthly_df, allowMissingColumns=True)
