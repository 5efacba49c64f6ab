"""Backfill of weekly reports for multiple requested periods in a single pass over the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from farelens.config import CleaningRules
from farelens.functions.calendar import day_of, month_number, month_start, year_month
from farelens.operators.cleaning import nan_as_null, passes_rules
from farelens.operators.joins import broadcast_if_small
from farelens.operators.periods import months_in_period, parse_requests
from farelens.reports import weekly
from farelens.reports.summary import build_daily_summary
from farelens.schema import DROPOFF, PICKUP, TRIP_SCHEMA
from farelens.sources.tables import overwrite_table


def backfill(
    requests: DataFrame, archive: DataFrame, folder: str, rules: CleaningRules
) -> DataFrame:
    """Write the ``weekly_reports`` table, partitioned by request, and the ``invalid_requests`` table.

    Returns the stored reports. Each request defines its own period; ``rules`` only supplies the thresholds.
    """
    parsed = parse_requests(requests)
    overwrite_table(
        parsed.filter("problem IS NOT NULL").select(*requests.columns, "problem"),
        folder,
        "invalid_requests",
    )
    reports = weekly_reports(parsed.filter("problem IS NULL"), archive, rules)
    # Each request writes its own file, so parallelise the write across requests instead of by data size.
    num_tasks = archive.sparkSession.sparkContext.defaultParallelism
    return overwrite_table(
        reports.repartition(num_tasks, "request_id"),
        folder,
        "weekly_reports",
        partition="request_id",
    )


def weekly_reports(
    periods: DataFrame, archive: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Build the weekly report for each valid parsed request, equivalent to a run on only that period's files.

    Individual trips are never joined to requests. They are pre-aggregated once by the keys that determine which
    requests include them: the pickup date, the first midnight at or after drop-off, and the nearest source files
    containing them on either side of their own month (inclusive). This leaves a few rows per day to join to the
    requests on month.
    """
    request_months = periods.withColumn("month", explode(months_in_period()))
    source_months = broadcast_if_small(
        request_months.select(year_month("month").alias("source_month")).distinct()
    )
    rows = archive.join(source_months, "source_month", "semi").filter(
        passes_rules(rules, ignoring=["period"])
    )
    trips = (
        nan_as_null(
            rows.select(*TRIP_SCHEMA, month_number("source_month").alias("file"))
        )
        .withColumn("own_month", month_number())
        .groupBy(*TRIP_SCHEMA)
        .agg(
            expr("max(if(file <= own_month, file, NULL)) AS file_before"),
            expr("min(if(file >= own_month, file, NULL)) AS file_after"),
        )
        .withColumns(
            {
                "started_on": day_of(PICKUP),
                "ended_by": expr(
                    f"date_add(date({DROPOFF} - INTERVAL '0.000001' SECOND), 1)"
                ),
            }
        )
    )
    start_month = month_number("period_start")
    end_month = month_number("period_end")
    matched = (
        build_daily_summary(
            trips, "started_on", "ended_by", "file_before", "file_after"
        )
        .withColumn("month", month_start("day"))
        .join(request_months, "month")
        .filter("started_on >= date(period_start) AND ended_by <= date(period_end)")
        .filter((col("file_before") >= start_month) | (col("file_after") <= end_month))
    )
    keys = ["request_id"]
    return weekly.round_double_columns(
        weekly.with_variation(weekly.compute_weekly_stats(matched, per=keys), keys)
    )
