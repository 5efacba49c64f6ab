"""Jobs that write datasets from a single input: clean trips, segments, quarantine tables and appended reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farelens.config import CleaningRules
from farelens.functions.trip import rate_category
from farelens.operators.cleaning import clean_trips, failed_rules, fails, passes_rules
from farelens.operators.derived import with_duration_and_rate_code
from farelens.quality.saved_reports import parse_lines
from farelens.reports.monthly import compute_monthly_totals
from farelens.reports.summary import build_daily_summary
from farelens.schema import DROPOFF, MONTHLY_REPORT_SCHEMA, RATE_CATEGORIES
from farelens.sources.tables import read_table_or_empty, overwrite_table
from farelens.sources.workspace import materialize


def store_clean_trips(
    raw_df: DataFrame, folder: str, rules: CleaningRules
) -> DataFrame:
    """Write clean trips with their duration and integer rate code to ``clean_trips`` and return the table."""
    return overwrite_table(
        with_duration_and_rate_code(clean_trips(raw_df, rules)), folder, "clean_trips"
    )


def store_segments(raw_df: DataFrame, folder: str, rules: CleaningRules) -> DataFrame:
    """Write clean trips to ``segments``, partitioned by rate category.

    Returns a manifest with statistics for each of the three segments. Empty segments have zero counts and totals.
    """
    trips_df = clean_trips(raw_df, rules).withColumn("rate_category", rate_category())
    segment_stats_df = (
        overwrite_table(trips_df, folder, "segments", partition="rate_category")
        .groupBy("rate_category")
        .agg(
            expr("count(*) AS services"),
            expr("sum(trip_distance) AS distances"),
            expr("sum(total_amount) AS amounts"),
            expr("count_if(ratecodeid IS NULL) AS missing_codes"),
            expr(f"min({DROPOFF}) AS first_dropoff"),
            expr(f"max({DROPOFF}) AS last_dropoff"),
        )
    )
    categories_df = raw_df.sparkSession.tvf.explode(lit(list(RATE_CATEGORIES))).toDF(
        "rate_category"
    )
    return categories_df.join(segment_stats_df, "rate_category", "left").fillna(0)


def store_quarantine(raw_df: DataFrame, folder: str, rules: CleaningRules) -> DataFrame:
    """Write each raw row unchanged to ``accepted`` or ``quarantine`` and return the quarantine table.

    ``failed_rules`` lists every rule that a quarantined row violates. Duplicates are not treated as violations.
    """
    is_valid = passes_rules(rules)
    overwrite_table(raw_df.filter(is_valid), folder, "accepted")
    rejected_df = raw_df.filter(fails(is_valid)).withColumn(
        "failed_rules", failed_rules(rules)
    )
    return overwrite_table(rejected_df, folder, "quarantine")


def import_weekly_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Parse saved weekly files into typed rows, writing invalid lines and their rejection reasons to ``bad_lines``."""
    parsed_df = materialize(parse_lines(lines_df))
    overwrite_table(
        parsed_df.filter("reason IS NOT NULL").select(*lines_df.columns, "reason"),
        folder,
        "bad_lines",
    )
    return parsed_df.filter("reason IS NULL").drop("line_text", "reason")


def append_monthly_report(
    raw_df: DataFrame, folder: str, rules: CleaningRules
) -> DataFrame:
    """Append the monthly report for one batch to ``monthly_rows`` and return the full table.

    Existing rows are not updated or merged by key. Unlike the other jobs, this is not idempotent: a rerun adds rows.
    """
    path = f"{folder}/monthly_rows"
    compute_monthly_totals(
        build_daily_summary(clean_trips(raw_df, rules))
    ).write.parquet(path, mode="append")
    return read_table_or_empty(raw_df.sparkSession, path, MONTHLY_REPORT_SCHEMA)
