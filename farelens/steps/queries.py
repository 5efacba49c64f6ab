"""Individual stages of the report job, exposed as queries over a data directory.

These queries call the same code as the job. Cleaning rules and derived columns are applied to the raw rows
to show how they handle dirty values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from farelens.config import DEFAULT_RULES, CleaningRules, WeekStyle
from farelens.functions import calendar, trip
from farelens.operators import cleaning
from farelens.plans import export
from farelens.reports import monthly, weekly
from farelens.reports.summary import build_daily_summary
from farelens.schema import DROPOFF, PICKUP, RECORD_SCHEMA, TRIP_SCHEMA
from farelens.sources.monthly_files import (
    filter_to_period_files,
    read_months,
    store_months,
)
from farelens.sources.tables import conform_to_schema, read_table
from farelens.sources.workspace import materialize, scratch_path


def _filter_by_rule(
    spark: SparkSession, data_dir: str, rules: CleaningRules, rule_name: str
) -> DataFrame:
    return select_required(spark, data_dir).filter(
        cleaning.rule_checks(rules)[rule_name]
    )


def _read_with_derived_columns(
    spark: SparkSession, data_dir: str, *input_cols: str, **derived: Column
) -> DataFrame:
    return cleaning.nan_as_null(
        read_table(spark, data_dir, "trips").select(*input_cols)
    ).withColumns(derived)


def _read_clean_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    return cleaning.clean_trips(
        filter_to_period_files(read_table(spark, data_dir, "trips"), rules.period),
        rules,
    )


def _load_daily_summary(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    return build_daily_summary(_read_clean_trips(spark, data_dir, rules))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the raw trip files."""
    return read_table(spark, data_dir, "trips")


def scan_months(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Read all source columns of the reporting period's monthly files using a path template."""
    path_template = store_months(
        read_table(spark, data_dir, "trips"), scratch_path(spark, "archive")
    )
    return read_months(spark, path_template, rules.period.months, RECORD_SCHEMA)


def scan_projected(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Scan the archive once, pruned to the reporting period's files and the six report columns."""
    return conform_to_schema(
        filter_to_period_files(read_table(spark, data_dir, "trips"), rules.period),
        TRIP_SCHEMA,
    )


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six report columns from the raw rows and cast them to the trip schema."""
    return conform_to_schema(read_table(spark, data_dir, "trips"), TRIP_SCHEMA)


def drop_incomplete(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop raw rows with a missing pickup time, drop-off time or passenger count."""
    return _filter_by_rule(spark, data_dir, rules, "complete")


def filter_period(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep raw rows whose pickup and drop-off are both within the reporting period."""
    return _filter_by_rule(spark, data_dir, rules, "period")


def filter_chronological(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep raw rows whose drop-off is after the pickup."""
    return _filter_by_rule(spark, data_dir, rules, "chronology")


def filter_min_duration(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep raw rows that meet the minimum trip duration."""
    return _filter_by_rule(spark, data_dir, rules, "duration")


def filter_max_speed(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep raw rows whose average speed is non-null and does not exceed the maximum."""
    return _filter_by_rule(spark, data_dir, rules, "speed")


def filter_distance(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep raw rows with a positive distance."""
    return _filter_by_rule(spark, data_dir, rules, "distance")


def filter_amount(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep raw rows whose amount is positive and does not exceed the maximum."""
    return _filter_by_rule(spark, data_dir, rules, "amount")


def filter_passengers(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep raw rows with a positive passenger count."""
    return _filter_by_rule(spark, data_dir, rules, "passengers")


def filter_segment(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    category: str = "other",
) -> DataFrame:
    """Return the reporting period's clean trips for one rate category."""
    return _read_clean_trips(spark, data_dir, rules).filter(
        trip.rate_category() == category
    )


def period_bounds(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the period's start and end timestamps with out-of-range row counts for each monthly file."""
    start, end = cleaning.period_bounds(rules.period)
    trips_by_month = read_table(spark, data_dir, "trips").groupBy("source_month")
    return trips_by_month.agg(
        start.alias("period_start"),
        end.alias("period_end"),
        count_if(col(PICKUP) < start).alias("start_too_early"),
        count_if(col(DROPOFF) > end).alias("end_too_late"),
    )


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wall-clock trip duration in seconds for each raw row."""
    return _read_with_derived_columns(
        spark, data_dir, PICKUP, DROPOFF, trip_time_in_seconds=trip.trip_seconds()
    )


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average speed in miles per hour for each raw row."""
    return _read_with_derived_columns(
        spark, data_dir, PICKUP, DROPOFF, "trip_distance", mph=trip.trip_speed()
    )


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the drop-off month for each raw row."""
    return _read_with_derived_columns(
        spark, data_dir, DROPOFF, year_month=calendar.year_month()
    )


def year_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the drop-off day for each raw row."""
    return _read_with_derived_columns(
        spark, data_dir, DROPOFF, year_month_day=calendar.year_month_day()
    )


def year_week_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ISO week label from each raw row's drop-off time."""
    return _read_with_derived_columns(
        spark, data_dir, DROPOFF, year_week=calendar.year_week()
    )


def year_week_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the legacy week label from each raw row's drop-off time."""
    return _read_with_derived_columns(
        spark, data_dir, DROPOFF, year_week=calendar.year_week(style=WeekStyle.LEGACY)
    )


def day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw row's drop-off day as weekday (1) or weekend (2)."""
    return _read_with_derived_columns(
        spark, data_dir, DROPOFF, day_type=calendar.day_type()
    )


def rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row's rate code to an integer."""
    return _read_with_derived_columns(
        spark, data_dir, "ratecodeid", rate_code=trip.rate_code()
    )


def rate_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row's rate code to its category."""
    return _read_with_derived_columns(
        spark, data_dir, "ratecodeid", rate_category=trip.rate_category()
    )


def weekly_stats(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the weekly min, max, mean and count metrics without rounding or sorting."""
    return weekly.compute_weekly_stats(_load_daily_summary(spark, data_dir, rules))


def previous_period(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each week's trip count with the baseline week and count used for its percentage change."""
    return weekly_stats(spark, data_dir, rules).select(
        "year_week",
        "total_services",
        weekly.previous_week("year_week").alias("previous_week"),
        weekly.previous_week("total_services").alias("previous_services"),
    )


def percentage_variation(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each week's trip count and its unrounded percentage change."""
    return weekly.with_variation(
        weekly_stats(spark, data_dir, rules).select("year_week", "total_services")
    )


def round_metrics(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Round the weekly min, max and mean metrics to two decimal places."""
    return weekly.round_double_columns(weekly_stats(spark, data_dir, rules))


def order_weekly(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return weekly trip counts sorted by legacy week label, which puts the first days of January last."""
    report = weekly.weekly_report(
        _load_daily_summary(spark, data_dir, rules), WeekStyle.LEGACY
    )
    return report.select("year_week", "total_services")


def monthly_segment_totals(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    category: str = "jfk",
) -> DataFrame:
    """Filter trips to one rate category, then compute its monthly totals."""
    trips = filter_segment(spark, data_dir, rules, category)
    return monthly.compute_monthly_totals(build_daily_summary(trips)).drop(
        "rate_category"
    )


def monthly_category_totals(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute unsorted monthly totals for all rate categories in a single aggregation."""
    return monthly.compute_monthly_totals(_load_daily_summary(spark, data_dir, rules))


def order_monthly(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly trip counts in report order."""
    return monthly.monthly_report(_load_daily_summary(spark, data_dir, rules)).drop(
        "distances", "passengers"
    )


def select_report_columns(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    category: str = "regular",
) -> DataFrame:
    """Select the published columns of the monthly report for one rate category."""
    return monthly.sheet(
        monthly.monthly_report(_load_daily_summary(spark, data_dir, rules)), category
    )


def write_delimited(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Publish only the weekly file and read it back."""
    output_dir = scratch_path(spark, "reports")
    export.publish_weekly(
        weekly.weekly_report(_load_daily_summary(spark, data_dir, rules)), output_dir
    )
    return export.read_weekly(spark, output_dir)


def write_segments(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Publish only the three monthly outputs and read them back."""
    output_dir = scratch_path(spark, "reports")
    export.publish_monthly(
        materialize(monthly_category_totals(spark, data_dir, rules)), output_dir
    )
    return export.read_monthly(spark, output_dir)
