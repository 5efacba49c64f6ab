"""Entry points that run each report against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from farelens.config import DEFAULT_RULES, CleaningRules
from farelens.operators.cleaning import clean_trips, plausible_trips, valid_records
from farelens.reports import (
    activity,
    distributions,
    monthly,
    sampling,
    sketches,
    weekly,
    zones,
)
from farelens.reports.summary import build_daily_summary
from farelens.sources.monthly_files import filter_to_period_files
from farelens.sources.tables import (
    read_table_or_empty,
    read_table,
    overwrite_partitions,
)
from farelens.sources.workspace import scratch_path


def _read_clean_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    return clean_trips(read_table(spark, data_dir, "trips"), rules)


def _read_valid_records(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    return valid_records(read_table(spark, data_dir, "trips"), rules)


def _read_period_rows(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    return filter_to_period_files(read_table(spark, data_dir, "trips"), rules.period)


def weekly_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return weekly min, max and mean duration, distance and amount, plus trip count and its change."""
    return weekly.weekly_report(
        build_daily_summary(
            clean_trips(_read_period_rows(spark, data_dir, rules), rules)
        )
    )


def monthly_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return trips, miles and passengers by rate category, month and day type (weekday or weekend)."""
    return monthly.monthly_report(
        build_daily_summary(
            clean_trips(_read_period_rows(spark, data_dir, rules), rules)
        )
    )


def monthly_report_whole_end_day(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the monthly report including the entire last day, with a count of trips past the midnight cutoff."""
    return monthly.report_with_end_day(_read_period_rows(spark, data_dir, rules), rules)


def monthly_subtotals(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly subtotals for every combination of dimensions, with trip shares and daily rates."""
    return monthly.compute_subtotals(
        build_daily_summary(_read_clean_trips(spark, data_dir, rules))
    )


def weekly_variation_by_segment(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each rate category's contribution to the week-over-week change in trip count."""
    return weekly.compute_variation_by_category(
        build_daily_summary(_read_clean_trips(spark, data_dir, rules))
    )


def daily_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return daily trips, miles and revenue, with the trip count's moving average, running total and change."""
    return activity.daily_report(
        build_daily_summary(_read_clean_trips(spark, data_dir, rules))
    )


def hour_of_week_profile(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return trips, passengers, mean amount and speed for each of the 168 hours of the week."""
    return activity.hour_of_week_profile(_read_clean_trips(spark, data_dir, rules))


def trips_in_progress(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the active trip count, peak concurrency and occupied time for each clock hour."""
    return activity.trips_in_progress(_read_clean_trips(spark, data_dir, rules))


def pickup_gaps_by_zone(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the median and maximum gap between consecutive pickups in each zone."""
    return activity.compute_pickup_gaps(_read_valid_records(spark, data_dir, rules))


def weekly_percentiles(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return exact weekly percentiles and standard deviations of duration, distance and amount."""
    return distributions.weekly_percentiles(_read_clean_trips(spark, data_dir, rules))


def monthly_distribution_drift(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the month-over-month distribution drift of duration, distance and amount."""
    return distributions.compute_monthly_drift(
        _read_clean_trips(spark, data_dir, rules)
    )


def weekly_extreme_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each week's top ten trips by duration, by distance and by amount."""
    return distributions.find_weekly_extremes(
        plausible_trips(read_table(spark, data_dir, "trips"), rules)
    )


def trimmed_weekly_durations(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return weekly mean duration, excluding outliers that pass cleaning, such as meters left running."""
    return distributions.trimmed_weekly_durations(
        _read_clean_trips(spark, data_dir, rules)
    )


def weekly_report_by_zone(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return a gap-filled weekly series of trip counts, means and changes for each pickup zone."""
    return zones.weekly_report_by_zone(
        _read_valid_records(spark, data_dir, rules),
        read_table(spark, data_dir, "zones"),
    )


def borough_flows(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly traffic by origin and destination borough."""
    return zones.borough_flows(
        _read_valid_records(spark, data_dir, rules),
        read_table(spark, data_dir, "zones"),
    )


def top_routes(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top twenty routes by trip count per rate category and month, with zone names."""
    return zones.top_routes(
        _read_valid_records(spark, data_dir, rules),
        read_table(spark, data_dir, "zones"),
    )


def zone_rank(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each zone's stationary probability in a random walk over the observed trips."""
    return zones.compute_zone_rank(_read_valid_records(spark, data_dir, rules))


def zone_travel_times(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return shortest travel times between zones, using multi-hop paths where direct trips are few or slow."""
    return zones.compute_travel_times(_read_valid_records(spark, data_dir, rules))


def approx_weekly_percentiles(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return approximate percentiles of duration, distance and amount per week and for the whole period."""
    return sketches.approx_weekly_percentiles(_read_clean_trips(spark, data_dir, rules))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-file and cumulative distinct trip and route counts from stored sketches."""
    path = scratch_path(spark, "file-sketches")
    overwrite_partitions(
        sketches.sketch_files(read_table(spark, data_dir, "trips")),
        path,
        "source_month",
    )
    return sketches.estimate_distinct_counts(
        read_table_or_empty(spark, path, sketches.FILE_SKETCHES_SCHEMA)
    )


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts that occur in at least 1 in 500 raw rows, which can indicate flat fares or stuck meters."""
    return sketches.find_frequent_amounts(read_table(spark, data_dir, "trips"))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return a deterministic 1% sample of clean trips, stratified by the monthly report keys, with weights."""
    return sampling.stratified_sample(
        plausible_trips(read_table(spark, data_dir, "trips"), rules)
    )
