"""Entry points that run the data quality checks against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from farelens.config import DEFAULT_RULES, CleaningRules
from farelens.operators.cleaning import clean_trips, plausible_trips, valid_records
from farelens.quality import (
    amounts,
    duplicates,
    files,
    fresh_reports,
    near_duplicates,
    rule_effects,
    saved_reports,
)
from farelens.reports.monthly import monthly_report
from farelens.reports.summary import build_daily_summary
from farelens.reports.weekly import weekly_report
from farelens.sources.monthly_files import filter_to_period_files
from farelens.sources.tables import read_table
from farelens.sources.workspace import materialize


def validate_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the raw rows that violate each cleaning rule, per monthly file."""
    return rule_effects.rule_violations(read_table(spark, data_dir, "trips"), rules)


def cleaning_audit(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count raw rows by cleaning outcome: duplicate, first failed rule, or kept."""
    return rule_effects.cleaning_audit(read_table(spark, data_dir, "trips"), rules)


def vendor_fault_days(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily fault rates per meter vendor and flag those above twice the baseline."""
    return rule_effects.vendor_fault_days(read_table(spark, data_dir, "trips"), rules)


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute retained trip counts and means for 64 combinations of duration, speed and amount thresholds."""
    return rule_effects.threshold_sensitivity(
        read_table(spark, data_dir, "trips"), rules
    )


def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the requested periods and list the monthly files they require, flagging missing ones."""
    requests = read_table(spark, data_dir, "report_periods")
    return files.list_required_files(requests, read_table(spark, data_dir, "trips"))


def accept_month_files(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Check that each monthly file, processed in isolation, populates all three monthly outputs."""
    return files.check_file_acceptance(read_table(spark, data_dir, "trips"), rules)


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips filed outside their drop-off month, and those missing from that month's file."""
    return files.misfiled_trips(read_table(spark, data_dir, "trips"))


def delivery_audit(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rejected, new and duplicate rows in each late delivery, without merging it."""
    return files.delivery_audit(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "trips_late"),
        rules,
    )


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct counts and ranges for each column of each raw monthly file."""
    return files.profile_columns(read_table(spark, data_dir, "trips"))


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, adding each one's occurrence count and first and last source month."""
    return duplicates.deduplicate_records(read_table(spark, data_dir, "trips"))


def duplicate_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct records that the reports count as one trip, and list the columns that differ."""
    return duplicates.find_trip_collisions(read_table(spark, data_dir, "trips"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster re-sent records whose timestamps differ by seconds, and identify each cluster's canonical record."""
    return near_duplicates.find_near_duplicate_clusters(
        read_table(spark, data_dir, "trips")
    )


def reconcile_amounts(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile totals with the sum of their charges, per vendor and payment type."""
    return amounts.reconcile_amounts(
        valid_records(read_table(spark, data_dir, "trips"), rules)
    )


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to the cancelled charges that cleaning leaves in the reports."""
    return amounts.match_reversals(read_table(spark, data_dir, "trips"))


def monthly_report_net(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report monthly trip counts and revenue, both gross and net of reversed trips."""
    return amounts.report_net_of_reversals(read_table(spark, data_dir, "trips"), rules)


def amount_outliers(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find clean trips whose amount is a high outlier for their rate category and distance."""
    return amounts.amount_outliers(
        plausible_trips(read_table(spark, data_dir, "trips"), rules)
    )


def validate_reports(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build a period's weekly and monthly reports and run the pre-publication checks."""
    rows = filter_to_period_files(read_table(spark, data_dir, "trips"), rules.period)
    summary = materialize(build_daily_summary(clean_trips(rows, rules)))
    return fresh_reports.validate_reports(
        weekly_report(summary), monthly_report(summary)
    )


def validate_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved weekly file has the standard header, well-formed lines and plausible values."""
    return saved_reports.validate_weekly_files(
        read_table(spark, data_dir, "report_lines")
    )


def validate_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved monthly report has all three sheets, with complete and unique rows."""
    return saved_reports.validate_monthly_sheets(
        read_table(spark, data_dir, "report_sheets")
    )


def compare_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both versions of each saved weekly report have the same header and length."""
    return saved_reports.compare_files(read_table(spark, data_dir, "report_lines"))


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every week and metric that differs between the two versions of a saved weekly report."""
    return saved_reports.reconcile_files(read_table(spark, data_dir, "report_lines"))


def balance_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved weekly file's trip count matches the three monthly sheets from the same run."""
    lines = read_table(spark, data_dir, "report_lines")
    sheets = read_table(spark, data_dir, "report_sheets")
    return saved_reports.balance_reports(lines, sheets)
