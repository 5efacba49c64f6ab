"""Entry points that run the write jobs against a directory of input tables.

Each job writes to a new scratch directory under the session's checkpoint directory and returns its output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelens.config import DEFAULT_RULES, CleaningRules, WeekStyle
from farelens.operators import cleaning
from farelens.operators.derived import with_calendar
from farelens.plans import (
    backfill,
    datasets,
    deliveries,
    export,
    month_load,
    reissue,
    republish,
    stored_reports,
)
from farelens.plans.trip_store import TripStore
from farelens.schema import TRIP_SCHEMA
from farelens.sources import report_files
from farelens.sources.monthly_files import (
    filter_to_period_files,
    load_period,
    store_months,
)
from farelens.sources.tables import collect_file_labels, read_table, union_trip_tables
from farelens.sources.workspace import scratch_path

# The date on which all monthly files for the default period were available.
_ARCHIVED_ON = date(2022, 4, 4)


def _write_monthly_files(spark: SparkSession, data_dir: str) -> str:
    return store_months(
        read_table(spark, data_dir, "trips"), scratch_path(spark, "archive")
    )


def _run_report_export(
    spark: SparkSession, data_dir: str, rules: CleaningRules, style: WeekStyle
) -> str:
    folder = scratch_path(spark, "reports")
    export.export_reports(
        spark, _write_monthly_files(spark, data_dir), folder, rules, style
    )
    return folder


def _build_batches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    archive_df = read_table(spark, data_dir, "trips")
    late_df = read_table(spark, data_dir, "trips_late")
    return deliveries.split_into_batches(archive_df, late_df)


def _build_merged_store(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> TripStore:
    store = TripStore(spark, scratch_path(spark, "store"), rules)
    for batch_name, raw_df in _build_batches(spark, data_dir).items():
        store.merge(raw_df, batch_name)
    return store


def _build_monthly_history(
    spark: SparkSession, data_dir: str, rules: CleaningRules, archived_on: date
) -> stored_reports.MonthlyHistory:
    history = stored_reports.MonthlyHistory(
        TripStore(spark, scratch_path(spark, "store"), rules), archived_on
    )
    batches = _build_batches(spark, data_dir)
    for batch_name in sorted(batches, key=history.arrival):
        history.apply(batches[batch_name], batch_name)
    return history


def export_reports(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Run the end-to-end report job on a period's monthly files and read back the four published files."""
    return export.read_published(
        spark, _run_report_export(spark, data_dir, rules, WeekStyle.ISO)
    )


def export_reports_legacy_weeks(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Run the end-to-end report job with legacy week labels and read back the weekly file."""
    return export.read_weekly(
        spark, _run_report_export(spark, data_dir, rules, WeekStyle.LEGACY)
    )


def load_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Load the six raw report columns, reading only the monthly files required for the period."""
    return load_period(spark, _write_monthly_files(spark, data_dir), rules.period)


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the published, reissued and late records, reconciling their schemas."""
    table_names = ("trips", "trips_reissued", "trips_late")
    return union_trip_tables(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def clean_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write the period's trips after removing duplicate, incomplete and implausible records."""
    raw_df = filter_to_period_files(read_table(spark, data_dir, "trips"), rules.period)
    return datasets.store_clean_trips(raw_df, scratch_path(spark, "clean"), rules)


def add_calendar(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the period's clean trips with rate category, month, day, week label and day type columns."""
    raw_df = filter_to_period_files(read_table(spark, data_dir, "trips"), rules.period)
    return with_calendar(cleaning.clean_trips(raw_df, rules))


def split_trips_by_segment(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write clean trips partitioned by rate category and return a manifest of the three segments."""
    return datasets.store_segments(
        read_table(spark, data_dir, "trips"), scratch_path(spark, "segments"), rules
    )


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write accepted and rejected raw rows to separate tables and return the rejected rows with their failed rules."""
    raw_df = read_table(spark, data_dir, "trips")
    quarantine_df = datasets.store_quarantine(
        raw_df, scratch_path(spark, "screened"), rules
    )
    return cleaning.nan_as_null(
        quarantine_df.select("source_month", *TRIP_SCHEMA, "failed_rules")
    )


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved weekly files into typed rows, quarantining invalid lines."""
    lines_df = read_table(spark, data_dir, "report_lines")
    return datasets.import_weekly_files(lines_df, scratch_path(spark, "weekly-import"))


def republish_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite saved weekly files deduplicated and sorted by week, in plain decimal notation, and read them back."""
    folder = scratch_path(spark, "republished")
    republish.republish_weekly_files(
        read_table(spark, data_dir, "report_lines"), folder
    )
    return republish.read_republished(spark, folder)


def read_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the saved monthly reports by sheet and read back only the JFK sheet."""
    folder = scratch_path(spark, "sheet-archive")
    report_files.write_sheet_archive(
        read_table(spark, data_dir, "report_sheets"), folder
    )
    return report_files.read_sheet(spark, folder, "JFK")


def append_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write the archive's monthly report, then append the report for late records without merging rows."""
    folder = scratch_path(spark, "appended")
    datasets.append_monthly_report(read_table(spark, data_dir, "trips"), folder, rules)
    return datasets.append_monthly_report(
        read_table(spark, data_dir, "trips_late"), folder, rules
    )


def backfill_weekly_reports(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write a weekly report for every valid requested period, reading the trips only once."""
    requests_df = read_table(spark, data_dir, "report_periods")
    archive_df = read_table(spark, data_dir, "trips")
    return backfill.backfill(
        requests_df, archive_df, scratch_path(spark, "backfill"), rules
    )


def resumable_month_load(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Load two monthly files, stop, resume using only persisted state, and return the load ledger."""
    archive_df = read_table(spark, data_dir, "trips")
    folder = scratch_path(spark, "store")
    months = collect_file_labels(archive_df, "source_month")

    def read_month(month: str) -> DataFrame:
        return archive_df.filter(archive_df["source_month"] == month)

    month_load.load_months(TripStore(spark, folder, rules), months[:2], read_month)
    resumed_store = TripStore(spark, folder, rules)
    month_load.load_months(resumed_store, months, read_month)
    return month_load.read_ledger(resumed_store)


def merge_late_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Merge each late delivery into the trip store and return the trips with their delivery dates."""
    return deliveries.read_delivered_trips(_build_merged_store(spark, data_dir, rules))


def compact_trip_store(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compact the small files that late deliveries create in the trip store and return per-month statistics."""
    return deliveries.compact_store(_build_merged_store(spark, data_dir, rules))


def upsert_weekly_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the stored weekly report after each late delivery."""
    report = stored_reports.WeeklyReport(
        TripStore(spark, scratch_path(spark, "store"), rules)
    )
    for batch_name, raw_df in _build_batches(spark, data_dir).items():
        report.apply(raw_df, batch_name)
    return report.read()


def monthly_report_history(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    archived_on: date = _ARCHIVED_ON,
) -> DataFrame:
    """Build the monthly report's SCD Type 2 history, adding a version whenever a late delivery changes a row."""
    return _build_monthly_history(spark, data_dir, rules, archived_on).read()


def monthly_report_as_of(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    archived_on: date = _ARCHIVED_ON,
) -> DataFrame:
    """Return the monthly report as of each requested date, using its stored history."""
    return _build_monthly_history(spark, data_dir, rules, archived_on).as_of_each(
        read_table(spark, data_dir, "report_dates")
    )


def replace_reissued_month(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite archived months with reissued files and return the new and old monthly metrics."""
    folder = scratch_path(spark, "archive")
    store_months(read_table(spark, data_dir, "trips"), folder)
    return reissue.replace_months(
        read_table(spark, data_dir, "trips_reissued"), folder, rules
    )


def retract_reissued_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply reissued files to the trip store and its reports, and count retracted and inserted trips per week."""
    archive_df = read_table(spark, data_dir, "trips")
    reissued_df = read_table(spark, data_dir, "trips_reissued")
    store = TripStore(spark, scratch_path(spark, "store"), rules)
    stored_reports.WeeklyReport(store).apply(archive_df, deliveries.ARCHIVE_BATCH)
    stored_reports.MonthlyReport(store).rebuild()
    return reissue.apply_to_store(reissued_df, archive_df, store).drop("late_services")


def diff_reissued_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journeys added, removed or changed by reissued files."""
    return reissue.diff_reissue(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "trips_reissued"),
    )
