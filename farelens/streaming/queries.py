"""The streaming jobs, exposed as queries over a data directory.

Each query replays a table as incoming files, out of order and with a restart halfway through, and returns the
job's final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelens.config import DEFAULT_RULES, CleaningRules
from farelens.plans.deliveries import ARCHIVE_BATCH
from farelens.plans.stored_reports import MonthlyReport, WeeklyReport
from farelens.plans.trip_store import TripStore
from farelens.schema import DELIVERED_TRIP_SCHEMA, TRIP_SCHEMA, WEEKLY_REPORT_SCHEMA
from farelens.sources.tables import read_table
from farelens.sources.workspace import scratch_path
from farelens.streaming import monitors
from farelens.streaming.inbox import replay_as_stream
from farelens.streaming.trips import into_report, into_store


def stream_clean_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean trip files as they arrive, and store every trip exactly once."""
    store = TripStore(spark, scratch_path(spark, "store"), rules)
    replay_as_stream(
        read_table(spark, data_dir, "trips"),
        "source_month",
        TRIP_SCHEMA,
        partial(into_store, store=store),
    )
    return store.trips().select(*TRIP_SCHEMA)


def stream_weekly_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Refresh a stored, unrounded weekly report whenever trip files arrive."""
    report = WeeklyReport(TripStore(spark, scratch_path(spark, "store"), rules))
    replay_as_stream(
        read_table(spark, data_dir, "trips"),
        "source_month",
        TRIP_SCHEMA,
        partial(into_report, report=report),
    )
    return report.read().select(*WEEKLY_REPORT_SCHEMA)


def stream_monthly_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Merge late-arriving deliveries into the archive's monthly report, skipping duplicate trips."""
    report = MonthlyReport(TripStore(spark, scratch_path(spark, "store"), rules))
    report.apply(read_table(spark, data_dir, "trips"), ARCHIVE_BATCH)
    late_trips = read_table(spark, data_dir, "trips_late")
    replay_as_stream(
        late_trips,
        "delivered_on",
        DELIVERED_TRIP_SCHEMA,
        partial(into_report, report=report),
    )
    return report.read()


def stream_rule_violations(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count incoming rows by vendor, day and first failed cleaning rule."""
    folder = scratch_path(spark, "rule-monitor")
    job = partial(monitors.rule_violations, folder=folder, rules=rules)
    replay_as_stream(
        read_table(spark, data_dir, "trips"),
        "source_month",
        monitors.MONITOR_INPUT_SCHEMA,
        job,
    )
    return monitors.read_monitor_table(spark, folder, monitors.RULE_COUNTS_SCHEMA)


def stream_borough_demand(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count pickups and passengers per borough over one-hour windows that slide every 15 minutes."""
    folder = scratch_path(spark, "demand-monitor")
    zones = read_table(spark, data_dir, "zones")
    job = partial(monitors.borough_demand, zones=zones, folder=folder, rules=rules)
    replay_as_stream(
        read_table(spark, data_dir, "trips"),
        "source_month",
        monitors.MONITOR_INPUT_SCHEMA,
        job,
    )
    return monitors.read_monitor_table(spark, folder, monitors.BOROUGH_DEMAND_SCHEMA)


def stream_zone_busy_spells(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each zone's pickups with a maximum gap of ten minutes between consecutive pickups."""
    folder = scratch_path(spark, "spell-monitor")
    job = partial(monitors.busy_spells, folder=folder, rules=rules)
    replay_as_stream(
        read_table(spark, data_dir, "trips"),
        "source_month",
        monitors.MONITOR_INPUT_SCHEMA,
        job,
    )
    return monitors.read_busy_sessions(spark, folder)
