"""Detect changes in reissued monthly files and propagate them to stored tables."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, xxhash64

from farelens.config import CleaningRules
from farelens.functions.calendar import year_week
from farelens.functions.numeric import round_half_even
from farelens.operators.cleaning import nan_as_null, filter_valid_rows, plausible_trips
from farelens.operators.joins import null_safe_join, bloom_prefilter
from farelens.plans.deliveries import ARCHIVE_BATCH
from farelens.plans.stored_reports import MonthlyReport, WeeklyReport
from farelens.plans.trip_store import TripStore
from farelens.reports.monthly import group_by_report_keys
from farelens.reports.summary import build_daily_summary
from farelens.schema import ARCHIVE_SCHEMA, JOURNEY_KEYS, MONTHLY_METRICS, TRIP_SCHEMA
from farelens.sources import filesystem
from farelens.sources.monthly_files import store_months
from farelens.sources.tables import (
    conform_to_schema,
    collect_file_labels,
    read_table_or_empty,
    overwrite_table,
)
from farelens.sources.workspace import materialize, stage_as_parquet

_FILE_JOURNEY_KEYS = ("source_month", *JOURNEY_KEYS)
_CORRECTABLE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "total_amount",
)


def _is_reissued(reissued_df: DataFrame) -> Column:
    return col("source_month").isin(collect_file_labels(reissued_df, "source_month"))


def diff_reissue(archive: DataFrame, reissued_df: DataFrame) -> DataFrame:
    """Return the journeys added, removed or changed in reissued files relative to the files they replace.

    Records have no ID, so they are matched on a composite key of vendor, timestamps and zones. A journey has changed
    if the row count differs for any combination of passenger count, distance, rate code and amount.
    """
    old_df = conform_to_schema(
        archive.filter(_is_reissued(reissued_df)), ARCHIVE_SCHEMA
    ).withColumn("is_new", lit(False))
    new_df = conform_to_schema(reissued_df, ARCHIVE_SCHEMA).withColumn(
        "is_new", lit(True)
    )
    journeys_df = (
        nan_as_null(old_df.unionByName(new_df))
        .groupBy(*_FILE_JOURNEY_KEYS, *_CORRECTABLE_COLUMNS)
        .agg(
            expr("count_if(NOT is_new) AS old_copies"),
            expr("count_if(is_new) AS new_copies"),
        )
        .groupBy(*_FILE_JOURNEY_KEYS)
        .agg(
            expr("any(old_copies != new_copies) AS differs"),
            *(expr(f"sum({side}_copies) AS {side}_rows") for side in ("old", "new")),
            *(
                expr(f"sum(total_amount * nullif({side}_copies, 0)) AS {side}_amount")
                for side in ("old", "new")
            ),
        )
    )
    change_type = expr(
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    )
    return journeys_df.filter("differs").select(
        *_FILE_JOURNEY_KEYS,
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        *(
            round_half_even(amount_col).alias(amount_col)
            for amount_col in ("old_amount", "new_amount")
        ),
    )


def replace_months(
    reissued_df: DataFrame, archive_folder: str, rules: CleaningRules
) -> DataFrame:
    """Overwrite reissued months in the archive and return the monthly report with new and previous (``old_``) metrics.

    Other months' files are unchanged, and reissued files are cast to the archive schema. A removed trip still
    counts if it exists in another file. The comparison is persisted before the overwrite, so rerunning a reissue
    or resuming it after a failure returns the same result.
    """
    trips_df = _flag_trip_presence(
        read_table_or_empty(reissued_df.sparkSession, archive_folder, ARCHIVE_SCHEMA),
        reissued_df,
        rules,
    )
    comparison_df = group_by_report_keys(
        build_daily_summary(trips_df, "in_old", "in_new")
    ).agg(
        *(
            expr(f"sum(if(in_new, {metric}, 0)) AS {metric}")
            for metric in MONTHLY_METRICS
        ),
        *(
            expr(f"sum(if(in_old, {metric}, 0)) AS old_{metric}")
            for metric in MONTHLY_METRICS
        ),
    )
    journaled_df = _write_journal_entry_if_new(
        lambda: comparison_df, f"{archive_folder}/_reissues/reports", reissued_df, rules
    )
    store_months(reissued_df, archive_folder)
    return journaled_df


def apply_to_store(
    reissued_df: DataFrame, archive: DataFrame, store: TripStore
) -> DataFrame:
    """Apply a reissue to a trip store loaded from ``archive`` and rebuild its weekly and monthly reports.

    Call this before :func:`replace_months`. Returns the weekly report with ``retracted`` and ``inserted`` trip counts.
    The changes are persisted first, so rerunning or resuming the job gives the same counts. A trip is retained
    if it exists in another monthly file, or if it was first loaded from a late delivery.
    """
    changes_df = _write_journal_entry_if_new(
        lambda: _find_changed_trips(archive, reissued_df, store.rules),
        f"{store.folder}/reissues",
        reissued_df,
        store.rules,
    )
    store.retract(changes_df.filter("in_old"), ARCHIVE_BATCH)
    store.merge(changes_df.filter("in_new"), f"{ARCHIVE_BATCH}-reissued")
    weekly_report = WeeklyReport(store)
    weekly_report.rebuild()
    MonthlyReport(store).rebuild()
    counts_df = changes_df.groupBy(year_week().alias("year_week")).agg(
        expr("count_if(in_old) AS retracted"), expr("count_if(in_new) AS inserted")
    )
    # Materialize the result because a later job overwrites files that the lazy plan would read.
    return materialize(
        weekly_report.read()
        .join(counts_df, "year_week", "left")
        .fillna(0, ["retracted", "inserted"])
    )


def _flag_trip_presence(
    archive: DataFrame, reissued_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Flag whether each distinct clean trip is in the archive before (``in_old``) and after (``in_new``) the reissue."""
    old_df = archive.select(
        *TRIP_SCHEMA,
        lit(True).alias("in_old"),
        (~_is_reissued(reissued_df)).alias("in_new"),
    )
    new_df = conform_to_schema(reissued_df, TRIP_SCHEMA).selectExpr(
        "*", "false AS in_old", "true AS in_new"
    )
    return (
        filter_valid_rows(old_df.unionByName(new_df), rules)
        .groupBy(*TRIP_SCHEMA)
        .agg(expr("any(in_old) AS in_old"), expr("any(in_new) AS in_new"))
    )


def _find_changed_trips(
    archive: DataFrame, reissued_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return clean trips that the reissue adds or removes. Other months are Bloom-filtered before deduplication."""
    is_reissued = _is_reissued(reissued_df)
    diff_df = stage_as_parquet(
        _flag_trip_presence(archive.filter(is_reissued), reissued_df, rules).filter(
            "in_old != in_new"
        ),
        "changes",
    )
    other_months_df = bloom_prefilter(
        plausible_trips(archive.filter(~is_reissued), rules),
        diff_df.select(*TRIP_SCHEMA),
    )
    return null_safe_join(
        diff_df, other_months_df.distinct(), list(TRIP_SCHEMA), "anti"
    )


def _write_journal_entry_if_new(
    build_entry: Callable[[], DataFrame],
    journal_path: str,
    reissued_df: DataFrame,
    rules: CleaningRules,
) -> DataFrame:
    """Write and return a journal entry, or reuse the latest one if its fingerprint of the rows and rules matches."""
    spark = reissued_df.sparkSession
    row_hash = xxhash64(*ARCHIVE_SCHEMA, *map(isnull, ARCHIVE_SCHEMA))
    checksum = (
        conform_to_schema(reissued_df, ARCHIVE_SCHEMA)
        .agg(count("*"), F.sum(row_hash.cast("decimal(20, 0)")))
        .first()
    )
    fingerprint = hashlib.sha256(
        f"{tuple(checksum)} {rules.as_json()}".encode()
    ).hexdigest()[:16]
    entries = sorted(
        path.split("/")[-2]
        for path in filesystem.glob(spark, f"{journal_path}/*/_SUCCESS")
    )
    if entries and entries[-1].endswith(fingerprint):
        return spark.read.parquet(f"{journal_path}/{entries[-1]}")
    return overwrite_table(
        build_entry(), journal_path, f"{len(entries):06d}-{fingerprint}"
    )
