"""Running totals over incoming rows, without deduplication.

A monitor's only state is the ``result`` table in the job's directory, stored as one small file per day or month.
Each micro-batch is partially aggregated before the shuffle, so a busy zone does not cause skew. The aggregates are
then merged into the affected files, each of which is replaced by a rename. Every file records its last batch ID,
which makes retries idempotent: a batch that Spark reruns after a failure skips files that already include it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from farelens.config import CleaningRules
from farelens.functions.calendar import day_of, year_month, year_month_day
from farelens.functions.clock import seconds_between, slot_number, slot_start
from farelens.operators.cleaning import first_failed_rule, filter_valid_rows
from farelens.operators.joins import broadcast_if_small
from farelens.reports.zones import UNKNOWN_BOROUGH
from farelens.schema import PICKUP, TRIP_SCHEMA, Columns, to_ddl
from farelens.sources import filesystem
from farelens.sources.tables import (
    create_empty_table,
    collect_file_labels,
    read_table_or_empty,
)
from farelens.sources.workspace import materialize, temporary_path
from farelens.streaming.inbox import AVAILABLE_NOW, Inbox, Trigger

# The columns that the monitors read from incoming files.
MONITOR_INPUT_SCHEMA: Columns = {
    "vendorid": "bigint",
    "pulocationid": "bigint",
    **TRIP_SCHEMA,
}

RULE_COUNTS_SCHEMA: Columns = {
    "vendorid": "bigint",
    "dropoff_date": "date",
    "outcome": "string",
    "row_count": "bigint",
}

BOROUGH_DEMAND_SCHEMA: Columns = {
    "borough": "string",
    "window_start": "timestamp_ntz",
    "pickups": "bigint",
    "passengers": "double",
}

BUSY_SESSIONS_SCHEMA: Columns = {
    "pulocationid": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "pickups": "bigint",
    "passengers": "double",
}

SESSION_GAP_SECONDS = 600


def read_monitor_table(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """Read a monitor's result table as of its latest batch."""
    return read_table_or_empty(spark, f"{folder}/result", columns)


def rule_violations(
    inbox: Inbox, folder: str, rules: CleaningRules, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Count rows per vendor, drop-off date and outcome: the first failed rule, or ``passed``."""
    outcome = coalesce(first_failed_rule(rules), lit("passed"))

    def merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("vendorid", "dropoff_date", "outcome").agg(
            expr("sum(row_count) AS row_count")
        )

    def aggregate(batch_df: DataFrame) -> DataFrame:
        return merge(
            batch_df.select("vendorid", day_of(), outcome, lit(1)).toDF(
                *RULE_COUNTS_SCHEMA
            )
        )

    return _start(
        inbox,
        aggregate,
        merge,
        coalesce(year_month("dropoff_date"), lit("undated")),
        folder,
        trigger,
    )


def borough_demand(
    inbox: Inbox,
    zones: DataFrame,
    folder: str,
    rules: CleaningRules,
    slide_seconds: int = 900,
    slides_per_window: int = 4,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count valid pickups and their passengers per borough over sliding windows.

    Pickups are pre-aggregated by slide interval, so only the aggregates are exploded into the overlapping windows.
    """
    borough_lookup = broadcast_if_small(
        zones.selectExpr("locationid AS pulocationid", "borough")
    )

    def merge(window_totals: DataFrame) -> DataFrame:
        return window_totals.groupBy("borough", "window_start").agg(*_pickup_sums())

    def aggregate(batch_df: DataFrame) -> DataFrame:
        return (
            filter_valid_rows(batch_df, rules)
            .join(borough_lookup, "pulocationid", "left")
            .fillna(UNKNOWN_BOROUGH, "borough")
            .groupBy("borough", slot_number(PICKUP, slide_seconds).alias("slide"))
            .agg(
                expr("count(*) AS pickups"), expr("sum(passenger_count) AS passengers")
            )
            .withColumn(
                "opening",
                expr(f"explode(sequence(slide - {slides_per_window - 1:d}, slide))"),
            )
            .withColumn("window_start", slot_start("opening", slide_seconds))
            .select(*BOROUGH_DEMAND_SCHEMA)
        )

    return _start(inbox, aggregate, merge, year_month("window_start"), folder, trigger)


def busy_spells(
    inbox: Inbox,
    folder: str,
    rules: CleaningRules,
    gap_seconds: int = SESSION_GAP_SECONDS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Sessionize each zone's valid pickups with a maximum gap of ``gap_seconds``. See :func:`read_busy_sessions`.

    A session window would sort all of a zone's pickups in one task. Instead, each batch is pre-aggregated by zone
    and time bucket of ``gap_seconds``, since pickups in one bucket always share a session. The buckets are then
    merged with the stored sessions for the same days, so a late pickup that bridges two sessions merges them.
    """
    day = year_month_day("first_pickup")

    def aggregate(batch_df: DataFrame) -> DataFrame:
        trips = filter_valid_rows(batch_df.dropna(subset="pulocationid"), rules)
        sessions = trips.select(
            "pulocationid", PICKUP, PICKUP, lit(1), "passenger_count"
        ).toDF(*BUSY_SESSIONS_SCHEMA)
        return _aggregate_sessions(
            sessions, day, slot_number("first_pickup", gap_seconds)
        )

    return _start(
        inbox,
        aggregate,
        lambda df: _merge_adjacent_sessions(df, gap_seconds, day),
        day,
        folder,
        trigger,
    )


def read_busy_sessions(
    spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Read the sessions written by :func:`busy_spells`, merging those that span midnight.

    The stored table splits sessions at midnight so that each day can be updated independently.
    """
    return _merge_adjacent_sessions(
        read_monitor_table(spark, folder, BUSY_SESSIONS_SCHEMA), gap_seconds
    )


def _pickup_sums() -> list[Column]:
    return [expr("sum(pickups) AS pickups"), expr("sum(passengers) AS passengers")]


def _aggregate_sessions(sessions: DataFrame, *group_keys: Column) -> DataFrame:
    aliased_keys = (key.alias(f"key_{index}") for index, key in enumerate(group_keys))
    bounds = expr("min(first_pickup) AS first_pickup"), expr(
        "max(last_pickup) AS last_pickup"
    )
    return (
        sessions.groupBy("pulocationid", *aliased_keys)
        .agg(*bounds, *_pickup_sums())
        .select(*BUSY_SESSIONS_SCHEMA)
    )


def _merge_adjacent_sessions(
    sessions: DataFrame, gap_seconds: int, *partition_keys: Column
) -> DataFrame:
    """Merge a zone's sessions that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("pulocationid", *partition_keys).orderBy("first_pickup")
    with_session_ids = sessions.withColumn(
        "reached",
        F.max("last_pickup").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    ).withColumn(
        "spell",
        count_if(seconds_between("reached", "first_pickup") > gap_seconds).over(window),
    )
    return _aggregate_sessions(with_session_ids, *partition_keys, col("spell"))


def _start(
    inbox: Inbox,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    file_key: Column,
    folder: str,
    trigger: Trigger,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch(
            materialize(aggregate(batch_df)),
            batch_id,
            merge,
            file_key,
            f"{folder}/result",
        )

    return inbox.watch_rows(
        MONITOR_INPUT_SCHEMA, process_batch, folder, "monitor", trigger
    )


def _merge_batch(
    totals: DataFrame,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
    file_key: Column,
    path: str,
) -> None:
    spark = totals.sparkSession
    files = {
        key: f"{path}/{key}.parquet"
        for key in collect_file_labels(totals.select(file_key.alias("file")), "file")
    }
    columns = {**dict(totals.dtypes), "last_batch": "bigint"}
    existing = [file for file in files.values() if filesystem.exists(spark, file)]
    stored = (
        spark.read.schema(to_ddl(columns)).parquet(*existing)
        if existing
        else create_empty_table(spark, columns)
    )
    committed = collect_file_labels(
        stored.filter(col("last_batch") >= batch_id).select(file_key.alias("file")),
        "file",
    )
    merged = merge(
        stored.drop("last_batch").unionByName(totals).filter(~file_key.isin(committed))
    )
    with temporary_path(spark, "draft", inside=path) as staging_dir:
        output_df = merged.withColumns(
            {"last_batch": lit(batch_id).cast("bigint"), "file": file_key}
        )
        output_df.repartition("file").write.option("maxRecordsPerFile", 0).parquet(
            staging_dir, partitionBy="file"
        )
        for key in sorted(files.keys() - committed):
            (staged_file,) = filesystem.glob(spark, f"{staging_dir}/file={key}/part-*")
            filesystem.publish(spark, staged_file, files[key])
