"""Persistent table of clean trips, shared by monthly loads, late deliveries and streaming ingestion."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, lit, struct, xxhash64

from farelens.config import CleaningRules, InputError
from farelens.functions.calendar import year_month
from farelens.operators.cleaning import plausible_trips
from farelens.operators.grouping import distinct_in_chunks
from farelens.reports.summary import DAILY_SUMMARY_SCHEMA, build_daily_summary
from farelens.schema import DROPOFF, TRIP_SCHEMA
from farelens.session import tuned
from farelens.sources import filesystem
from farelens.sources.bucketed_table import BucketedTable, MonthFileStats
from farelens.sources.tables import (
    collect_file_labels,
    read_table_or_empty,
    overwrite_table,
)
from farelens.sources.workspace import materialize, temporary_path

TARGET_FILE_BYTES = 128 << 20

_STORED_TRIP_SCHEMA = {**TRIP_SCHEMA, "trip_key": "bigint", "batch": "string"}
_TRIPS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 4
# A hash table of this many trips uses about 150 MB per task.
_MAX_HASHED_TRIPS = 1_000_000
_TRIPS_PER_PIECE = 500_000
# Each bucket split adds one file to every month partition it writes to.
_MAX_SPLITS_PER_BUCKET = 1024
# Above 200 shuffle partitions, a task buffers its entire input. This much Parquet is about a million trips.
_BYTES_PER_READ = 16 << 20


@dataclass(frozen=True)
class TripStore:
    """A directory-backed store of clean, deduplicated trips.

    * ``trips`` is partitioned by drop-off month and records the ``batch`` that first inserted each trip. It is
      bucketed by trip hash, so a merge shuffles only the incoming batch, unless that is too large for the buckets.
    * ``summaries`` holds each batch's daily summary, so that reports can be updated without rescanning
      the trips.
    * ``settings.json`` holds the cleaning rules and the bucket count. Opening a store with different rules fails.

    Merges insert only missing trips, and summaries are derived from the resulting table. Both are idempotent
    and safe to retry after an interruption, without a transaction log. Concurrent writers are not supported.

    ``buckets`` applies only to a new store. By default it is derived from the size of the first batch.
    """

    spark: SparkSession
    folder: str
    rules: CleaningRules
    buckets: int | None = None

    def __post_init__(self) -> None:
        self._stored_buckets()

    @property
    def table(self) -> BucketedTable:
        """The bucketed table backing :meth:`trips`."""
        buckets = self._stored_buckets() or _MIN_BUCKETS
        return BucketedTable(
            self.spark, f"{self.folder}/trips", _STORED_TRIP_SCHEMA, "trip_key", buckets
        )

    def trips(self) -> DataFrame:
        """Return the stored trips with their ``year_month`` and ``batch``."""
        return self.table.read().select(*TRIP_SCHEMA, "year_month", "batch")

    def summaries(self) -> DataFrame:
        """Return the daily summaries of all summarised batches, with their ``batch``."""
        return read_table_or_empty(
            self.spark,
            f"{self.folder}/summaries",
            {**DAILY_SUMMARY_SCHEMA, "batch": "string"},
        )

    def summarised_batches(self) -> set[str]:
        """Return the names of the summarised batches, including those that inserted no trips."""
        return self._batches_in("summaries/batch=*/_SUCCESS")

    def merge(self, rows: DataFrame, batch: str) -> None:
        """Clean raw rows and append the trips that are not already stored.

        The scan prunes months absent from the batch and skips row groups outside the batch's drop-off range.
        """
        validate_batch_name(batch)
        read_conf = {"spark.sql.files.maxPartitionBytes": _BYTES_PER_READ}
        with tuned(rows.sparkSession, read_conf), temporary_path(
            self.spark, "batch"
        ) as staging_path:
            deduplicated = distinct_in_chunks(plausible_trips(rows, self.rules))
            incoming = overwrite_table(
                _with_trip_keys(deduplicated), staging_path, "trips"
            )
            bound_exprs = (f"string({agg}({DROPOFF}))" for agg in ("min", "max"))
            trip_count, months, *bounds = incoming.selectExpr(
                "count(*)", "collect_set(year_month)", *bound_exprs
            ).first()
            self._begin(batch, trip_count, months)
            table = self.table
            in_range = col(DROPOFF).between(
                *(lit(ts).cast("timestamp_ntz") for ts in bounds)
            )
            with table.read_bucketed(months) as stored:
                new_trips = _filter_new_trips(
                    incoming, trip_count, stored.filter(in_range), table.buckets
                )
                table.append(new_trips.withColumn("batch", lit(batch)))
        if batch in self.summarised_batches():
            self._write_summary(batch)

    def retract(self, trips: DataFrame, batch_prefix: str) -> None:
        """Delete stored trips that match the clean ``trips`` and whose batch name starts with ``batch_prefix``.

        Only month partitions containing a match are rewritten. ``trips`` is evaluated multiple times.
        """
        table = self.table
        retractions = _with_trip_keys(trips)
        trip_count, months = retractions.selectExpr(
            "count(*)", "collect_set(year_month)"
        ).first()
        matches_prefix = col("batch").startswith(batch_prefix)
        # Without a hint, Spark estimates size from the compressed files and may broadcast the trips via the driver.
        join_hint = (
            "shuffle_hash"
            if trip_count <= table.buckets * _MAX_HASHED_TRIPS
            else "merge"
        )
        with table.read_bucketed(months) as stored:
            to_delete = materialize(
                _join_on_trip_key(
                    stored.filter(matches_prefix), retractions.hint(join_hint), "semi"
                )
            )
            for month in collect_file_labels(to_delete, "year_month"):
                in_month = col("year_month") == month
                table.rewrite(
                    month,
                    _join_on_trip_key(
                        stored.filter(in_month),
                        to_delete.filter(in_month).hint(join_hint),
                        "anti",
                    ),
                )
        for batch in self.summarised_batches():
            if months and batch.startswith(batch_prefix):
                self._renew_summary(batch, months)

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES
    ) -> dict[str, tuple[MonthFileStats, MonthFileStats]]:
        """Compact the small files written by batches and return each month's file stats before and after."""
        table, stats_by_month = self.table, {}
        for month in table.editions():
            before = table.files(month)
            table.compact(month, target_bytes)
            stats_by_month[month] = before, table.files(month)
        return stats_by_month

    def summarise(self) -> None:
        """Write a summary for every merged batch that does not have one yet."""
        for batch in sorted(
            self._batches_in("batches/batch=*") - self.summarised_batches()
        ):
            self._write_summary(batch)

    def _write_summary(self, batch: str) -> None:
        batch_trips = self.trips().filter(
            (col("batch") == batch) & col("year_month").isin(self._months_of(batch))
        )
        overwrite_table(
            build_daily_summary(batch_trips),
            f"{self.folder}/summaries",
            f"batch={batch}",
        )

    def _renew_summary(self, batch: str, months: Sequence[str]) -> None:
        """Recompute a batch's summary for ``months`` only, without scanning the trips of other months."""
        in_batch = col("batch") == batch
        unchanged = (
            self.summaries()
            .filter(in_batch & ~year_month("day").isin(months))
            .drop("batch")
        )
        recomputed = build_daily_summary(
            self.trips().filter(in_batch & col("year_month").isin(months))
        )
        overwrite_table(
            materialize(unchanged.unionByName(recomputed)),
            f"{self.folder}/summaries",
            f"batch={batch}",
        )

    def _batches_in(self, pattern: str) -> set[str]:
        paths = filesystem.glob(self.spark, f"{self.folder}/{pattern}")
        return {path.rpartition("batch=")[2].partition("/")[0] for path in paths}

    def _months_of(self, batch: str) -> list[str]:
        return (
            filesystem.read_text(self.spark, f"{self.folder}/batches/batch={batch}")
            or ""
        ).split()

    def _begin(self, batch: str, trips: int, months: Sequence[str]) -> None:
        """Initialise the settings if the store is new, then record the months the batch may write to."""
        if self._stored_buckets() is None:
            buckets = self.buckets or max(_MIN_BUCKETS, trips // _TRIPS_PER_BUCKET)
            settings = json.dumps(
                {"rules": json.loads(self.rules.as_json()), "buckets": buckets}
            )
            filesystem.write_text(self.spark, f"{self.folder}/settings.json", settings)
        affected_months = " ".join(sorted({*self._months_of(batch), *months}))
        filesystem.write_text(
            self.spark, f"{self.folder}/batches/batch={batch}", affected_months
        )

    def _stored_buckets(self) -> int | None:
        """Return the bucket count, or None for a new store. Raise if the stored rules are missing or differ."""
        text = filesystem.read_text(self.spark, f"{self.folder}/settings.json")
        if text is None:
            if filesystem.exists(self.spark, f"{self.folder}/trips"):
                raise InputError(
                    f"{self.folder} doesn't say under which rules its trips were stored"
                )
            return None
        settings = json.loads(text)
        if settings["rules"] != json.loads(self.rules.as_json()):
            raise InputError(
                f"{self.folder} was filled under other rules: {json.dumps(settings['rules'])}"
            )
        return settings["buckets"]


def validate_batch_name(batch: str) -> None:
    """Raise ``InputError`` if the batch name is not safe to use in a directory name."""
    if not re.fullmatch(r"[\w-]+", batch, re.ASCII):
        raise InputError(
            f"a batch name may hold only letters, digits, '_' and '-', unlike {batch!r}"
        )


def _with_trip_keys(trips: DataFrame) -> DataFrame:
    return trips.select(
        *TRIP_SCHEMA,
        xxhash64(*TRIP_SCHEMA).alias("trip_key"),
        year_month().alias("year_month"),
    )


def _filter_new_trips(
    trips: DataFrame, size: int, stored: DataFrame, buckets: int
) -> DataFrame:
    """Return the ``trips`` (``size`` distinct rows) that are missing from the bucketed ``stored`` table.

    If the batch is too large for the bucket count, each bucket is split into several partitions, at the cost of
    shuffling ``stored`` too. If a batch partition fits in memory, a shuffle hash join avoids sorting ``stored``.
    The anti join is written as a left outer join because Spark can't use the left side of an anti join as build side.
    """
    # Use a multiple of the bucket count so that each partition maps to a single bucket.
    num_partitions = buckets * min(
        max(1, ceil(size / (buckets * _TRIPS_PER_PIECE))), _MAX_SPLITS_PER_BUCKET
    )
    repartitioned = trips.repartition(num_partitions, "trip_key")
    if num_partitions > buckets:
        stored = stored.repartition(num_partitions, "trip_key")
    if size <= num_partitions * _MAX_HASHED_TRIPS:
        repartitioned = repartitioned.hint("shuffle_hash")
    return (
        _join_on_trip_key(repartitioned, stored, "left")
        .filter("twin_key IS NULL")
        .select(*trips.columns)
    )


def _join_on_trip_key(trips: DataFrame, other_trips: DataFrame, how: str) -> DataFrame:
    """Join identical trips, using ``trip_key`` as the only join key so that Spark can use the bucketing."""
    right = other_trips.select(
        col("trip_key").alias("twin_key"), array(struct(*TRIP_SCHEMA)).alias("twin")
    )
    # Compare the full trip with array_contains, because an equality would become a second join key.
    join_condition = (col("trip_key") == col("twin_key")) & array_contains(
        "twin", struct(*TRIP_SCHEMA)
    )
    return trips.join(right, join_condition, how)
