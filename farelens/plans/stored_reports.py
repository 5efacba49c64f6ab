"""Report tables stored alongside a trip store and updated incrementally as batches are merged.

After each batch, the report is recomputed from the store's daily summaries rather than its trips, and only
partitions with new or changed rows are overwritten. Applying a batch is idempotent: a rerun writes nothing,
and the next run recovers from a partial failure.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lead,
    lit,
)

from farelens.config import InputError, parse_date
from farelens.operators.joins import broadcast_if_small, null_safe_join
from farelens.plans.deliveries import ARCHIVE_BATCH, delivery_date, late_services
from farelens.plans.trip_store import TripStore
from farelens.reports import monthly, weekly
from farelens.schema import (
    MONTHLY_METRICS,
    MONTHLY_KEYS,
    MONTHLY_REPORT_SCHEMA,
    WEEKLY_REPORT_SCHEMA,
    Columns,
)
from farelens.sources.tables import (
    collect_file_labels,
    read_table_or_empty,
    overwrite_partitions,
    overwrite_table,
)
from farelens.sources.workspace import materialize


@dataclass(frozen=True)
class StoredReport(ABC):
    """Base class for report tables stored in a trip store's folder."""

    store: TripStore

    name: ClassVar[str]
    columns: ClassVar[Columns]
    partition: ClassVar[str]
    # Key and deterministic columns used for change detection. Sums of doubles are excluded: their last digit varies.
    compared: ClassVar[tuple[str, ...]]

    @abstractmethod
    def _current(self) -> DataFrame:
        """Compute the report for the trips currently in the store."""

    @property
    def path(self) -> str:
        """Path of the report table."""
        return f"{self.store.folder}/{self.name}"

    def read(self) -> DataFrame:
        """Read the stored report."""
        return read_table_or_empty(self.store.spark, self.path, self.columns)

    def apply(self, raw_df: DataFrame, batch_name: str) -> None:
        """Merge a batch of raw rows into the store, then upsert new and changed report rows."""
        self.store.merge(raw_df, batch_name)
        self.store.summarise()
        stored_df = self.read().selectExpr(*self.compared, "true AS unchanged")
        changed_partitions_df = (
            null_safe_join(self._current(), stored_df, self.compared, "left")
            .withColumn(
                "outdated",
                expr("any(unchanged IS NULL)").over(Window.partitionBy(self.partition)),
            )
            .filter("outdated")
        )
        overwrite_partitions(
            changed_partitions_df.select(*self.columns), self.path, self.partition
        )

    def rebuild(self) -> None:
        """Fully refresh the report from the summaries, dropping rows whose trips were all retracted."""
        self.store.summarise()
        overwrite_table(
            materialize(self._current().select(*self.columns)),
            self.store.folder,
            self.name,
            self.partition,
        )


class WeeklyReport(StoredReport):
    """The unrounded weekly report with ``late_services``. A late trip also changes the next week's variation."""

    name = "weekly_report"
    columns = {**WEEKLY_REPORT_SCHEMA, "late_services": "bigint"}
    partition = "year_week"
    compared = ("year_week", "total_services", "percentage_variation")

    def _current(self) -> DataFrame:
        return weekly.with_variation(
            weekly.compute_weekly_stats(self.store.summaries(), extra=[late_services()])
        )


class MonthlyReport(StoredReport):
    """The monthly report with ``late_services``."""

    name = "monthly_report"
    columns = {**MONTHLY_REPORT_SCHEMA, "late_services": "bigint"}
    partition = "year_month"
    compared = (*MONTHLY_KEYS, "services")

    def _current(self) -> DataFrame:
        return monthly.compute_monthly_totals(self.store.summaries(), late_services())


@dataclass(frozen=True)
class MonthlyHistory(StoredReport):
    """SCD Type 2 history of the monthly report, with a new row version for each date on which trips were added.

    The archive is treated as delivered on ``archived_on``. A delivery sets ``valid_to`` on the versions it
    supersedes and preserves their stored metrics exactly.
    """

    archived_on: date

    name = "monthly_history"
    columns = {**MONTHLY_REPORT_SCHEMA, "valid_from": "date", "valid_to": "date"}
    partition = "year_month"
    compared = (*MONTHLY_KEYS, "services", "valid_from", "valid_to")

    def apply(self, raw_df: DataFrame, batch_name: str) -> None:
        """Apply the archive or a dated delivery, rejecting new out-of-order batches that would rewrite history."""
        applied = self.store.summarised_batches()
        if batch_name not in applied and any(
            self.arrival(batch_name) < self.arrival(other) for other in applied
        ):
            raise InputError(
                f"batch {batch_name} is older than the latest version of {self.path}"
            )
        super().apply(raw_df, batch_name)

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return the monthly report as of the end of ``as_of_date``."""
        is_effective = (col("valid_from") <= as_of_date) & (
            isnull("valid_to") | (col("valid_to") > as_of_date)
        )
        return self.read().filter(is_effective).select(*MONTHLY_REPORT_SCHEMA)

    def as_of_each(self, lookups_df: DataFrame) -> DataFrame:
        """Join each lookup row to the report as of the end of its ``as_of`` date, including ``valid_from``.

        The report changes only on a few arrival dates, so each lookup is joined on the latest arrival on or before
        its date, avoiding a range join. Null dates and dates before the first arrival return no rows.
        """
        history_df = self.read()
        arrival_dates = lit(collect_file_labels(history_df, "valid_from")).cast(
            "array<date>"
        )
        snapshots_df = history_df.withColumn("arrival", explode(arrival_dates)).filter(
            "valid_from <= arrival AND (valid_to IS NULL OR valid_to > arrival)"
        )
        latest_arrival = array_max(
            F.filter(arrival_dates, lambda arrival: arrival <= col("as_of"))
        )
        joined_df = lookups_df.withColumn("arrival", latest_arrival).join(
            broadcast_if_small(snapshots_df), "arrival"
        )
        return joined_df.select(
            *lookups_df.columns, *MONTHLY_REPORT_SCHEMA, "valid_from"
        )

    def arrival(self, batch_name: str) -> date:
        """Return a batch's effective date. Batches must be applied in effective date order."""
        return (
            self.archived_on
            if batch_name.startswith(ARCHIVE_BATCH)
            else parse_date(batch_name)
        )

    def _current(self) -> DataFrame:
        summaries_df = self.store.summaries().withColumn(
            "valid_from", coalesce(delivery_date(), lit(self.archived_on))
        )
        version_window = Window.partitionBy(*MONTHLY_KEYS).orderBy("valid_from")
        versions_df = monthly.group_by_report_keys(summaries_df, "valid_from").agg(
            *(
                F.sum(F.sum(metric)).over(version_window).alias(metric)
                for metric in MONTHLY_METRICS
            ),
            lead("valid_from").over(version_window).alias("valid_to"),
        )
        join_keys = [*MONTHLY_KEYS, "valid_from", "services"]
        sum_cols = ("distances", "passengers")
        stored_df = self.read().selectExpr(
            *join_keys, *(f"{name} AS stored_{name}" for name in sum_cols)
        )
        return versions_df.join(stored_df, join_keys, "left").withColumns(
            {name: coalesce(f"stored_{name}", name) for name in sum_cols}
        )
