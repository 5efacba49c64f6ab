"""Streaming jobs that merge each trip exactly once into the stored trip table and its downstream reports.

Spark's ``dropDuplicates`` would keep a second copy of every trip ever seen in the state store. Here the
stored table is the only state. Merges are idempotent, so retrying a batch after a failure causes neither
data loss nor duplicates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelens.plans.ingest import ingest_files
from farelens.plans.stored_reports import StoredReport
from farelens.plans.trip_store import TripStore
from farelens.schema import TRIP_SCHEMA
from farelens.streaming.inbox import AVAILABLE_NOW, Inbox, Trigger


def into_store(
    inbox: Inbox, store: TripStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Clean incoming rows and append the trips that are not already in the store."""
    return _start(inbox, store.merge, store.folder, "trips", trigger)


def into_report(
    inbox: Inbox, report: StoredReport, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge incoming rows into a report's store, and update the report after each batch."""
    return _start(inbox, report.apply, report.store.folder, report.name, trigger)


def stream_to_table(
    inbox: Inbox, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest incoming files without cleaning. The result matches :func:`farelens.plans.ingest.ingest_folder`."""

    def ingest_batch(paths: list[str], batch_id: int) -> None:
        ingest_files(inbox.spark, paths, folder, _batch_name(batch_id))

    return inbox.watch_files(ingest_batch, folder, "ingest", trigger)


def _start(
    inbox: Inbox,
    handler: Callable[[DataFrame, str], None],
    folder: str,
    job: str,
    trigger: Trigger,
) -> StreamingQuery:
    return inbox.watch_rows(
        TRIP_SCHEMA,
        lambda df, batch_id: handler(df, _batch_name(batch_id)),
        folder,
        job,
        trigger,
    )


def _batch_name(batch_id: int) -> str:
    return f"stream-{batch_id:06d}"
