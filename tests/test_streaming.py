"""Tests for how streaming jobs handle late-arriving files, restarts and failed micro-batches."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from farelens.config import DEFAULT_RULES
from farelens.plans.stored_reports import MonthlyReport
from farelens.plans.trip_store import TripStore
from farelens.schema import DELIVERED_TRIP_SCHEMA, PICKUP, TRIP_SCHEMA
from farelens.sources import filesystem
from farelens.sources.mixed_files import read_rejected_files
from farelens.streaming import monitors
from farelens.streaming.inbox import AVAILABLE_NOW, Inbox, replay_as_stream
from farelens.streaming.trips import into_report, into_store
from tests.builders import (
    get_file_mtimes,
    make_df,
    interrupt,
    record,
    values,
    write_parquet_file,
)


def test_replay_delivers_rows_exactly_once_across_batches_and_runs(spark, tmp_path):
    months = ["2022-01", "2022-02", "2022-03", "2022-04"]
    runs = []

    def collect_batch(batch_df, _batch_id):
        runs[-1].append(values(batch_df, "total_amount"))

    def start_query(inbox):
        runs.append([])
        return inbox.watch_rows(
            TRIP_SCHEMA, collect_batch, str(tmp_path), "notes", AVAILABLE_NOW
        )

    source_df = make_df(
        spark,
        [record(source_month=month, total_amount=i) for i, month in enumerate(months)],
    )
    replay_as_stream(source_df, "source_month", TRIP_SCHEMA, start_query)
    assert [sorted(batches) for batches in runs] == [[[2], [3]], [[0], [1]]]


def test_batch_retry_after_post_write_failure_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    report = MonthlyReport(TripStore(spark, str(tmp_path / "store"), DEFAULT_RULES))
    write_parquet_file(
        tmp_path / "inbox" / "a.parquet", [record("2022-02-02"), record("2022-02-03")]
    )
    original_apply = MonthlyReport.apply

    def apply_then_fail(self, df, batch):
        original_apply(self, df, batch)
        raise RuntimeError("died before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died before"
    ):
        patch.setattr(MonthlyReport, "apply", apply_then_fail)
        into_report(Inbox(spark, str(tmp_path / "inbox")), report).awaitTermination()

    write_parquet_file(
        tmp_path / "inbox" / "b.parquet", [record("2022-02-03"), record("2022-02-04")]
    )
    into_report(Inbox(spark, str(tmp_path / "inbox")), report).awaitTermination()
    assert values(report.read(), "services") == [3]
    assert report.store.trips().count() == 3


def test_late_pickup_in_old_file_merges_sessions_despite_future_timestamp(
    spark, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    monitor_dir = str(tmp_path / "monitor")

    def run_and_collect_sessions():
        monitors.busy_spells(
            Inbox(spark, str(inbox_dir)), monitor_dir, DEFAULT_RULES
        ).awaitTermination()
        return sorted(
            values(
                monitors.read_busy_sessions(spark, monitor_dir),
                "first_pickup",
                "pickups",
            )
        )

    pickups = [
        datetime(2022, 2, 2, 10),
        datetime(2022, 2, 2, 10, 20),
        datetime(2022, 2, 2, 10, 30, 0, 1),
    ]
    write_parquet_file(
        inbox_dir / "first.parquet", [*map(record, pickups), record("2037-01-01")]
    )
    assert run_and_collect_sessions() == [(pickup, 1) for pickup in pickups]

    write_parquet_file(inbox_dir / "late.parquet", [record("2022-02-02 10:10")])
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(inbox_dir / "late.parquet", (old_mtime, old_mtime))
    assert run_and_collect_sessions() == [(pickups[0], 3), (pickups[2], 1)]


def test_batch_rewrites_only_affected_days_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    inbox_dir = tmp_path / "inbox"
    monitor_dir = str(tmp_path / "monitor")
    original_publish = filesystem.publish

    def run_monitor():
        monitors.busy_spells(
            Inbox(spark, str(inbox_dir)), monitor_dir, DEFAULT_RULES
        ).awaitTermination()

    write_parquet_file(
        inbox_dir / "a.parquet",
        [record("2022-02-02 23:55"), record("2022-02-03 00:05"), record("2022-02-09")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        patch.setattr(
            filesystem, "publish", lambda *args: interrupt(original_publish(*args))
        )
        run_monitor()
    run_monitor()
    mtimes_before = get_file_mtimes(f"{monitor_dir}/result")
    write_parquet_file(inbox_dir / "b.parquet", [record("2022-02-03 00:15")])
    run_monitor()
    assert [
        name
        for name, _ in get_file_mtimes(f"{monitor_dir}/result").items()
        - mtimes_before.items()
    ] == ["2022-02-03.parquet"]
    assert sorted(
        values(
            monitors.read_busy_sessions(spark, monitor_dir),
            "first_pickup",
            "last_pickup",
            "pickups",
        )
    ) == [
        (datetime(2022, 2, 2, 23, 55), datetime(2022, 2, 3, 0, 15), 3),
        (datetime(2022, 2, 9), datetime(2022, 2, 9), 1),
    ]


def test_invalid_files_are_reported_without_blocking_valid_files(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    store = TripStore(spark, str(tmp_path / "store"), DEFAULT_RULES)
    write_parquet_file(
        inbox_dir / "cut.parquet",
        [record()],
        {name: TRIP_SCHEMA[name] for name in list(TRIP_SCHEMA)[:-1]},
    )
    write_parquet_file(
        inbox_dir / "texts.parquet",
        [record(**{PICKUP: "soon"})],
        {**TRIP_SCHEMA, PICKUP: "string"},
    )
    # Simulate a corrupt Parquet file.
    (inbox_dir / "broken.parquet").write_text("not what its name says")
    write_parquet_file(inbox_dir / "doubles.parquet", [record()], TRIP_SCHEMA)
    write_parquet_file(
        inbox_dir / "whole numbers [5%].parquet",
        [record(), record(total_amount=7)],
        DELIVERED_TRIP_SCHEMA,
    )
    into_store(Inbox(spark, str(inbox_dir)), store).awaitTermination()
    assert sorted(values(store.trips(), "total_amount")) == [7, 10]
    assert sorted(
        (os.path.basename(path), *details)
        for path, *details in values(read_rejected_files(spark, store.folder))
    ) == [
        ("broken.parquet", "is not a Parquet file", None),
        ("cut.parquet", "lacks required columns: total_amount", "total_amount"),
        ("texts.parquet", f"has columns of another kind: {PICKUP}", None),
    ]


def test_running_monitor_refreshes_table_without_stateful_operators(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    monitor_dir = str(tmp_path / "monitor")
    inbox_dir.mkdir()
    trigger = {"processingTime": "100 milliseconds"}
    query = monitors.rule_violations(
        Inbox(spark, str(inbox_dir)), monitor_dir, DEFAULT_RULES, trigger
    )
    try:
        for file_count in (1, 2):
            write_parquet_file(tmp_path / "upload.parquet", [record(total_amount=0)])
            (tmp_path / "upload.parquet").rename(inbox_dir / f"{file_count}.parquet")
            query.processAllAvailable()
            counts_df = monitors.read_monitor_table(
                spark, monitor_dir, monitors.RULE_COUNTS_SCHEMA
            )
            assert values(counts_df, "outcome", "row_count") == [("amount", file_count)]
        assert query.lastProgress.stateOperators == []
    finally:
        query.stop()
