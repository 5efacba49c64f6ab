"""Tests for jobs that persist results: idempotency, failure recovery and incremental writes."""

from dataclasses import replace
from datetime import date

import pytest

from farelens import InputError, Period
from farelens.config import DEFAULT_RULES
from farelens.plans import backfill, datasets, month_load, reissue, republish
from farelens.plans.deliveries import ARCHIVE_BATCH, compact_store, read_delivered_trips
from farelens.plans.stored_reports import MonthlyHistory, MonthlyReport, WeeklyReport
from farelens.plans.trip_store import TripStore
from farelens.quality.saved_reports import HEADER
from farelens.schema import ARCHIVE_SCHEMA, DELIVERED_TRIP_SCHEMA
from farelens.sources import filesystem
from farelens.sources.monthly_files import store_months
from farelens.sources.report_files import REPORT_LINES_SCHEMA
from tests.builders import (
    NAN,
    Interrupted,
    collect_multiset,
    get_file_mtimes,
    make_df,
    interrupt,
    record,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "store"), DEFAULT_RULES)


def test_merge_inserts_only_new_trips_and_is_idempotent(spark, store):
    store.merge(
        make_df(spark, [record("2022-01-05"), record(ratecodeid=NAN)]), ARCHIVE_BATCH
    )
    archive_mtimes = get_file_mtimes(store.folder)
    late_rows = [
        record("2022-01-05"),
        record(ratecodeid=None),
        record(total_amount=7),
        record(total_amount=7),
    ]
    store.merge(make_df(spark, late_rows, DELIVERED_TRIP_SCHEMA), "2022-04-05")
    merged_mtimes = get_file_mtimes(store.folder)
    store.merge(make_df(spark, late_rows, DELIVERED_TRIP_SCHEMA), "2022-04-05")
    assert (
        archive_mtimes.items()
        < merged_mtimes.items()
        == get_file_mtimes(store.folder).items()
    )
    assert collect_multiset(
        read_delivered_trips(store), "total_amount", "delivered_on"
    ) == {(10, None): 2, (7, date(2022, 4, 5)): 1}


def test_merge_rejects_path_traversal_in_batch_name(spark, store):
    with pytest.raises(InputError, match="batch name"):
        store.merge(make_df(spark, [record()]), "../elsewhere")


def test_existing_store_keeps_bucket_count_and_rejects_different_rules(spark, store):
    replace(store, buckets=3).merge(make_df(spark, [record()]), ARCHIVE_BATCH)
    assert (
        replace(
            store, rules=replace(DEFAULT_RULES, max_mph=100.0), buckets=9
        ).table.buckets
        == 3
    )
    assert spark.catalog.listTables(pattern="farelens*") == []
    for overrides in (
        {"max_mph": 80},
        {"period": Period.parse("2022-01-01", "2022-04-30")},
    ):
        with pytest.raises(InputError, match="other rules"):
            TripStore(spark, store.folder, replace(DEFAULT_RULES, **overrides))


def test_compaction_recovers_from_failure_and_skips_compact_partitions(
    spark, store, monkeypatch
):
    def make_batch(amount: int):
        return make_df(
            spark, [record(seconds=100 + n, total_amount=amount) for n in range(40)]
        )

    store.merge(
        make_batch(1).union(make_df(spark, [record("2022-01-05")])), ARCHIVE_BATCH
    )
    store.merge(make_batch(2), "2022-04-05")
    trips = collect_multiset(store.trips())
    january_mtimes = get_file_mtimes(f"{store.folder}/trips/year_month=2022-01")
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(filesystem, "write_text", interrupt)
        store.compact()
    assert collect_multiset(store.trips()) == trips

    columns = (
        "year_month",
        "services",
        "late_services",
        "amounts",
        "divisions",
        "files_before",
        "files_after",
    )
    assert sorted(values(compact_store(store), *columns)) == [
        ("2022-01", 1, 0, 10, 1, 1, 1),
        ("2022-02", 80, 40, 120, 4, 8, 4),
    ]
    compacted_mtimes = get_file_mtimes(store.folder)
    store.merge(make_batch(2), "2022-04-05")
    store.compact()
    assert (collect_multiset(store.trips()), get_file_mtimes(store.folder)) == (
        trips,
        compacted_mtimes,
    )
    assert get_file_mtimes(f"{store.folder}/trips/year_month=2022-01") == january_mtimes
    assert len(store.table.superseded()) == 2


@pytest.mark.parametrize("fatal_step", ["_renew_summary", "merge"])
def test_reissue_retry_updates_store_and_reports(spark, store, monkeypatch, fatal_step):
    duplicate = record("2022-01-12")
    unchanged = record("2022-02-08")
    february_rows = [
        unchanged,
        record("2022-02-09"),
        record("2022-03-09", ratecodeid=2),
        duplicate,
    ]
    archive_df = make_df(
        spark,
        [duplicate, *({**row, "source_month": "2022-02"} for row in february_rows)],
    )
    reissued_df = make_df(
        spark,
        [unchanged, record("2022-02-09", total_amount=30)],
        {**ARCHIVE_SCHEMA, **DELIVERED_TRIP_SCHEMA},
    )
    WeeklyReport(store).apply(archive_df, ARCHIVE_BATCH)
    january_mtimes = get_file_mtimes(f"{store.folder}/trips/year_month=2022-01")
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(TripStore, fatal_step, interrupt)
        reissue.apply_to_store(reissued_df, archive_df, store)

    weekly_df = reissue.apply_to_store(reissued_df, archive_df, store)
    assert sorted(
        values(
            weekly_df,
            "year_week",
            "total_services",
            "max_trip_amount",
            "retracted",
            "inserted",
        )
    ) == [
        ("2022-02", 1, 10, 0, 0),
        ("2022-06", 2, 30, 1, 1),
    ]
    assert collect_multiset(MonthlyReport(store).read(), "year_month", "services") == {
        ("2022-01", 1): 1,
        ("2022-02", 2): 1,
    }
    assert get_file_mtimes(f"{store.folder}/trips/year_month=2022-01") == january_mtimes
    if fatal_step == "merge":
        trip_mtimes = get_file_mtimes(f"{store.folder}/trips")
        assert collect_multiset(
            reissue.apply_to_store(reissued_df, archive_df, store)
        ) == collect_multiset(weekly_df)
        assert get_file_mtimes(f"{store.folder}/trips") == trip_mtimes


def test_delivery_rewrites_only_affected_and_following_week_partitions(spark, store):
    report = WeeklyReport(store)
    report.apply(
        make_df(spark, [record(f"2022-01-{day}") for day in ("04", "11", "18", "25")]),
        ARCHIVE_BATCH,
    )
    mtimes_before = get_file_mtimes(report.path)
    delivery_df = make_df(spark, [record("2022-01-12"), record("2022-01-25")])
    report.apply(delivery_df, "2022-04-05")
    mtimes_after = get_file_mtimes(report.path)
    assert {
        path.split("/")[0] for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"year_week=2022-02", "year_week=2022-03"}
    assert values(
        report.read().orderBy("year_week"),
        "total_services",
        "percentage_variation",
        "late_services",
    ) == [
        (1, None, 0),
        (2, 100, 1),
        (1, -50, 0),
        (1, 0, 0),
    ]
    report.apply(delivery_df, "2022-04-05")
    assert get_file_mtimes(report.path) == mtimes_after


def test_delivery_retry_updates_report_after_post_merge_failure(
    spark, store, monkeypatch
):
    report = WeeklyReport(store)
    delivery_df = make_df(spark, [record()])
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(TripStore, "summarise", interrupt)
        report.apply(delivery_df, "2022-04-05")
    report.apply(delivery_df, "2022-04-05")
    assert values(report.read(), "total_services") == [1]


def test_report_includes_trips_merged_directly_into_store(spark, store):
    report = WeeklyReport(store)
    store.merge(make_df(spark, [record("2022-02-01")]), ARCHIVE_BATCH)
    report.apply(make_df(spark, [record("2022-02-02")]), "2022-04-05")
    store.merge(
        make_df(spark, [record("2022-02-01"), record("2022-02-03")]), ARCHIVE_BATCH
    )
    report.apply(make_df(spark, []), "2022-04-12")
    assert values(report.read(), "total_services", "late_services") == [(3, 1)]


def test_history_closes_versions_without_altering_them(spark, store):
    history = MonthlyHistory(store, archived_on=date(2022, 4, 4))
    existing_df = make_df(spark, [record(trip_distance=0.1)])
    new_df = make_df(spark, [record(trip_distance=0.25)])
    for df, batch in [
        (existing_df, ARCHIVE_BATCH),
        (existing_df, "2022-04-05"),
        (new_df, "2022-04-12"),
        (existing_df, "2022-04-05"),
    ]:
        history.apply(df, batch)
    assert values(
        history.read().orderBy("valid_from"),
        "services",
        "distances",
        "valid_from",
        "valid_to",
    ) == [
        (1, 0.1, date(2022, 4, 4), date(2022, 4, 12)),
        (2, 0.35, date(2022, 4, 12), None),
    ]
    assert [
        values(history.as_of(date(2022, 4, day)), "services") for day in (3, 11, 12)
    ] == [[], [1], [2]]
    with pytest.raises(InputError, match="older than the latest version"):
        history.apply(new_df, "2022-04-06")


def test_interrupted_load_resumes_with_correct_ledger_counts(spark, store, monkeypatch):
    february_rows = [
        record("2022-02-02"),
        record("2022-02-03"),
        record("2022-01-05", source_month="2022-02"),
    ]
    rows = [
        record("2022-01-05"),
        record("2022-01-05"),
        *february_rows,
        record("2022-03-01", total_amount=0),
    ]
    months = DEFAULT_RULES.period.months
    dfs_by_month = {
        month: make_df(spark, [row for row in rows if row["source_month"] == month])
        for month in months
    }
    assert month_load.load_months(store, months[:1], dfs_by_month.get) == ["2022-01"]

    original_merge = TripStore.merge

    def merge_one_trip_then_fail(self, _df, batch):
        original_merge(self, make_df(spark, february_rows[:1]), batch)
        raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(TripStore, "merge", merge_one_trip_then_fail)
        month_load.load_months(store, months, dfs_by_month.get)

    assert month_load.load_months(store, months, dfs_by_month.get) == [
        "2022-02",
        "2022-03",
    ]
    assert month_load.load_months(store, months, dfs_by_month.get) == []
    assert store.trips().count() == 3
    assert sorted(values(month_load.read_ledger(store))) == [
        ("2022-01", 2, 0, 1, 1, 1),
        ("2022-02", 3, 0, 2, 1, 3),
        ("2022-03", 1, 1, 0, 0, 3),
    ]


def test_reissue_overwrites_by_source_month_and_is_resumable_and_idempotent(
    spark, tmp_path, monkeypatch
):
    duplicate = record("2022-02-08")
    store_months(
        make_df(
            spark,
            [record("2022-02-07"), duplicate, {**duplicate, "source_month": "2022-03"}],
        ),
        str(tmp_path),
    )
    march_mtimes = get_file_mtimes(tmp_path / "source_month=2022-03")
    reissued_df = make_df(
        spark,
        [record("2022-02-09", passenger_count=5)],
        {**ARCHIVE_SCHEMA, **DELIVERED_TRIP_SCHEMA},
    )
    metric_columns = ("old_services", "old_passengers", "services", "passengers")
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(
            reissue, "store_months", lambda *args: interrupt(store_months(*args))
        )
        reissue.replace_months(reissued_df, str(tmp_path), DEFAULT_RULES)
    resumed_df = reissue.replace_months(reissued_df, str(tmp_path), DEFAULT_RULES)
    rerun_df = reissue.replace_months(reissued_df, str(tmp_path), DEFAULT_RULES)
    assert (
        values(resumed_df, *metric_columns)
        == values(rerun_df, *metric_columns)
        == [(2, 2, 2, 6)]
    )
    next_result_df = reissue.replace_months(
        make_df(spark, [duplicate]), str(tmp_path), DEFAULT_RULES
    )
    assert values(next_result_df, *metric_columns) == [(2, 6, 1, 1)]
    assert get_file_mtimes(tmp_path / "source_month=2022-03") == march_mtimes
    assert (
        dict(spark.read.parquet(str(tmp_path), mergeSchema=True).dtypes)
        == ARCHIVE_SCHEMA
    )


def test_newly_empty_segment_is_overwritten(spark, tmp_path):
    datasets.store_segments(
        make_df(spark, [record(ratecodeid=2)]), str(tmp_path), DEFAULT_RULES
    )
    manifest_df = datasets.store_segments(
        make_df(spark, [record(ratecodeid=NAN)]), str(tmp_path), DEFAULT_RULES
    )
    assert sorted(
        values(manifest_df, "rate_category", "services", "missing_codes")
    ) == [
        ("jfk", 0, 0),
        ("other", 1, 1),
        ("regular", 0, 0),
    ]


def test_every_row_is_either_accepted_or_quarantined_with_all_its_columns(
    spark, tmp_path
):
    rows = [
        record(),
        record(),
        record(trip_distance=None),
        record(trip_distance=None),
        record(total_amount=-1),
    ]
    quarantine_df = datasets.store_quarantine(
        make_df(spark, rows), str(tmp_path), DEFAULT_RULES
    )
    assert quarantine_df.columns == [*ARCHIVE_SCHEMA, "failed_rules"]
    assert collect_multiset(quarantine_df, "failed_rules") == {
        "speed,distance": 2,
        "amount": 1,
    }
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/accepted")
    ) == collect_multiset(make_df(spark, rows[:2]))


def test_append_preserves_existing_rows(spark, tmp_path):
    datasets.append_monthly_report(
        make_df(spark, [record()]), str(tmp_path), DEFAULT_RULES
    )
    mtimes_before = get_file_mtimes(tmp_path)
    combined_df = datasets.append_monthly_report(
        make_df(spark, [record()], DELIVERED_TRIP_SCHEMA), str(tmp_path), DEFAULT_RULES
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert collect_multiset(combined_df) == {("regular", "2022-02", 1, 1, 1, 1): 2}


def test_malformed_report_lines_are_stored_verbatim(spark, tmp_path):
    # The last line is intentionally truncated.
    lines = [
        (1, "baseline", line_no, text)
        for line_no, text in enumerate([HEADER, "|" * 11, "2020-01|60"])
    ]
    schema = {
        "run_id": "bigint",
        "side": "string",
        "line_no": "int",
        "line_text": "string",
    }
    valid_df = datasets.import_weekly_files(
        make_df(spark, lines, schema), str(tmp_path)
    )
    assert values(valid_df) == [(1, "baseline", 1, *[None] * 12)]
    assert values(spark.read.parquet(f"{tmp_path}/bad_lines")) == [
        (*lines[2], "field_count")
    ]


def test_weekly_files_are_republished_in_canonical_format(spark, tmp_path):
    # All but the first two weekly rows are intentionally invalid.
    texts = [
        "b|60|1.20455E7|-0.0|1e-4|0.10|||||007|",
        "|" * 11,
        "b|1" + "|" * 10,
        "a|1e999" + "|" * 10,
        "a|1",
        HEADER,
    ]
    lines = [
        (1, "baseline", line_no, text)
        for line_no, text in enumerate([HEADER, *texts, "c\n" + "|" * 11], start=5)
    ]
    lines += [(1, "candidate", 1, HEADER), (2, "baseline", 1, texts[0])]
    expected = [
        (1, "baseline", 1, HEADER),
        (1, "baseline", 2, "|" * 11),
        (1, "baseline", 3, "b|60.0|12045500.0|-0.0|0.0001|0.1|||||7|"),
        (1, "candidate", 1, HEADER),
    ]
    republish.republish_weekly_files(
        make_df(spark, lines, REPORT_LINES_SCHEMA), str(tmp_path)
    )
    assert sorted(values(republish.read_republished(spark, str(tmp_path)))) == expected
    assert values(
        spark.read.parquet(f"{tmp_path}/quarantine").orderBy("run_id", "line_no"),
        "reason",
    ) == [
        *(
            "repeated_week",
            "bad_number",
            "field_count",
            "bad_number",
            "line_break",
            "unreadable_file",
        )
    ]
    republish.republish_weekly_files(
        make_df(spark, expected, REPORT_LINES_SCHEMA), str(tmp_path)
    )
    assert sorted(values(republish.read_republished(spark, str(tmp_path)))) == expected
    assert len(list(tmp_path.glob("files/*/*/part-*"))) == 2


def test_backfill_records_invalid_requests_and_filters_source_files_by_period(
    spark, tmp_path
):
    periods = [
        (1, "2022-01-01", "2022-01-31"),
        (2, "2022-01-01", "2022-02-01"),
        (3, "2022-02-02", "2022-02-01"),
    ]
    schema = {"request_id": "bigint", "start_date": "string", "end_date": "string"}
    requests_df = make_df(spark, [*periods, (4, None, "")], schema)
    archive_df = make_df(
        spark, [record("2022-01-05"), record("2022-01-06", source_month="2022-02")]
    )
    reports_df = backfill.backfill(
        requests_df, archive_df, str(tmp_path), DEFAULT_RULES
    )
    assert sorted(values(reports_df, "request_id", "total_services")) == [
        (1, 1),
        (2, 2),
    ]
    assert {
        path.split("/")[0] for path in get_file_mtimes(tmp_path / "weekly_reports")
    } == {"request_id=1", "request_id=2"}
    invalid_df = spark.read.parquet(f"{tmp_path}/invalid_requests")
    assert sorted(values(invalid_df, "request_id", "problem")) == [
        (3, "reversed"),
        (4, "bad_date"),
    ]
