"""Test queries on small synthetic datasets against hand-computed results. January 3, 2022 is a Monday."""

from datetime import date, datetime

import pytest

from farelens.catalog import get_all_queries
from farelens.quality.saved_reports import HEADER
from farelens.schema import (
    ARCHIVE_SCHEMA,
    DELIVERED_TRIP_SCHEMA,
    DROPOFF,
    MONTHLY_SHEET_SCHEMA,
    PICKUP,
    RECORD_SCHEMA,
)
from farelens.sources.report_files import REPORT_LINES_SCHEMA
from tests.builders import INFINITY, NAN, record, values, write_parquet_file

_INTEGER_RECORD_SCHEMA = {
    **RECORD_SCHEMA,
    **DELIVERED_TRIP_SCHEMA,
    "payment_type": "int",
}
TABLE_SCHEMAS = {
    "trips": ARCHIVE_SCHEMA,
    "trips_reissued": {**ARCHIVE_SCHEMA, **_INTEGER_RECORD_SCHEMA},
    "trips_late": {
        "remark": "string",
        "delivered_on": "date",
        **dict(list(_INTEGER_RECORD_SCHEMA.items())[-2::-1]),
    },
    "zones": {"locationid": "bigint", "borough": "string", "zone_name": "string"},
    "report_periods": {
        "request_id": "bigint",
        "start_date": "string",
        "end_date": "string",
    },
    "report_lines": REPORT_LINES_SCHEMA,
    "report_sheets": {"run_id": "bigint", "sheet": "string", **MONTHLY_SHEET_SCHEMA},
}
ZONES = [(1, "North", "Mill"), (2, "South", "Quay"), (3, None, None)]
WEEK_LINE = "2020-01|60|900|300|0.1|20|3|3|99|15|100|"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns a set of rows with doubles rounded."""

    def run_query(query_name: str, *columns: str, **tables: list) -> set:
        for name, rows in tables.items():
            write_parquet_file(tmp_path / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
        rows = values(get_all_queries()[query_name](spark, str(tmp_path)), *columns)
        distinct_rows = {
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run_query


def make_distinct_trips(count: int, day: str, **overrides) -> list[dict]:
    """Build distinct trips on the given day, with pickups one minute apart."""
    return [record(f"{day} 10:{minute:02d}", **overrides) for minute in range(count)]


def make_report_lines(run_id: int, side: str, *lines: str) -> list[tuple]:
    return [
        (run_id, side, line_number, line)
        for line_number, line in enumerate(lines, start=3)
    ]


def test_month_range(run):
    periods = [
        (1, "2022-01-31", "2022-02-01"),
        (2, "2022-02-02", "2022-02-01"),
        (3, "2022-02-30", "2022-03-01"),
    ]
    bounds = datetime(2022, 1, 31), datetime(2022, 2, 1)
    assert run(
        "month_range",
        report_periods=[*periods, (4, " 2022-01-01", None)],
        trips=[record()] * 2,
    ) == {
        (1, "2022-01", *bounds, 0, "missing_file"),
        (1, "2022-02", *bounds, 2, "ready"),
        (2, "none", None, None, None, "reversed"),
        (3, "none", None, None, None, "bad_date"),
        (4, "none", None, None, None, "bad_date"),
    }


def test_dedupe_trips(run):
    trips = [
        record(extra=NAN),
        record(extra=None, source_month="2022-03"),
        record(store_and_fwd_flag="n", extra=-1),
    ]
    columns = (
        "store_and_fwd_flag",
        "extra",
        "copies",
        "first_source_month",
        "last_source_month",
    )
    assert run("dedupe_trips", *columns, trips=trips) == {
        ("N", None, 2, "2022-02", "2022-03"),
        ("n", -1, 1, "2022-02", "2022-02"),
    }


def test_validate_trips(run):
    trips = [
        record(),
        record(seconds=0),
        record(trip_distance=NAN),
        *[record(**{DROPOFF: None})] * 2,
    ]
    violations = {
        "complete": 2,
        "period": 2,
        "chronology": 3,
        "duration": 3,
        "speed": 4,
        "distance": 1,
    }
    violations |= {"amount": 0, "passengers": 0, "calendar_keys": 2, "week_label": 2}
    assert run("validate_trips", trips=trips) == {
        ("2022-02", rule, 5, n, n == 0) for rule, n in violations.items()
    }


def test_union_months(run):
    columns = (
        "source_table",
        "passenger_count",
        "airport_fee",
        "source_month",
        "remark",
        "delivered_on",
    )
    tables = {
        "trips": [record(passenger_count=1.5, airport_fee=2)],
        "trips_reissued": [record(passenger_count=2)],
        "trips_late": [
            record(
                passenger_count=3,
                airport_fee=2,
                remark=" A\nb",
                delivered_on=date(2022, 4, 5),
            )
        ],
    }
    assert run("union_months", *columns, **tables) == {
        ("trips", 1.5, 2, "2022-02", None, None),
        ("trips_reissued", 2, None, "2022-02", None, None),
        ("trips_late", 3, None, None, " A\nb", date(2022, 4, 5)),
    }


def test_monthly_report_whole_end_day(run):
    trips = [
        record("2022-03-30 23:50"),
        record("2022-03-31 12:00", trip_distance=2),
        record("2022-03-31 23:50"),
    ]
    trips.append(record("2022-03-31 13:00", source_month="2022-04"))
    assert run("monthly_report_whole_end_day", trips=trips) == {
        ("regular", "2022-03", 1, 2, 3, 2, 1)
    }


def test_monthly_subtotals(run):
    trips = [
        *make_distinct_trips(2, "2022-02-01"),
        record("2022-02-02"),
        record("2022-02-02", ratecodeid=2, passenger_count=3),
    ]
    metrics = {
        "regular": (3, 3, 3, 2, 1.5, 0.75),
        "jfk": (1, 1, 3, 1, 1, 0.25),
        "all": (4, 4, 6, 2, 2, 1),
    }
    assert run("monthly_subtotals", trips=trips) == {
        (category, month, day_type, *metrics[category])
        for category in metrics
        for month in ("2022-02", "all")
        for day_type in (1, 0)
    }


def test_weekly_variation_by_segment(run):
    trips = [
        *make_distinct_trips(4, "2022-01-01"),
        record("2022-01-12"),
        *make_distinct_trips(2, "2022-01-12", ratecodeid=None),
    ]
    assert run("weekly_variation_by_segment", trips=trips) == {
        ("2021-52", 4, 0, 0, 4, None, None, None),
        ("2022-02", 1, 0, 2, 3, -75, 0, 50),
    }


def test_daily_report(run):
    assert run(
        "daily_report",
        trips=[
            *make_distinct_trips(2, "2022-02-01"),
            *make_distinct_trips(3, "2022-02-08"),
            record("2022-02-09"),
        ],
    ) == {
        ("2022-02-01", 2, 2, 20, 2, 2, None),
        *[
            (f"2022-02-0{day}", 0, 0, 0, round(2 / day, 4), 2, None)
            for day in range(2, 8)
        ],
        ("2022-02-08", 3, 3, 30, 0.4286, 5, 50),
        ("2022-02-09", 1, 1, 10, 0.5714, 6, None),
    }


def test_hour_of_week_profile(run):
    trips = [
        record("2022-01-09 23:55", 600, trip_distance=5),
        record("2022-01-10", 1200, total_amount=20),
    ]
    empty_hours = {
        (day, hour, 0, 0, None, None)
        for day in range(1, 8)
        for hour in range(24)
        if (day, hour) != (1, 0)
    }
    assert run("hour_of_week_profile", trips=trips) == {
        (1, 0, 2, 2, 15, 12),
        *empty_hours,
    }


def test_weekly_percentiles(run):
    trips = [
        *make_distinct_trips(3, "2022-01-04"),
        record("2022-01-05", total_amount=50),
    ]
    assert run("weekly_percentiles", trips=trips) == {
        ("2022-01", "time", 4, 600, 600, 600, 0),
        ("2022-01", "distance", 4, 1, 1, 1, 0),
        ("2022-01", "amount", 4, 10, 38, 48.8, 17.3205),
    }


def test_monthly_distribution_drift(run):
    february_trips = [
        *make_distinct_trips(3, "2022-02-02", trip_distance=2),
        record("2022-02-03", trip_distance=2, total_amount=5),
    ]
    assert run(
        "monthly_distribution_drift",
        trips=make_distinct_trips(2, "2022-01-05") + february_trips,
    ) == {
        ("2022-02", "time", 4, 2, 0),
        ("2022-02", "distance", 4, 2, 1),
        ("2022-02", "amount", 4, 2, 0.25),
    }


def test_weekly_report_by_zone(run):
    trips = [
        record("2022-01-04"),
        record("2022-01-04", total_amount=20),
        record("2022-01-18", pulocationid=9),
    ]
    assert run(
        "weekly_report_by_zone", trips=[*trips, record(pulocationid=None)], zones=ZONES
    ) == {
        (1, "2022-01", "Mill", 2, 600, 1, 15, None),
        (1, "2022-02", "Mill", 0, None, None, None, -100),
        (1, "2022-03", "Mill", 0, None, None, None, None),
        (9, "2022-01", None, 0, None, None, None, None),
        (9, "2022-02", None, 0, None, None, None, None),
        (9, "2022-03", None, 1, 600, 1, 10, None),
    }


def test_borough_flows(run):
    trips = [record(dolocationid=zone) for zone in (2, 2, 3, 9, None)] + [
        record(pulocationid=None, trip_distance=4)
    ]
    assert run("borough_flows", trips=trips, zones=ZONES) == {
        ("2022-02", "North", "South", 1, 1, 1, 0.25),
        ("2022-02", "North", "Unknown", 3, 3, 3, 0.75),
        ("2022-02", "Unknown", "South", 1, 4, 1, 1),
    }


def test_top_routes(run):
    trips = [record(dolocationid=zone) for zone in (None, *range(1, 31))] + [
        record(dolocationid=30, total_amount=20)
    ]
    zone_names = {1: "Mill", 2: "Quay"}
    assert run("top_routes", trips=trips, zones=ZONES) == {
        ("regular", "2022-02", 1, 1, 30, "Mill", None, 2, 15),
        *[
            (
                "regular",
                "2022-02",
                zone + 1,
                1,
                zone,
                "Mill",
                zone_names.get(zone),
                1,
                10,
            )
            for zone in range(1, 20)
        ],
    }


def test_vendor_fault_days(run):
    fault_counts = {"2022-02-01": 1, "2022-02-15": 2, "2022-02-16": 5}
    trips = [
        record(day, trip_distance=int(i >= count))
        for day, count in fault_counts.items()
        for i in range(10)
    ]
    assert run(
        "vendor_fault_days",
        trips=[*trips, record("2022-02-17", 5), record(vendorid=None)],
    ) == {
        (1, date(2022, 2, 1), 10, 1, 0.1, None, False),
        (1, date(2022, 2, 15), 10, 2, 0.2, 0.1, False),
        (1, date(2022, 2, 16), 10, 5, 0.5, 0.2, True),
        (1, date(2022, 2, 17), 1, 1, 1, 0.35, False),
    }


def test_threshold_sensitivity(run):
    actual = run(
        "threshold_sensitivity",
        trips=[record(seconds=60), record(total_amount=500), record(total_amount=0)],
    )
    assert len(actual) == 64
    assert actual >= {
        (60, 60, 500, 2, 0, 330, 1, 255),
        (60, 40, 500, 1, 1, 600, 1, 500),
        (30, 150, 100, 1, 1, 60, 1, 10),
        (120, 150, 100, 0, 2, None, None, None),
    }


def test_accept_month_files(run):
    february_trips = [
        record(),
        record(),
        record(vendorid=2),
        record(ratecodeid=2.5),
        record("2022-02-09", ratecodeid=None),
    ]
    trips = [
        *february_trips,
        record("2022-02-28 09:00"),
        record(source_month="2022-03"),
    ]
    assert run("accept_month_files", trips=trips) == {
        ("2022-02", 6, 4, 2, 2, 1, 1, True),
        ("2022-03", 1, 0, 0, 0, 0, 0, False),
    }


def test_misfiled_trips(run):
    late_trips = [record(source_month="2022-04")] * 2 + [
        record("2022-02-03", source_month="2022-04")
    ]
    assert run(
        "misfiled_trips",
        trips=[record(), *late_trips, record("2023-01-05", source_month="2022-02")],
    ) == {
        ("2022-02", "2022-02", 0, 1, 1, 0),
        ("2022-04", "2022-02", 2, 3, 2, 1),
        ("2022-02", "2023-01", -11, 1, 1, 1),
    }


def test_delivery_audit(run):
    amounts = {date(2022, 4, 5): (10, 7, 7, 0), date(2022, 4, 12): (7, 8)}
    late_trips = [
        record(total_amount=amount, delivered_on=day)
        for day in amounts
        for amount in amounts[day]
    ]
    assert run("delivery_audit", trips=[record()], trips_late=late_trips) == {
        (date(2022, 4, 5), 4, 1, 1, 2),
        (date(2022, 4, 12), 2, 0, 1, 1),
    }


def test_profile_trip_columns(run):
    trips = [record(extra=extra) for extra in (None, NAN, -0.0, 0.0)]
    actual = run(
        "profile_trip_columns",
        trips=[*trips, record("2022-02-03", extra=2, store_and_fwd_flag="")],
    )
    assert len(actual) == 19
    assert actual >= {
        ("2022-02", "extra", 5, 1, 1, 2, 0, 2, None, None),
        ("2022-02", "mta_tax", 5, 5, 0, 0, None, None, None, None),
        ("2022-02", "store_and_fwd_flag", 5, 0, 0, 2, None, None, None, None),
        (
            "2022-02",
            PICKUP,
            5,
            0,
            0,
            2,
            None,
            None,
            datetime(2022, 2, 2, 10),
            datetime(2022, 2, 3),
        ),
    }


def test_reconcile_amounts(run):
    trips = [
        record(tip_amount=INFINITY),
        record(tip_amount=0.125),
        record(fare_amount=9.95),
    ]
    trips += [
        record(vendorid=2, tip_amount=1e18),
        record(vendorid=2),
        record(vendorid=None, extra=1e307),
    ]
    trips += [record(vendorid=3, tip_amount=5e16, extra=5e16)]
    trips += [record(vendorid=4, tip_amount=5e16), record(vendorid=4, extra=5e16)]
    assert run("reconcile_amounts", trips=trips) == {
        (1, 1, 3, 2, -7, 12),
        (2, 1, 2, 1, None, None),
        (None, 1, 1, 1, None, None),
        (3, 1, 1, 1, None, None),
        (4, 1, 2, 2, None, 5 * 10**18),
    }


@pytest.mark.parametrize(
    ("others", "figures"),
    [
        ([record(source_month="2022-03")], (1, 10, 0, 0)),
        ([record(passenger_count=2)], (2, 20, 1, 10)),
        ([record(vendorid=2, pulocationid=7, trip_distance=3)], (2, 20, 1, 10)),
        ([record(vendorid=2)], (1, 10, 1, 10)),
        (
            [record(passenger_count=2), record(total_amount=-10, payment_type=4)],
            (2, 20, 0, 0),
        ),
    ],
    ids=[
        "a copy",
        "a second charge",
        "another vendor's trip",
        "another vendor's equal trip",
        "two reversals",
    ],
)
def test_monthly_report_net(run, others, figures):
    trips = [record(), record(total_amount=-10), *others]
    assert run("monthly_report_net", trips=trips) == {
        ("regular", "2022-02", 1, *figures)
    }


def test_amount_outliers(run):
    peer_group = [record(total_amount=amount) for amount in (*range(1, 20), 46, 47)]
    undersized_group = [
        record(trip_distance=2, total_amount=amount) for amount in (*range(1, 19), 4000)
    ]
    columns = (
        "total_amount",
        "rate_category",
        "whole_miles",
        "peer_count",
        "upper_fence",
    )
    assert run(
        "amount_outliers", *columns, trips=peer_group * 2 + undersized_group
    ) == {(47, "regular", 1, 21, 46)}


def test_validate_weekly_reports(run):
    invalid_lines = [
        WEEK_LINE + "|",
        WEEK_LINE.replace("2020-01", "2020-1"),
        WEEK_LINE.replace("300", "901").replace("100", "0"),
    ]
    lines = make_report_lines(
        1, "baseline", HEADER, WEEK_LINE, WEEK_LINE
    ) + make_report_lines(1, "candidate", WEEK_LINE, *invalid_lines)
    assert run(
        "validate_weekly_reports",
        report_lines=lines + make_report_lines(2, "baseline", HEADER),
    ) == {
        (1, "baseline", True, 2, 0, 0, 0, 0, True),
        (1, "candidate", False, 2, 1, 1, 1, 1, False),
        (2, "baseline", True, 0, 0, 0, 0, 0, False),
    }


def test_validate_monthly_reports(run):
    valid_rows = [
        (1, sheet, "2020-01", 1, 5, 2, 2) for sheet in ("JFK", "Regular", "Others")
    ]
    invalid_rows = [
        (2, "jfk", "2020-01", 1, 5, NAN, 2),
        *[(2, "Others", None, None, 5, 2, 2)] * 2,
    ]
    assert run("validate_monthly_reports", report_sheets=valid_rows + invalid_rows) == {
        (1, 3, 0, 0, 0, 0, 0, True),
        (2, 3, 2, 1, 2, 3, 1, False),
    }


def test_balance_saved_reports(run):
    lines = make_report_lines(
        1, "baseline", WEEK_LINE, WEEK_LINE, WEEK_LINE, WEEK_LINE + "|"
    ) + make_report_lines(1, "candidate", HEADER, WEEK_LINE)
    lines += make_report_lines(
        2, "baseline", HEADER, *[WEEK_LINE.replace("100", "9" * 18)] * 10
    )
    sheets = [
        (1, "JFK", 150),
        (1, "Others", 50),
        (1, "jfk", 9),
        (1, "JFK", None),
        (3, "Regular", 4),
    ]
    sheets = [
        (run_id, sheet, "2020-01", 1, services) for run_id, sheet, services in sheets
    ]
    assert run("balance_saved_reports", report_lines=lines, report_sheets=sheets) == {
        (1, "baseline", 2, 200, 2, 200, 0, "balanced"),
        (1, "candidate", 1, 100, 2, 200, -100, "unbalanced"),
        (2, "baseline", 10, None, 0, None, None, "no_monthly"),
        (2, "candidate", 0, None, 0, None, None, "no_weekly"),
        *[
            (3, side, 0, None, 1, 4, None, "no_weekly")
            for side in ("baseline", "candidate")
        ],
    }


def test_diff_reissued_month(run):
    old_trips = [
        record(),
        record(vendorid=2),
        *[record(vendorid=3)] * 2,
        record(vendorid=None, ratecodeid=NAN),
    ]
    new_trips = [
        record(extra=5),
        record(vendorid=3),
        record(vendorid=4, total_amount=None),
    ]
    tables = {
        "trips": [*old_trips, record("2022-01-05")],
        "trips_reissued": [*new_trips, record(vendorid=None, ratecodeid=None)],
    }
    columns = (
        "vendorid",
        "change_type",
        "old_rows",
        "new_rows",
        "old_amount",
        "new_amount",
    )
    assert run("diff_reissued_month", *columns, **tables) == {
        (2, "removed", 1, 0, 10, None),
        (3, "changed", 2, 1, 20, 10),
        (4, "added", 0, 1, None, None),
    }


def test_stream_clean_trips(run):
    duplicates = [
        record(ratecodeid=code, source_month=month)
        for code, month in ((None, "2022-02"), (NAN, "2022-04"))
    ]
    trips = [
        *duplicates,
        record("2037-01-01", source_month="2022-04"),
        record(total_amount=7),
        record(seconds=59),
    ]
    assert run("stream_clean_trips", "ratecodeid", "total_amount", trips=trips) == {
        (None, 10),
        (1, 7),
    }
