"""Test the reports on handcrafted trips and the zone graph against brute-force results."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import median_low

import pytest

from farelens import WeekStyle
from farelens.config import DEFAULT_RULES
from farelens.operators.cleaning import clean_trips
from farelens.reports import activity, distributions, monthly, queries, weekly
from farelens.reports.summary import DAILY_SUMMARY_SCHEMA, build_daily_summary
from farelens.schema import MONTHLY_REPORT_SCHEMA, TRIP_SCHEMA, WEEKLY_REPORT_SCHEMA
from farelens.sources.tables import read_table
from tests import brute_force
from tests.builders import make_df, record, values
from tests.comparison import fetch_rows

# Published trip counts and week-over-week percentage changes for the fourteen weeks of one quarter.
QUARTER_SERVICES = [
    112728,
    487607,
    534379,
    560228,
    519787,
    637660,
    687936,
    713176,
    708533,
    753359,
    753292,
    738523,
    761892,
    337192,
]
QUARTER_CHANGES = [
    None,
    332.55,
    9.59,
    4.84,
    -7.22,
    22.68,
    7.88,
    3.67,
    -0.65,
    6.33,
    -0.01,
    -1.96,
    3.16,
    -55.74,
]


@pytest.fixture
def quarter(spark):
    days = [
        date(2022, 1, 1),
        *(date(2022, 1, 3) + timedelta(weeks=week) for week in range(13)),
    ]
    return make_df(
        spark,
        [
            {"day": day, "services": trip_count}
            for day, trip_count in zip(days, QUARTER_SERVICES)
        ],
        DAILY_SUMMARY_SCHEMA,
    )


def test_weekly_report_matches_published_percentage_changes(quarter):
    report_df = weekly.weekly_report(quarter)
    labels = ["2021-52", *(f"2022-{week:02d}" for week in range(1, 14))]
    assert report_df.dtypes == list(WEEKLY_REPORT_SCHEMA.items())
    assert values(report_df, "year_week", "percentage_variation") == list(
        zip(labels, QUARTER_CHANGES)
    )


def test_legacy_labels_sort_early_january_last(quarter):
    report_df = weekly.weekly_report(quarter, WeekStyle.LEGACY)
    labels = [*(f"2022-{week:03d}" for week in range(1, 14)), "2022-052"]
    pct_changes = [None, *QUARTER_CHANGES[2:], -66.57]
    assert values(report_df, "year_week", "percentage_variation") == list(
        zip(labels, pct_changes)
    )


def test_percentage_change_uses_previous_non_empty_week(spark):
    trips = [
        record("2022-01-02 23:55", 600),
        record("2022-01-04", 100.005),
        record("2022-02-01"),
    ]
    report_df = weekly.weekly_report(
        build_daily_summary(make_df(spark, trips, TRIP_SCHEMA))
    )
    assert values(
        report_df,
        "year_week",
        "max_trip_time",
        "mean_trip_time",
        "total_services",
        "percentage_variation",
    ) == [
        ("2022-01", 600, 350.0, 2, None),
        ("2022-05", 600, 600, 1, -50),
    ]


def test_monthly_report_is_sorted_and_uses_dropoff_date(spark):
    trips = [
        record("2022-02-04 23:55", ratecodeid=1, trip_distance=0.125),
        record("2022-01-31 23:55", ratecodeid=1.5),
        record("2022-01-03", ratecodeid=None, passenger_count=4),
        record("2022-03-01", ratecodeid=2),
    ]
    report_df = monthly.monthly_report(
        build_daily_summary(make_df(spark, trips, TRIP_SCHEMA))
    )
    assert report_df.dtypes == list(MONTHLY_REPORT_SCHEMA.items())
    assert values(report_df) == [
        ("jfk", "2022-03", 1, 1, 1, 1),
        ("other", "2022-01", 1, 1, 1, 4),
        ("regular", "2022-02", 1, 1, 1, 1),
        ("regular", "2022-02", 2, 1, 0.125, 1),
    ]


def test_report_totals_match_clean_trip_count_despite_duplicates_and_repartitioning(
    spark, awkward_dir
):
    raw_df = read_table(spark, awkward_dir, "trips")
    summary_df = build_daily_summary(
        clean_trips(raw_df.union(raw_df).repartition(7), DEFAULT_RULES)
    )
    trip_count = clean_trips(raw_df, DEFAULT_RULES).count()
    assert sum(values(weekly.weekly_report(summary_df), "total_services")) == trip_count
    assert sum(values(monthly.monthly_report(summary_df), "services")) == trip_count


def test_adjacent_trips_do_not_overlap_and_long_trips_count_in_every_hour_spanned(
    spark,
):
    trips = [
        record("2022-03-13 00:30", 1800),
        record("2022-03-13 00:40", 1200),
        record("2022-03-13 01:00", 3 * 3600),
        record("2022-03-13 06:59:59.5", 60),
    ]
    hourly_rows = values(
        activity.trips_in_progress(make_df(spark, trips, TRIP_SCHEMA)).orderBy(
            "hour_start"
        )
    )
    assert [(start.hour, *metrics) for start, *metrics in hourly_rows] == [
        (0, 2, 2, 3000),
        (1, 1, 1, 3600),
        (2, 1, 1, 3600),
        (3, 1, 1, 3600),
        (6, 1, 1, 0.5),
        (7, 1, 1, 59.5),
    ]


def test_pickup_gaps_handle_ties_and_single_pickup(spark):
    rows = [
        record(f"2022-02-02 {time}")
        for time in ("08:00", "08:00", "10:00", "11:00", "13:00")
    ]
    rows += [
        record(pulocationid=2),
        record(pulocationid=3),
        record(pulocationid=3),
        record(pulocationid=None),
    ]
    assert sorted(values(activity.compute_pickup_gaps(make_df(spark, rows)))) == [
        (1, 5, 5400, 7200, datetime(2022, 2, 2, 8), 2),
        (2, 1, None, None, None, 0),
        (3, 2, 0, 0, datetime(2022, 2, 2, 10), 0),
    ]


def test_outlier_trimming_iterates_and_keeps_trips_at_threshold(spark):
    # With sixteen identical trips, a single outlier is always exactly four standard deviations from the mean.
    boundary_trips = [record("2022-01-04", 600.1)] * 16 + [record("2022-01-04", 7000.3)]
    trips_with_masked_outliers = [
        record("2022-01-11", seconds)
        for seconds in [600] * 30 + [700] * 30 + [90_000, 5000, 60]
    ]
    weekly_df = distributions.trimmed_weekly_durations(
        make_df(spark, boundary_trips + trips_with_masked_outliers, TRIP_SCHEMA)
    )
    assert sorted(values(weekly_df.drop("mean_trip_time"))) == [
        ("2022-01", 17, 17, 0, 7000.3),
        ("2022-02", 63, 60, 3, 700),
    ]


def test_weekly_extremes_ignore_duplicates(spark):
    trips = [record(total_amount=900)] * 50 + [
        record(total_amount=amount) for amount in (900.01, 20, 15, 12)
    ]
    extremes_df = distributions.find_weekly_extremes(
        make_df(spark, trips, TRIP_SCHEMA), count=3
    ).filter("metric = 'amount'")
    assert sorted(values(extremes_df, "trip_rank", "metric_value")) == [
        (1, 900.01),
        (2, 900),
        (3, 20),
    ]


@pytest.fixture
def seconds_by_route(awkward_db):
    route_durations = defaultdict(list)
    for row in fetch_rows(awkward_db, "valid_records"):
        route_durations[row.pulocationid, row.dolocationid].append(row.trip_seconds)
    return {
        route: durations
        for route, durations in route_durations.items()
        if None not in route
    }


def test_zone_rank_matches_reference_page_rank(spark, awkward_dir, seconds_by_route):
    edges = [(*route, len(durations)) for route, durations in seconds_by_route.items()]
    expected = brute_force.page_rank(edges, 0.85)
    ranked_zones = values(queries.zone_rank(spark, awkward_dir))
    assert {zone: score for zone, _, _, score in ranked_zones} == pytest.approx(
        expected, abs=1e-10
    )
    for zone, departures, arrivals, _ in ranked_zones:
        assert departures == sum(count for source, _, count in edges if source == zone)
        assert arrivals == sum(count for _, target, count in edges if target == zone)


def test_travel_times_match_brute_force(spark, awkward_dir, seconds_by_route):
    edges = [
        (source, target, int(median_low(durations)))
        for (source, target), durations in seconds_by_route.items()
        if source != target and len(durations) >= 3
    ]
    direct_seconds = {(source, target): seconds for source, target, seconds in edges}
    expected = [
        (*route, *cost_and_hops, direct_seconds.get(route))
        for route, cost_and_hops in brute_force.shortest_paths(edges).items()
    ]
    assert sorted(values(queries.zone_travel_times(spark, awkward_dir))) == sorted(
        expected
    )
