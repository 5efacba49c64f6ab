"""Test column expressions against Python datetime and NumPy results."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from farelens import WeekStyle
from farelens.functions import calendar, clock, numeric, trip
from tests.builders import INFINITY, NAN, make_df, record, values


@pytest.fixture(params=["UTC", "America/New_York", "Australia/Lord_Howe"])
def any_time_zone(spark, request):
    config_key = "spark.sql.session.timeZone"
    original_time_zone = spark.conf.get(config_key)
    spark.conf.set(config_key, request.param)
    yield
    spark.conf.set(config_key, original_time_zone)


@pytest.mark.usefixtures("any_time_zone")
def test_calendar_keys_use_wall_clock_time_across_year_boundaries(spark):
    timestamps = [
        datetime(year, 12, 26) + timedelta(days=day, microseconds=offset_us)
        for year in range(2014, 2027)
        for day in range(12)
        for offset_us in (-1, 0)
    ]
    keys_df = make_df(spark, [record(timestamp, 0) for timestamp in timestamps]).select(
        calendar.year_month(),
        calendar.year_month_day(),
        calendar.year_week(),
        calendar.year_week(style=WeekStyle.LEGACY),
        calendar.day_type(),
        calendar.week_start(),
    )
    assert values(keys_df) == [
        (
            f"{timestamp:%Y-%m}",
            f"{timestamp:%Y-%m-%d}",
            f"{timestamp:%G-%V}",
            f"{timestamp:%Y-0%V}",
            2 if timestamp.weekday() >= 5 else 1,
            timestamp.date() - timedelta(days=timestamp.weekday()),
        )
        for timestamp in timestamps
    ]


def test_calendar_keys_are_null_for_null_timestamp(spark):
    keys_df = make_df(spark, [{}]).select(
        calendar.year_month(), calendar.year_week(), calendar.day_type()
    )
    assert values(keys_df) == [(None, None, None)]


@pytest.mark.usefixtures("any_time_zone")
def test_durations_preserve_fractional_seconds_and_ignore_dst(spark):
    trips = [
        ("2022-03-13 01:50", 2400),
        ("2022-11-06 00:50", 7200),
        ("2022-04-03 01:45", 59.999999),
    ]
    durations_df = make_df(spark, [record(*times) for times in trips]).select(
        trip.trip_seconds().alias("seconds")
    )
    assert values(durations_df, "seconds") == [seconds for _, seconds in trips]


@pytest.mark.usefixtures("any_time_zone")
def test_slots_align_to_wall_clock_before_epoch_and_in_dst_gaps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2022, 3, 13, 2, 15),
    ]
    slots_df = make_df(spark, zip(timestamps), {"at": "timestamp_ntz"}).select(
        clock.slot_number("at", 900).alias("slot")
    )
    starts_df = slots_df.select(clock.slot_start("slot", 900).alias("start"))
    assert values(starts_df, "start") == [
        datetime(1969, 12, 31, 23, 45),
        datetime(2022, 3, 13, 2, 15),
    ]


def test_rate_codes_are_truncated_and_invalid_codes_map_to_other(spark):
    codes = [1, 1.9, 2, 2.5, 0.5, -1.5, 99, None, NAN, INFINITY, 1e12]
    rates_df = make_df(spark, [record(ratecodeid=code) for code in codes]).select(
        trip.rate_code(), trip.rate_category()
    )
    assert values(rates_df) == [
        *[(1, "regular")] * 2,
        *[(2, "jfk")] * 2,
        (0, "other"),
        (-1, "other"),
        (99, "other"),
        *[(None, "other")] * 4,
    ]


def test_round_half_even_matches_numpy(spark):
    ties = [0.125, 0.545, 0.575, 1.015, *(np.arange(-2000, 2000) / 100 + 0.005)]
    rounded_df = make_df(spark, zip(ties), {"x": "double"}).select(
        numeric.round_half_even("x").alias("x")
    )
    assert values(rounded_df, "x") == np.round(ties, 2).tolist()


def test_percent_change_is_null_for_zero_or_null_baseline(spark):
    counts_df = make_df(
        spark, [(3, 2), (3, 0), (3, None)], {"now": "bigint", "then": "bigint"}
    )
    assert values(
        counts_df.select(numeric.percent_change(col("now"), col("then")))
    ) == [(50,), (None,), (None,)]


def test_numeric_parsing_accepts_only_strict_formats(spark):
    raw_values = [
        "60",
        "6.0E1",
        "-1.5",
        "+5",
        ".5",
        "5.",
        "5 ",
        "5\n",
        "NaN",
        "5d",
        "9" * 19,
    ]
    parsed_df = make_df(spark, zip(raw_values), {"x": "string"}).select(
        numeric.parse_decimal("x"), numeric.parse_count("x")
    )
    assert values(parsed_df) == [
        (60, 60),
        (60, None),
        (-1.5, None),
        *[(None, None)] * 7,
        (1e19, None),
    ]
