"""Boundary-value tests for the cleaning rules."""

from collections import Counter
from dataclasses import replace

from farelens import CleaningRules
from farelens.config import DEFAULT_RULES
from farelens.operators import cleaning
from farelens.quality.rule_effects import cleaning_audit
from farelens.schema import DROPOFF, PICKUP
from tests.builders import NAN, collect_multiset, make_df, record, values

# Each case pairs a row with a comma-separated list of all the rules it fails.
BOUNDARY_CASES = [
    (record("2022-01-01 00:00"), ""),
    (record("2022-01-04 08:00", 60, total_amount=5000), ""),
    (record("2022-01-31 23:30", 3600, trip_distance=100), ""),
    (record("2022-03-13 01:50", 2400, ratecodeid=None), ""),
    (record("2022-03-30 23:50", 600), ""),
    (record(seconds=500_000), ""),
    (record("2022-03-30 23:50", 600.000001), "period"),
    (record("2021-12-31 23:59:59"), "period"),
    (record(**{PICKUP: None}), "complete,period,chronology,duration,speed"),
    (record(**{DROPOFF: None}), "complete,period,chronology,duration,speed"),
    (record(passenger_count=None), "complete,passengers"),
    (record("2022-02-03", passenger_count=NAN), "complete,passengers"),
    (record(seconds=0), "chronology,duration,speed"),
    (record(seconds=-3600), "chronology,duration"),
    (record(seconds=59.5, trip_distance=0.1), "duration"),
    (record(seconds=3600, trip_distance=100.01), "speed"),
    (record(trip_distance=None), "speed,distance"),
    (record("2022-02-03", trip_distance=NAN), "speed,distance"),
    (record(trip_distance=0), "distance"),
    (record(total_amount=0), "amount"),
    (record(total_amount=5000.01), "amount"),
    (record(total_amount=NAN), "amount"),
    (record(passenger_count=0), "passengers"),
]
ROWS = [row for row, _ in BOUNDARY_CASES]


def test_each_row_fails_exactly_the_expected_rules(spark):
    df = make_df(spark, ROWS)
    failures_df = df.select(
        cleaning.failed_rules(DEFAULT_RULES), cleaning.first_failed_rule(DEFAULT_RULES)
    )
    assert values(failures_df) == [
        (failures, failures.split(",")[0] or None) for _, failures in BOUNDARY_CASES
    ]


def test_cleaning_returns_deduplicated_valid_rows_and_is_idempotent(spark):
    clean_df = cleaning.clean_trips(make_df(spark, ROWS * 3), DEFAULT_RULES)
    assert collect_multiset(clean_df, PICKUP) == Counter(
        row[PICKUP] for row, failures in BOUNDARY_CASES if not failures
    )
    assert collect_multiset(
        cleaning.clean_trips(clean_df, DEFAULT_RULES)
    ) == collect_multiset(clean_df)


def test_deduplicates_trips_on_six_columns_and_records_on_all_columns(spark):
    rows = [
        record(ratecodeid=None),
        record(ratecodeid=NAN, source_month="2022-03"),
        record(ratecodeid=NAN, vendorid=2),
    ]
    assert cleaning.clean_trips(make_df(spark, rows), DEFAULT_RULES).count() == 1
    assert cleaning.valid_records(make_df(spark, rows), DEFAULT_RULES).count() == 2


def test_thresholds_are_configurable(spark):
    df = make_df(
        spark,
        [
            record(seconds=45, trip_distance=0.1),
            record(trip_distance=20),
            record(total_amount=6000),
        ],
    )
    assert cleaning.clean_trips(df, DEFAULT_RULES).count() == 0
    lenient_rules = CleaningRules(
        DEFAULT_RULES.period, min_seconds=45, max_mph=120, max_amount=6000
    )
    assert cleaning.clean_trips(df, lenient_rules).count() == 3


def test_end_day_is_included_only_when_enabled(spark):
    df = make_df(
        spark, [record("2022-03-31 23:50", 599.999999), record("2022-03-31 23:50", 600)]
    )
    inclusive_rules = CleaningRules(replace(DEFAULT_RULES.period, include_end_day=True))
    assert cleaning.clean_trips(df, DEFAULT_RULES).count() == 0
    assert cleaning.clean_trips(df, inclusive_rules).count() == 1


def test_audit_accounts_for_every_row(spark):
    audit_df = cleaning_audit(make_df(spark, ROWS + ROWS[:2]), DEFAULT_RULES)
    assert sorted(values(audit_df)) == [
        (1, "duplicate", 2, 23),
        (2, "complete", 4, 19),
        (3, "period", 2, 17),
        (4, "chronology", 2, 15),
        (5, "duration", 1, 14),
        (6, "speed", 3, 11),
        (7, "distance", 1, 10),
        (8, "amount", 3, 7),
        (9, "passengers", 1, 6),
        (10, "kept", 6, 6),
    ]
