"""Tests for prefiltering a large table by a small table's join keys, and for the jobs that rely on it."""

import re

import pytest

from farelens.config import DEFAULT_RULES
from farelens.operators import joins
from farelens.plans import reissue
from farelens.quality.amounts import match_reversals
from farelens.quality.duplicates import find_trip_collisions
from farelens.quality.files import delivery_audit
from tests.builders import collect_multiset, make_df, record, values
from tests.plans import get_final_plan

TRIPS = [record(seconds=100 + i) for i in range(60)]


@pytest.fixture(autouse=True)
def small_broadcasts(monkeypatch):
    """Set the broadcast row limit below the number of trips being looked up."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 40)
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (40,))


def assert_unsalted_broadcast_semi_join(df):
    plan = get_final_plan(df)
    assert re.search("BroadcastHashJoin .*LeftSemi", plan) and "_salt" not in plan


def test_audit_does_not_replicate_delivered_trips(spark):
    late_df = make_df(spark, TRIPS).selectExpr("*", "DATE '2022-04-05' AS delivered_on")
    audit_df = delivery_audit(
        make_df(spark, [*TRIPS[:25], record(total_amount=7)]), late_df, DEFAULT_RULES
    )
    assert_unsalted_broadcast_semi_join(audit_df)
    assert values(audit_df, "rows_read", "new_trips", "duplicates") == [(60, 35, 25)]


def test_oversized_bloom_filter_is_not_broadcast_and_has_no_false_negatives(spark):
    filtered_df = joins.bloom_prefilter(spark.range(10_000), spark.range(0, 10_000, 10))
    assert "Broadcast" not in get_final_plan(filtered_df)
    candidate_ids = values(filtered_df, "id")
    assert set(range(0, 10_000, 10)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) < 3000


def test_reissue_does_not_replicate_changed_trips(spark):
    archive_df = make_df(
        spark, [*TRIPS, *({**trip, "source_month": "2022-03"} for trip in TRIPS[:10])]
    )
    changes_df = reissue._find_changed_trips(
        archive_df, make_df(spark, [record(total_amount=7)]), DEFAULT_RULES
    )
    assert_unsalted_broadcast_semi_join(changes_df)
    assert collect_multiset(changes_df, "in_old", "in_new") == {
        (True, False): 50,
        (False, True): 1,
    }


def test_many_collisions_are_found_without_shuffling_all_records(spark):
    collisions_df = find_trip_collisions(
        make_df(spark, [*TRIPS, *({**trip, "vendorid": 2} for trip in TRIPS[:50])])
    )
    assert_unsalted_broadcast_semi_join(collisions_df)
    assert collect_multiset(
        collisions_df, "copies", "variants", "differing_columns"
    ) == {(2, 2, "vendorid"): 50}


def test_many_reversals_are_matched_without_shuffling_all_records(spark):
    reversals_df = match_reversals(
        make_df(
            spark, [*TRIPS[5:], *({**trip, "total_amount": -10} for trip in TRIPS[:50])]
        )
    )
    assert_unsalted_broadcast_semi_join(reversals_df)
    assert collect_multiset(reversals_df, "cancelled", "unmatched") == {
        (1, 0): 45,
        (0, 1): 5,
    }
