"""Test the data quality checks on handcrafted bad data. The malformed report lines are synthetic."""

import random
from datetime import datetime, timedelta
from functools import partial
from itertools import combinations

import pytest

from farelens.operators import joins
from farelens.quality import amounts, duplicates, fresh_reports, saved_reports
from farelens.quality.near_duplicates import find_near_duplicate_clusters
from farelens.schema import DROPOFF, MONTHLY_REPORT_SCHEMA, PICKUP, WEEKLY_REPORT_SCHEMA
from tests import brute_force
from tests.builders import NAN, collect_multiset, make_df, record, values

LINES_SCHEMA = {
    "run_id": "bigint",
    "side": "string",
    "line_no": "int",
    "line_text": "string",
}
WEEK_LINE = "2020-01|60|900|300|0.1|20|3|3|99|15|100|"


def make_report_lines(run_id: int, side: str, *lines: str) -> list[tuple]:
    return [
        (run_id, side, line_no, text) for line_no, text in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize(
    "tick",
    [timedelta(seconds=1), timedelta(microseconds=1)],
    ids=["seconds", "microseconds"],
)
def test_near_duplicate_clusters_match_brute_force(spark, tick):
    rng = random.Random(4)
    max_offset = timedelta(seconds=60) // tick
    # The random points straddle a corner of the grid cells used to bucket records.
    corner = (datetime(2022, 2, 2, 10), datetime(2022, 2, 2, 10, 30))
    points = {
        tuple(time + rng.randint(-max_offset, max_offset) * tick for time in corner)
        for _ in range(400)
    }
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= timedelta(seconds=5)
    ]
    expected = [
        (*point, len(component), *min(component))
        for component in brute_force.components(edges)
        for point in component
    ]

    rows = [record(pickup, **{DROPOFF: dropoff}) for pickup, dropoff in points] * 2
    rows += [
        record(pickup, **{DROPOFF: dropoff}, total_amount=NAN)
        for pickup, dropoff in points
    ]
    clusters_df = find_near_duplicate_clusters(make_df(spark, rows))
    assert sorted(
        values(
            clusters_df, PICKUP, DROPOFF, "cluster_size", "kept_pickup", "kept_dropoff"
        )
    ) == sorted(expected)


def test_near_duplicates_cluster_transitively_until_gap_exceeds_tolerance(spark):
    start = datetime(2022, 2, 2)
    chained_rows = [record(start + timedelta(seconds=5 * step)) for step in range(2000)]
    unmatched_rows = [
        record(start - timedelta(seconds=5, microseconds=1)),
        record(start, vendorid=2),
    ]
    clusters_df = find_near_duplicate_clusters(
        make_df(spark, chained_rows + unmatched_rows)
    )
    assert collect_multiset(clusters_df, "cluster_size", "kept_pickup") == {
        (2000, start): 2000
    }


def test_collisions_list_differing_columns_and_treat_nan_as_null(spark):
    rows = [
        record(),
        record(),
        record(vendorid=None, store_and_fwd_flag="n"),
        record("2022-02-03", tip_amount=NAN),
        record("2022-02-03", tip_amount=None),
    ]
    collisions_df = duplicates.find_trip_collisions(make_df(spark, rows))
    assert values(collisions_df, "copies", "variants", "differing_columns") == [
        (3, 2, "store_and_fwd_flag,vendorid")
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_charge_matches_one_reversal_and_requires_non_null_join_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        joins,
        "broadcast_if_small",
        partial(joins.broadcast_if_small, max_rows=broadcast_limit),
    )
    rows = [
        record(),
        record(source_month="2022-03"),
        record(total_amount=-10, payment_type=3),
        record(total_amount=-10, payment_type=4),
        record(total_amount=-4),
        record(vendorid=None),
        record(vendorid=None, total_amount=-10),
        record("2022-02-09"),
    ]
    matched_df = amounts.match_reversals(make_df(spark, rows))
    assert set(
        values(
            matched_df,
            "vendorid",
            "amount",
            "reversals",
            "charges",
            "cancelled",
            "unmatched",
        )
    ) == {
        (1, 10, 2, 1, 1, 1),
        (1, 4, 1, 0, 0, 1),
        (None, 10, 1, 0, 0, 1),
    }


def test_malformed_lines_get_rejection_reason(spark):
    lines = make_report_lines(
        1,
        "baseline",
        saved_reports.HEADER,
        WEEK_LINE,
        "",
        WEEK_LINE.replace("0.1", "0,1"),
        saved_reports.HEADER,
    )
    lines += make_report_lines(
        1, "candidate", f"index|{saved_reports.HEADER}", WEEK_LINE
    )
    parsed_df = saved_reports.parse_lines(make_df(spark, lines, LINES_SCHEMA))
    assert sorted(values(parsed_df, "side", "line_no", "reason")) == [
        ("baseline", 2, None),
        ("baseline", 3, "field_count"),
        ("baseline", 4, "bad_number"),
        ("baseline", 5, "bad_number"),
        ("candidate", 1, "unreadable_file"),
        ("candidate", 2, "unreadable_file"),
    ]


def test_reconciliation_finds_differences_missed_by_header_and_row_count_check(spark):
    lines = make_report_lines(
        1,
        "baseline",
        saved_reports.HEADER,
        WEEK_LINE,
        WEEK_LINE.replace("2020-01", "2020-052"),
    )
    changed_line = WEEK_LINE.replace("|60|", "|6.0E1|") + "2.5"
    lines += make_report_lines(
        1,
        "candidate",
        saved_reports.HEADER,
        WEEK_LINE.replace("2020-01", "2019-52"),
        changed_line,
    )
    assert values(
        saved_reports.compare_files(make_df(spark, lines, LINES_SCHEMA)), "verdict"
    ) == ["match"]
    assert sorted(
        values(saved_reports.reconcile_files(make_df(spark, lines, LINES_SCHEMA)))
    ) == [
        (1, "2019-52", "year_week", "only_candidate", None, None),
        (1, "2020-01", "percentage_variation", "changed", None, "2.5"),
        (1, "2020-052", "year_week", "only_baseline", None, None),
    ]


def test_invalid_reports_fail_validation(spark):
    weekly_row = {
        "year_week": "22-1",
        "min_trip_time": 9,
        "mean_trip_time": 5,
        "max_trip_time": 10,
        "total_services": 0,
    }
    monthly_df = make_df(
        spark, [("jfk", "2022-01", 3, 1, 1, 1)], MONTHLY_REPORT_SCHEMA
    ).drop("passengers")
    checks_df = fresh_reports.validate_reports(
        make_df(spark, [weekly_row], WEEKLY_REPORT_SCHEMA), monthly_df
    )
    assert sorted(values(checks_df.filter("NOT passed").drop("passed"))) == [
        ("monthly", "bad_day_types", 1),
        ("monthly", "missing_categories", 2),
        ("monthly", "wrong_columns", 1),
        ("weekly", "bad_counts", 1),
        ("weekly", "bad_labels", 1),
        ("weekly", "bad_means", 1),
    ]
