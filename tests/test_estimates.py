"""Test that sketches and samples match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from math import ceil, sqrt
from operator import attrgetter

import numpy as np
import pytest

from farelens.config import DEFAULT_RULES
from farelens.operators.cleaning import plausible_trips
from farelens.reports import queries
from farelens.reports.distributions import PERCENTILES
from farelens.reports.sampling import stratified_sample
from farelens.reports.sketches import (
    estimate_distinct_counts,
    find_frequent_amounts,
    sketch_files,
)
from farelens.schema import MONTHLY_KEYS, PICKUP, ROUTE_KEYS, TRIP_SCHEMA
from farelens.sources.tables import read_table
from tests.builders import NAN, collect_multiset, make_df, record, values
from tests.comparison import fetch_rows


@pytest.fixture(params=["typical", "awkward"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        f"{request.param}_db"
    )


def test_percentiles_are_within_rank_error_bounds(spark, tables):
    data_dir, db = tables
    values_by_group = defaultdict(list)
    for row in fetch_rows(db, "clean_metrics"):
        for week in (row.year_week, "all"):
            values_by_group[week, row.metric].append(row.metric_value)
    estimates = {
        (row.year_week, row.metric): row
        for row in queries.approx_weekly_percentiles(spark, data_dir).collect()
    }
    assert estimates.keys() == values_by_group.keys()
    for group, row in estimates.items():
        metric_values = np.array(values_by_group[group])
        assert row.services == len(metric_values)
        assert (
            metric_values.min() <= row.p50 <= row.p90 <= row.p99 <= metric_values.max()
        )
        for name, rank in PERCENTILES.items():
            assert (metric_values < row[name]).sum() <= (rank + 0.002) * len(
                metric_values
            ) + 1
            assert (metric_values <= row[name]).sum() >= (rank - 0.002) * len(
                metric_values
            ) - 1


def test_distinct_counts_are_within_three_percent(spark, tables):
    data_dir, db = tables
    rows = fetch_rows(db, "raw_rows")

    def compute_exact_counts(subset):
        routes = {
            route for route in map(attrgetter(*ROUTE_KEYS), subset) if None not in route
        }
        return len(subset), len(set(map(attrgetter(*TRIP_SCHEMA), subset))), len(routes)

    estimates = queries.approx_distinct_trips(spark, data_dir).collect()
    assert sorted(estimate.source_month for estimate in estimates) == sorted(
        {row.source_month for row in rows}
    )
    for estimate in estimates:
        monthly_counts = compute_exact_counts(
            [row for row in rows if row.source_month == estimate.source_month]
        )
        cumulative_counts = compute_exact_counts(
            [row for row in rows if row.source_month <= estimate.source_month]
        )
        assert estimate.row_count == monthly_counts[0]
        assert estimate[2:] == pytest.approx(
            monthly_counts[1:] + cumulative_counts[1:], rel=0.03, abs=2
        )


def test_distinct_counts_distinguish_null_positions_and_handle_missing_routes(spark):
    rows = [
        record(
            passenger_count=None,
            trip_distance=1,
            pulocationid=None,
            source_month="2022-01",
        ),
        record(passenger_count=1, trip_distance=None),
        record(passenger_count=1, trip_distance=NAN),
    ]
    counts_df = estimate_distinct_counts(sketch_files(make_df(spark, rows)))
    assert sorted(values(counts_df)) == [
        ("2022-01", 1, 1, 0, 1, 0),
        ("2022-02", 2, 1, 1, 2, 1),
    ]


def test_frequent_amounts_include_all_heavy_hitters_and_exclude_rare_values(
    spark, tables
):
    data_dir, db = tables
    exact_counts = Counter(
        row.total_amount
        for row in fetch_rows(db, "raw_rows")
        if row.total_amount is not None
    )
    total = sum(exact_counts.values())
    estimates = values(queries.approx_frequent_amounts(spark, data_dir))
    assert {
        amount for amount, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for amount, estimated_rows, total_rows in estimates:
        assert total_rows == total
        assert exact_counts[amount] >= 0.0015 * total
        assert abs(estimated_rows - exact_counts[amount]) <= 0.0005 * total


@pytest.mark.parametrize(
    ("amounts", "expected"), [([None, NAN], []), ([0.0, -0.0, None], [(0, 2, 2)])]
)
def test_frequent_amounts_handle_missing_values_and_signed_zeros(
    spark, amounts, expected
):
    assert (
        values(
            find_frequent_amounts(
                make_df(spark, [record(total_amount=amount) for amount in amounts])
            )
        )
        == expected
    )


def test_sample_meets_stratum_quotas_and_is_uniform(spark, tables):
    data_dir, db = tables
    trips = list(map(attrgetter(*MONTHLY_KEYS, *TRIP_SCHEMA), fetch_rows(db, "clean")))
    sample = values(
        queries.stratified_trip_sample(spark, data_dir),
        *MONTHLY_KEYS,
        *TRIP_SCHEMA,
        "weight",
    )
    stratum_sizes = Counter(trip[:3] for trip in trips)
    assert Counter(row[:3] for row in sample) == {
        stratum: ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert len({row[:-1] for row in sample} & set(trips)) == len(sample)
    assert all(
        row[-1] == stratum_sizes[row[:3]] / ceil(stratum_sizes[row[:3]] / 100)
        for row in sample
    )
    percent_ranks = np.searchsorted(
        sorted(trip[3] for trip in trips), sorted(row[3] for row in sample)
    ) / len(trips)
    assert np.abs(percent_ranks - np.linspace(0, 1, len(sample))).max() < 3 / sqrt(
        len(sample)
    )


def test_sample_depends_on_seed_and_not_on_row_order(spark, awkward_dir):
    trips_df = plausible_trips(read_table(spark, awkward_dir, "trips"), DEFAULT_RULES)
    sample = collect_multiset(stratified_sample(trips_df, seed=1))
    assert (
        collect_multiset(
            stratified_sample(trips_df.union(trips_df).repartition(5, PICKUP), seed=1)
        )
        == sample
    )
    assert collect_multiset(stratified_sample(trips_df, seed=2)) != sample
