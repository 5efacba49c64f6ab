"""Test the models against least-squares fits, held-out records and injected anomalies."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from farelens.config import DEFAULT_RULES
from farelens.models import (
    anomalies,
    demand,
    duration,
    queries,
    rate_imputation,
    tariff,
    trip_kinds,
)
from farelens.operators.cleaning import valid_records
from farelens.schema import DROPOFF, PICKUP, RATE_CATEGORIES, RECORD_SCHEMA, TRIP_SCHEMA
from farelens.sources.tables import read_table
from tests.builders import INFINITY, make_df, record, values
from tests.comparison import fetch_rows

MARCH = datetime(2022, 3, 1)


def test_tariffs_match_least_squares_fit(spark, awkward_dir, awkward_db):
    groups = defaultdict(list)
    for trip in fetch_rows(awkward_db, "clean"):
        if trip.trip_seconds <= 10_800:
            groups[trip.rate_category].append(
                [1, trip.trip_distance, trip.trip_seconds / 60, trip.total_amount]
            )
    fits = values(queries.fit_amount_model(spark, awkward_dir))
    assert len(fits) == len(groups) == 3
    for category, services, *fit in fits:
        points = np.array(groups[category])
        coefficients, (squared_error,), *_ = np.linalg.lstsq(
            points[:, :3], points[:, 3], rcond=None
        )
        assert services == len(points)
        assert fit == pytest.approx(
            [*coefficients, np.sqrt(squared_error / services)], rel=1e-8
        )


def test_tariff_is_null_without_unique_solution(spark):
    collinear = [
        record(seconds=180 * n + 60, trip_distance=0.7 * n, total_amount=n * n)
        for n in range(1, 9)
    ]
    constant_distance = [
        record(seconds=100 * n, trip_distance=0.3, ratecodeid=2) for n in range(1, 9)
    ]
    exact_fit = [
        record(
            seconds=60 * minutes,
            trip_distance=miles,
            total_amount=3 + 2 * miles + minutes / 2,
            ratecodeid=5,
        )
        for miles, minutes in [(1, 5), (2, 5), (2, 9)]
    ]
    fits_df = tariff.fit_tariffs(
        make_df(spark, collinear + constant_distance + exact_fit, TRIP_SCHEMA)
    )
    assert {category: fit for category, _, *fit in values(fits_df)} == {
        "regular": [None] * 4,
        "jfk": [None] * 4,
        "other": pytest.approx([3, 2, 0.5, 0], abs=1e-6),
    }


def test_duration_model_beats_median_baseline_on_held_out_records(
    spark, typical_dir, typical_db
):
    records = fetch_rows(typical_db, "valid_records")
    median = np.median(
        [row.trip_seconds for row in records if row.tpep_dropoff_datetime < MARCH]
    )
    predictions_df = queries.predict_trip_duration(spark, typical_dir)
    actual, predicted = np.array(
        values(predictions_df, "trip_time_in_seconds", "predicted_seconds")
    ).T
    assert sorted(actual) == sorted(
        row.trip_seconds for row in records if row.tpep_pickup_datetime >= MARCH
    )
    assert np.all(np.isfinite(predicted) & (predicted > 0))
    assert np.median(abs(predicted - actual)) < 0.35 * np.median(abs(median - actual))


def test_duration_model_handles_unknown_zones_and_empty_training_set(spark):
    model = duration.fit_duration_model(make_df(spark, [], RECORD_SCHEMA))
    test_df = make_df(
        spark, [record(pulocationid=None, dolocationid=2**40, trip_distance=2)]
    ).drop(DROPOFF)
    assert values(
        duration.predict_durations(test_df, model), "predicted_seconds"
    ) == pytest.approx([600], rel=0.01)


def test_duration_model_fits_long_trips_and_is_robust_to_outliers(spark):
    def fit_and_predict(train_records: list[dict], miles: float) -> float:
        model = duration.fit_duration_model(
            make_df(spark, train_records, RECORD_SCHEMA)
        )
        test_df = make_df(spark, [record(trip_distance=miles)], RECORD_SCHEMA)
        return values(duration.predict_durations(test_df, model), "predicted_seconds")[
            0
        ]

    assert fit_and_predict(
        [record(seconds=14_400, trip_distance=200)] * 200, 200
    ) == pytest.approx(14_400, rel=0.05)
    assert fit_and_predict(
        [record()] * 200 + [record(seconds=400_000)] * 10, 1
    ) == pytest.approx(600, rel=0.1)


def test_imputed_categories_are_accurate_on_held_out_records(
    spark, typical_dir, typical_db
):
    records = fetch_rows(typical_db, "valid_records")
    pairs = values(
        queries.impute_rate_category(spark, typical_dir),
        "known_category",
        "predicted_category",
    )
    assert len(pairs) == sum(
        row.ratecodeid is None or row.tpep_dropoff_datetime >= MARCH for row in records
    )
    assert {predicted for _, predicted in pairs} == set(RATE_CATEGORIES)
    actual, predicted = np.array([pair for pair in pairs if pair[0] is not None]).T
    assert (actual != predicted).sum() < 0.2 * (actual != "regular").sum()
    assert (actual[predicted == "jfk"] == "jfk").mean() > 0.95
    assert (predicted[actual == "jfk"] == "jfk").mean() > 0.95


def test_imputation_ignores_existing_rate_code_and_handles_missing_charges(spark):
    train_df = make_df(
        spark,
        [record(fare_amount=10)] * 5 + [record(fare_amount=57, ratecodeid=2)] * 5,
        RECORD_SCHEMA,
    )
    test_records = [
        record(fare_amount=fare, ratecodeid=5) for fare in (10, 57, None, INFINITY)
    ]
    imputed_df = rate_imputation.impute_rate_categories(
        train_df, make_df(spark, test_records, RECORD_SCHEMA)
    )
    assert values(imputed_df, "predicted_category") == [
        "regular",
        "jfk",
        "regular",
        "jfk",
    ]


def test_forecast_error_is_close_to_poisson_noise(spark, typical_dir, typical_db):
    records = fetch_rows(typical_db, "valid_records")
    counts = Counter(
        (row.pulocationid, row.tpep_pickup_datetime.date()) for row in records
    )
    zones = {
        zone for zone, day in counts if zone is not None and day < date(2022, 3, 17)
    }
    zone_days = [
        (zone, date(2022, 3, day)) for zone in sorted(zones) for day in range(17, 31)
    ]
    rows = sorted(values(queries.forecast_zone_demand(spark, typical_dir)))
    assert [row[:3] for row in rows] == [
        (*zone_day, counts[zone_day]) for zone_day in zone_days
    ]
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() < 1.3 * actual.sum()


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    days = [datetime(2022, 1, 3, 9) + timedelta(days=day) for day in range(28)]
    history = [
        record(day) for day in days for _ in range(2 if day.weekday() >= 5 else 6)
    ]
    forecast_df = demand.forecast_pickups(
        make_df(spark, history + [record("2022-01-31")] * 99), date(2022, 1, 31), days=7
    )
    assert values(
        forecast_df.orderBy("pickup_date"), "forecast_pickups"
    ) == pytest.approx([6] * 5 + [2] * 2)


def test_forecast_is_robust_to_single_day_spike(spark):
    days = [datetime(2022, 1, 3, 9) + timedelta(days=day) for day in range(56)]
    history = [record(day) for day in days for _ in range(10)] + [
        record(days[-2])
    ] * 300
    forecast_df = demand.forecast_pickups(make_df(spark, history), date(2022, 2, 28))
    assert values(forecast_df, "forecast_pickups") == pytest.approx([10] * 14, rel=0.1)


def test_forecast_is_robust_to_near_duplicates_in_one_zone(spark, typical_dir):
    records_df = valid_records(read_table(spark, typical_dir, "trips"), DEFAULT_RULES)
    near_duplicates = [
        record(datetime(2022, 2, 22) + timedelta(seconds=3 * step), pulocationid=17)
        for step in range(10_000)
    ]
    forecast_df = demand.forecast_pickups(
        records_df.unionByName(make_df(spark, near_duplicates, RECORD_SCHEMA)),
        date(2022, 3, 17),
    )
    actual, predicted = np.array(
        values(forecast_df, "actual_pickups", "forecast_pickups")
    ).T
    assert ((predicted - actual) ** 2).sum() < 1.3 * actual.sum()


def test_forecast_includes_older_history(spark):
    def forecast_total(pickups_by_day: dict[int, int]) -> float:
        days = [
            datetime(2022, 1, 3, 9) + timedelta(days=day)
            for day, n in pickups_by_day.items()
            for _ in range(n)
        ]
        forecast_df = demand.forecast_pickups(
            make_df(spark, map(record, days)), date(2022, 4, 25), days=7
        )
        return sum(values(forecast_df, "forecast_pickups"))

    old_history = dict.fromkeys(range(14), 8)
    recent_history = dict.fromkeys(range(84, 112), 10)
    assert (
        forecast_total(old_history),
        forecast_total(recent_history),
    ) == pytest.approx((56, 70))
    assert forecast_total(old_history | recent_history) != pytest.approx(70)


def test_clusters_are_compact_and_statistics_are_exact(spark, typical_dir, typical_db):
    points = np.log(
        [
            (row.trip_seconds, row.trip_distance, row.total_amount)
            for row in fetch_rows(typical_db, "clean")
        ]
    )
    clusters = np.array(sorted(values(queries.cluster_trips(spark, typical_dir))))
    centroids = clusters[:, 1:4]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert list(clusters[:, 0]) == [1, 2, 3, 4, 5, 6]
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert list(clusters[:, 4]) == list(np.bincount(labels))
    assert clusters[:, 5] == pytest.approx(
        np.bincount(labels, squared_distances.min(axis=1))
    )
    assert (
        max(
            np.linalg.norm(points[labels == n].mean(axis=0) - centroids[n])
            for n in range(6)
        )
        < 0.05
    )
    assert clusters[:, 5].sum() < 0.11 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct_points", [2, 9])
def test_near_identical_trips_fill_as_many_clusters_as_possible(spark, distinct_points):
    trips = [record(seconds=600 + point / 1000) for point in range(distinct_points)] * 3
    cluster_sizes = values(
        trip_kinds.cluster_trips(make_df(spark, trips, TRIP_SCHEMA)), "services"
    )
    assert (len(cluster_sizes), sum(cluster_sizes)) == (
        min(distinct_points, 6),
        len(trips),
    )


def test_single_grid_cell_plus_outlier_leaves_no_empty_clusters(spark):
    trips = [record(seconds=600 + point / 1000) for point in range(9)] + [
        record(total_amount=4000)
    ]
    cluster_sizes = values(
        trip_kinds.cluster_trips(make_df(spark, trips, TRIP_SCHEMA)), "services"
    )
    assert (len(cluster_sizes), sum(cluster_sizes)) == (6, len(trips))


@pytest.mark.parametrize("side", [3, 12])
def test_clustering_fits_grid_cells_then_trips_regardless_of_grid_size(
    spark, monkeypatch, side
):
    original_settle = trip_kinds._settle
    row_counts = []

    def settle_spy(points_df, *args):
        row_counts.append(points_df.count())
        return original_settle(points_df, *args)

    monkeypatch.setattr(trip_kinds, "_settle", settle_spy)
    grid_points = product([1.2**step for step in range(side)], repeat=3)
    trips = [
        record(seconds=600 * a, trip_distance=b, total_amount=c)
        for a, b, c in grid_points
    ] * 2
    trip_kinds.cluster_trips(make_df(spark, trips, TRIP_SCHEMA), kinds=2)
    assert row_counts == [side**3, len(trips)]


def test_centroids_converge_despite_extreme_outlier(spark):
    trips = [
        record(seconds=60 * n, trip_distance=n / 4, total_amount=3 + n)
        for n in range(1, 60)
    ]
    trips.append(record(trip_distance=1e-300))
    points = np.log(
        [
            [
                (t[DROPOFF] - t[PICKUP]).total_seconds(),
                t["trip_distance"],
                t["total_amount"],
            ]
            for t in trips
        ]
    )
    centroids = np.array(
        sorted(values(trip_kinds.cluster_trips(make_df(spark, trips, TRIP_SCHEMA))))
    )[:, 1:4]
    labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (
        max(
            np.linalg.norm(points[labels == n].mean(axis=0) - centroids[n])
            for n in range(6)
        )
        < 0.05
    )


def test_flags_injected_anomalies_with_correct_reason_and_few_false_positives(
    spark, typical_dir
):
    records_df = valid_records(read_table(spark, typical_dir, "trips"), DEFAULT_RULES)
    baseline_df = anomalies.fit_baseline(
        records_df.filter(f"month(date({DROPOFF})) < 3")
    )
    test_df = records_df.filter(f"month(date({DROPOFF})) = 3 AND ratecodeid = 1")
    overrides_by_reason = {
        "duration_for_distance": {DROPOFF: expr(f"{DROPOFF} + INTERVAL 20 HOURS")},
        "fare_for_distance": {
            "fare_amount": expr("fare_amount * 5"),
            "total_amount": expr("total_amount + fare_amount * 4"),
        },
        "total_for_charges": {"total_amount": expr("total_amount * 10")},
    }
    assert (
        anomalies.score_records(test_df, baseline_df)
        .selectExpr("avg(int(is_anomaly))")
        .first()[0]
        < 0.02
    )
    for reason, overrides in overrides_by_reason.items():
        scored_df = anomalies.score_records(test_df.withColumns(overrides), baseline_df)
        recall, reason_accuracy = scored_df.selectExpr(
            "avg(int(is_anomaly))", f"avg(int(main_reason = '{reason}'))"
        ).first()
        assert recall > 0.95, reason
        assert reason_accuracy > 0.9, reason


def test_extreme_outliers_in_rare_contexts_are_flagged_with_finite_scores(
    spark, typical_dir
):
    def make_outlier(fare: float, **overrides) -> dict:
        return record(
            fare_amount=fare, total_amount=fare, store_and_fwd_flag="P", **overrides
        )

    outliers = [
        make_outlier(3, seconds=18_000, trip_distance=400, dolocationid=1),
        make_outlier(4000, seconds=3 * 86_400, trip_distance=0.001),
        *(make_outlier(4900, ratecodeid=code) for code in (6, 7)),
        make_outlier(10, tip_amount=INFINITY),
        {**make_outlier(10, tip_amount=-INFINITY), "fare_amount": INFINITY},
    ]
    records_df = valid_records(
        read_table(spark, typical_dir, "trips").unionByName(make_df(spark, outliers)),
        DEFAULT_RULES,
    )
    baseline_df = anomalies.fit_baseline(records_df)
    scored_df = anomalies.score_records(
        records_df.withColumn("planted", expr("store_and_fwd_flag <=> 'P'")),
        baseline_df,
    )
    is_injected, is_flagged, scores = map(
        np.array, zip(*values(scored_df, "planted", "is_anomaly", "anomaly_score"))
    )
    assert list(is_flagged[is_injected]) == [True] * len(outliers)
    assert is_flagged[~is_injected].mean() < 0.02
    assert np.all((scores > 0) & (scores <= anomalies.MAX_SCORE))
    assert baseline_df.filter("aspect = 'distance_for_route'").agg(
        F.sum("records")
    ).first()[0] == 3 * len(scores)


def test_anomaly_scoring_derives_missing_fare_from_total(spark, typical_dir):
    records_df = valid_records(read_table(spark, typical_dir, "trips"), DEFAULT_RULES)
    baseline_df = anomalies.fit_baseline(records_df)
    null_fare_df = records_df.filter("ratecodeid = 1").withColumn(
        "fare_amount", lit(None).cast("double")
    )

    def compute_anomaly_rate(total_expr: str) -> float:
        scored_df = anomalies.score_records(
            null_fare_df.withColumn("total_amount", expr(total_expr)), baseline_df
        )
        return scored_df.selectExpr("avg(int(is_anomaly))").first()[0]

    assert compute_anomaly_rate("total_amount") < 0.02
    assert compute_anomaly_rate("total_amount * 10") > 0.95
    assert compute_anomaly_rate("total_amount / 10") > 0.95
