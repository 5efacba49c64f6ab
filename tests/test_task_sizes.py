"""Tests that task counts scale with input size, keeping per-task memory bounded."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, spark_partition_id

from farelens.catalog import get_all_queries
from farelens.operators import grouping
from farelens.plans import trip_store
from farelens.schema import TRIP_SCHEMA, to_ddl
from farelens.sources.bucketed_table import BucketedTable
from farelens.streaming import inbox
from tests.builders import (
    NAN,
    collect_multiset,
    make_df,
    record,
    values,
    write_parquet_file,
)
from tests.plans import get_final_plan, get_explicit_partition_counts

QUERIES = get_all_queries()


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "_ROWS_PER_TASK", 40)
    monkeypatch.setattr(grouping, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(trip_store, "_TRIPS_PER_PIECE", 20)


@pytest.fixture
def growing_dir(tmp_path) -> str:
    """Write one January trip and 200 each for February and March. February's source duplicates the January trip."""
    trips = [
        record(f"2022-{month}-02", seconds=100 + i)
        for month in ("02", "03")
        for i in range(200)
    ]
    write_parquet_file(
        tmp_path / "trips.parquet",
        [record("2022-01-05"), record("2022-01-05", source_month="2022-02"), *trips],
    )
    return str(tmp_path)


@pytest.fixture
def appended_per_task(monkeypatch) -> list[int]:
    partition_sizes = []
    original_append = BucketedTable.append

    def measure_and_append(table, df):
        partition_sizes.extend(
            values(df.groupBy(spark_partition_id()).count(), "count")
        )
        original_append(table, df)

    monkeypatch.setattr(BucketedTable, "append", measure_and_append)
    return partition_sizes


@pytest.fixture
def replay_plans(spark, tmp_path, monkeypatch) -> Iterator[list[str]]:
    """Capture plans for the writes that stage replay files. Uses a table because EXPLAIN needs one as the target."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if options.get("partitionBy") == "source_month":
            plans.append(
                spark.sql(
                    "EXPLAIN INSERT INTO arrivals TABLE {rows}", rows=writer._df
                ).first()[0]
            )
        original_parquet(writer, path, **options)

    table_clauses = (
        f"PARTITIONED BY (source_month string) LOCATION '{tmp_path}/arrivals'"
    )
    spark.sql(
        f"CREATE TABLE arrivals ({to_ddl(TRIP_SCHEMA)}) USING parquet {table_clauses}"
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    yield plans
    spark.sql("DROP TABLE arrivals")


def test_chunked_grouping_matches_group_by_for_skewed_keys(spark):
    keys = (
        [(None, None)] * 100
        + [("a", 0.0), ("a", -0.0), ("a", NAN), ("a", NAN)]
        + [("b", n) for n in range(50)]
    )
    df = make_df(spark, keys, {"key": "string", "value": "double"})
    grouped_df = grouping.group_in_chunks(df, df.columns, count("*"))
    plan = get_final_plan(grouped_df)
    assert "Union" in plan and get_explicit_partition_counts(plan) == [4]
    assert collect_multiset(grouped_df.replace(NAN, -1.0)) == collect_multiset(
        df.groupBy(*df.columns).count().replace(NAN, -1.0)
    )
    assert grouping.distinct_in_chunks(df.limit(0)).collect() == []


def test_small_first_file_does_not_limit_parallelism_of_later_loads(
    spark, growing_dir, appended_per_task
):
    ledger_df = QUERIES["resumable_month_load"](spark, growing_dir)
    assert sorted(values(ledger_df, "table_rows", "duplicates")) == [
        (1, 0),
        (201, 1),
        (401, 0),
    ]
    assert max(appended_per_task) < 40


def test_streaming_report_merges_large_batches_in_small_tasks(
    spark, growing_dir, appended_per_task
):
    assert sorted(
        values(QUERIES["stream_weekly_report"](spark, growing_dir), "total_services")
    ) == [1, 200, 200]
    assert max(appended_per_task) < 40


def test_streaming_report_stages_replay_files_without_sorting(
    spark, growing_dir, replay_plans
):
    original_conf = spark.conf.getAll
    assert sorted(
        values(QUERIES["stream_weekly_report"](spark, growing_dir), "total_services")
    ) == [1, 200, 200]
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in replay_plans] == [
        (True, False)
    ] * 2
    assert spark.conf.getAll == original_conf


def test_streamed_trips_are_deduplicated_and_written_in_small_tasks(
    spark, growing_dir, appended_per_task
):
    assert (
        list(
            collect_multiset(QUERIES["stream_clean_trips"](spark, growing_dir)).values()
        )
        == [1] * 401
    )
    assert max(appended_per_task) < 40


def test_large_input_file_is_split_into_small_partitions(spark, tmp_path, monkeypatch):
    partition_sizes = []
    original_filter = trip_store.plausible_trips

    def measure_and_filter(df, rules):
        partition_sizes.extend(
            values(df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_filter(df, rules)

    monkeypatch.setattr(trip_store, "plausible_trips", measure_and_filter)
    monkeypatch.setattr(trip_store, "_BYTES_PER_READ", 4000)
    monkeypatch.setattr(inbox, "_ROW_GROUP_BYTES", 1000)
    write_parquet_file(
        tmp_path / "trips.parquet", [record(seconds=100 + i % 100) for i in range(3000)]
    )
    original_conf = spark.conf.getAll
    assert (
        list(
            collect_multiset(
                QUERIES["stream_clean_trips"](spark, str(tmp_path))
            ).values()
        )
        == [1] * 100
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 600
    assert spark.conf.getAll == original_conf


def test_replay_handles_more_files_than_concurrent_writer_limit(
    spark, tmp_path, replay_plans
):
    months = [
        f"{year}-{month:02d}" for year in range(2012, 2023) for month in range(1, 13)
    ]
    trips = [
        record(seconds=100 + i % 200, source_month=month)
        for i, month in enumerate(months * 2)
    ]
    write_parquet_file(tmp_path / "trips.parquet", trips)
    assert (
        list(
            collect_multiset(
                QUERIES["stream_clean_trips"](spark, str(tmp_path))
            ).values()
        )
        == [1] * 200
    )
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in replay_plans] == [
        (True, False)
    ] * 2


def test_file_validation_scales_partitions_with_input(spark, growing_dir):
    files_df = QUERIES["accept_month_files"](spark, growing_dir)
    assert get_explicit_partition_counts(get_final_plan(files_df)) == [11]
    assert sorted(values(files_df, "raw_rows", "kept_rows")) == [
        (1, 1),
        (200, 200),
        (201, 200),
    ]


def test_deduplication_shuffles_once_without_map_side_aggregation(spark, growing_dir):
    deduplicated_df = QUERIES["dedupe_trips"](spark, growing_dir)
    _, before_shuffle = get_final_plan(deduplicated_df).split("Exchange")
    assert (
        get_explicit_partition_counts(before_shuffle) == [11]
        and "Aggregate" not in before_shuffle
    )
    assert collect_multiset(deduplicated_df, "copies") == {1: 400, 2: 1}


def test_rate_category_imputation_scales_partitions_with_input(spark, growing_dir):
    imputed_df = QUERIES["impute_rate_category"](spark, growing_dir)
    assert get_explicit_partition_counts(get_final_plan(imputed_df)) == [11]
    assert collect_multiset(imputed_df, "predicted_category") == {"regular": 200}


def test_duration_prediction_scales_partitions_with_input(spark, growing_dir):
    predictions_df = QUERIES["predict_trip_duration"](spark, growing_dir)
    assert get_explicit_partition_counts(get_final_plan(predictions_df)) == [11]
    assert sorted(values(predictions_df, "trip_time_in_seconds")) == list(
        range(100, 300)
    )
