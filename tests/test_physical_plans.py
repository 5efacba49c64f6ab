"""Test the physical plan properties that determine job performance at scale."""

import re
from functools import partial

import pytest

from farelens.catalog import get_all_queries
from farelens.config import DEFAULT_RULES
from farelens.functions.clock import slot_number
from farelens.operators import joins
from farelens.operators.cleaning import valid_records
from farelens.operators.ordered import with_next_value
from farelens.plans import trip_store
from farelens.plans.trip_store import TripStore
from farelens.schema import PICKUP, TRIP_SCHEMA
from farelens.sources.bucketed_table import BucketedTable
from farelens.sources.monthly_files import store_months
from farelens.sources.tables import read_table
from farelens.sources.workspace import materialize
from tests.builders import collect_multiset, make_df, record, write_parquet_file

QUERIES = get_all_queries()


@pytest.fixture
def executed_plan(capsys):
    def explain(df, mode="simple") -> str:
        df.collect()
        df.explain(mode)
        plan = capsys.readouterr().out
        return plan.partition("== Initial Plan ==")[0] if mode == "simple" else plan

    return explain


@pytest.fixture
def unbroadcast(spark, monkeypatch):
    """Return a session that plans as if every table were too large to broadcast."""
    monkeypatch.setattr(
        joins, "broadcast_if_small", partial(joins.broadcast_if_small, max_rows=-1)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def test_weekly_report_prunes_columns_and_partitions_and_pushes_down_filters(
    spark, awkward_dir, tmp_path, executed_plan
):
    store_months(read_table(spark, awkward_dir, "trips"), f"{tmp_path}/trips.parquet")
    plan = executed_plan(QUERIES["weekly_report"](spark, str(tmp_path)), "formatted")
    scan_details = dict(
        re.findall(
            r"^(ReadSchema|PushedFilters|PartitionFilters): (.*)", plan, re.MULTILINE
        )
    )
    assert re.findall(r"(\w+):", scan_details["ReadSchema"]) == list(TRIP_SCHEMA)
    assert "2022-01,2022-02,2022-03" in scan_details["PartitionFilters"]
    for predicate in (
        f"GreaterThanOrEqual({PICKUP}",
        "GreaterThan(trip_distance,0.0)",
        "(total_amount,5000.0)",
    ):
        assert predicate in scan_details["PushedFilters"]


@pytest.mark.parametrize(
    "name",
    [
        "weekly_report",
        "monthly_report",
        "monthly_subtotals",
        "daily_report",
        "trips_in_progress",
        "cleaning_audit",
        "threshold_sensitivity",
        "approx_weekly_percentiles",
        "fit_amount_model",
    ],
)
def test_query_has_one_scan_and_one_trip_level_shuffle(
    spark, awkward_dir, executed_plan, name
):
    plan = executed_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert len(re.findall(rf"Exchange hashpartitioning\(.*{PICKUP}", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_next_value_branches_share_one_scan(spark, awkward_dir, executed_plan):
    records_df = valid_records(read_table(spark, awkward_dir, "trips"), DEFAULT_RULES)
    pickup_counts_df = records_df.groupBy("pulocationid", PICKUP).count()
    with_next_df = with_next_value(
        pickup_counts_df, ["pulocationid"], PICKUP, slot_number(PICKUP, 3600), "next"
    )
    assert executed_plan(with_next_df).count("FileScan") == 1


@pytest.mark.parametrize("fits_in_memory", [True, False])
def test_merge_reads_batch_once_without_shuffling_store(
    unbroadcast, tmp_path, monkeypatch, executed_plan, fits_in_memory
):
    if not fits_in_memory:
        monkeypatch.setattr(trip_store, "_MAX_HASHED_TRIPS", 0)
    store = TripStore(unbroadcast, str(tmp_path / "store"), DEFAULT_RULES)
    original_append = BucketedTable.append
    plans = []
    store.merge(make_df(unbroadcast, [record("2022-01-05"), record()]), "first")
    write_parquet_file(
        tmp_path / "delivery.parquet", [record(), record(total_amount=7)]
    )

    def explain_and_append(table, df):
        plans.append(executed_plan(df))
        original_append(table, df)

    monkeypatch.setattr(BucketedTable, "append", explain_and_append)
    store.merge(unbroadcast.read.parquet(str(tmp_path / "delivery.parquet")), "second")
    batch_side, stored_side, stored_scan = plans[0].split("FileScan")
    assert (batch_side.count("Exchange"), stored_side.count("Exchange")) == (1, 0)
    assert "Bucketed: true" in stored_scan
    assert "delivery" not in plans[0]
    assert ("Sort" not in plans[0]) == fits_in_memory
    assert collect_multiset(store.trips(), "batch", "total_amount") == {
        ("first", 10): 2,
        ("second", 7): 1,
    }


@pytest.mark.parametrize("fits_in_memory", [True, False])
def test_retract_uses_bucketed_scans_without_broadcasting_trips(
    spark, tmp_path, monkeypatch, executed_plan, fits_in_memory
):
    if not fits_in_memory:
        monkeypatch.setattr(trip_store, "_MAX_HASHED_TRIPS", 0)
    store = TripStore(spark, str(tmp_path / "store"), DEFAULT_RULES)
    original_rewrite = BucketedTable.rewrite
    plans = []
    retracted_trips = [record("2022-01-05"), record(ratecodeid=None)]
    late_trip = record(total_amount=7)
    store.merge(make_df(spark, [*retracted_trips, record(total_amount=8)]), "archive")
    store.merge(make_df(spark, [late_trip]), "late")
    write_parquet_file(
        tmp_path / "unwanted.parquet",
        [*retracted_trips, *retracted_trips, late_trip, record("2022-03-05")],
    )

    def explain_and_materialize(df):
        plans.append(executed_plan(df))
        return materialize(df)

    def explain_and_rewrite(table, month, df):
        plans.append(executed_plan(df))
        original_rewrite(table, month, df)

    monkeypatch.setattr(trip_store, "materialize", explain_and_materialize)
    monkeypatch.setattr(BucketedTable, "rewrite", explain_and_rewrite)
    store.retract(spark.read.parquet(str(tmp_path / "unwanted.parquet")), "archive")
    assert collect_multiset(store.trips(), "batch", "total_amount") == {
        ("archive", 8): 1,
        ("late", 7): 1,
    }
    assert len(plans) == 3
    for plan in plans:
        assert "Broadcast" not in plan and "Bucketed: true" in plan
        assert ("Sort" not in plan) == fits_in_memory


@pytest.mark.parametrize(
    "name", ["duplicate_collisions", "match_reversals", "monthly_report_net"]
)
def test_raw_rows_are_preaggregated_or_salted_before_shuffle(
    unbroadcast, awkward_dir, executed_plan, name
):
    plan = executed_plan(QUERIES[name](unbroadcast, awkward_dir))
    *fragments_above_scans, _ = plan.split("FileScan")
    assert fragments_above_scans and "Broadcast" not in plan
    for fragment in fragments_above_scans:
        exchange, child_node = fragment.rpartition("Exchange ")[2].splitlines()[:2]
        assert "_salt" in exchange or "HashAggregate" in child_node
