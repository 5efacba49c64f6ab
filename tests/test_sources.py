"""Test I/O for monthly files, report files, stored tables and the shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelens import InputError, Period
from farelens.schema import (
    DELIVERED_TRIP_SCHEMA,
    DROPOFF,
    MONTHLY_SHEET_SCHEMA,
    PICKUP,
    TRIP_SCHEMA,
)
from farelens.sources import filesystem, monthly_files, report_files, tables, workspace
from tests.builders import (
    Interrupted,
    collect_multiset,
    get_file_mtimes,
    make_df,
    interrupt,
    record,
    values,
    write_parquet_file,
)

WINTER_PERIOD = Period.parse("2022-01-15", "2022-02-10")

# Deliberately corrupt content, so that a test fails if the file is opened.
NOT_PARQUET = "not a Parquet file"


def test_reads_only_files_in_period(spark, tmp_path):
    write_parquet_file(
        tmp_path / "2022-01.parquet", [record("2009-05-05"), record("2009-05-05")]
    )
    write_parquet_file(tmp_path / "2022-02.parquet", [record(total_amount=-1)])
    (tmp_path / "2022-03.parquet").write_text(NOT_PARQUET)
    loaded_df = monthly_files.load_period(
        spark, f"{tmp_path}/{{month}}.parquet", WINTER_PERIOD
    )
    assert loaded_df.dtypes == list(TRIP_SCHEMA.items())
    assert collect_multiset(loaded_df, "total_amount") == {10: 2, -1: 1}


def test_handles_schema_drift_in_column_type_case_and_order(spark, tmp_path):
    trip = record("2022-03-13 02:30", passenger_count=3, ratecodeid=2)
    drifted_schema = {
        **DELIVERED_TRIP_SCHEMA,
        PICKUP: "timestamp",
        DROPOFF: "timestamp",
    }
    write_parquet_file(tmp_path / "2022-01.parquet", [trip])
    write_parquet_file(
        tmp_path / "2022-02.parquet",
        [{name.title(): value for name, value in trip.items()}],
        {name.title(): dtype for name, dtype in reversed(drifted_schema.items())},
    )
    loaded_df = monthly_files.load_period(
        spark, f"{tmp_path}/{{month}}.parquet", WINTER_PERIOD
    )
    assert loaded_df.dtypes == list(TRIP_SCHEMA.items())
    assert collect_multiset(loaded_df) == {tuple(trip[name] for name in TRIP_SCHEMA): 2}


def test_reads_month_with_mixed_schemas_nanosecond_timestamps_and_special_filenames(
    spark, tmp_path
):
    trip = record("2022-03-13 02:30:00.000001", ratecodeid=None)
    write_parquet_file(tmp_path / "2022-01" / "a.parquet", [trip], TRIP_SCHEMA)
    write_parquet_file(
        tmp_path / "2022-01" / "day=1" / "b [copy] 5%.parquet",
        [trip],
        DELIVERED_TRIP_SCHEMA,
    )
    arrow_columns = {
        PICKUP: pa.array([trip[PICKUP]], pa.timestamp("ns")),
        DROPOFF: pa.array([-1], pa.timestamp("ns", "UTC")),
        "passenger_count": pa.array([1], pa.uint8()),
        "trip_distance": pa.array([1], pa.float32()),
        "RatecodeID": pa.nulls(1),
        "total_amount": pa.array([10], pa.decimal128(8, 2)),
        "stops": [[1, 2]],
    }
    pq.write_table(pa.table(arrow_columns), tmp_path / "2022-01" / "c.parquet")
    loaded_df = monthly_files.read_months(spark, f"{tmp_path}/{{month}}", ["2022-01"])
    assert loaded_df.dtypes == list(TRIP_SCHEMA.items())
    assert collect_multiset(loaded_df.drop(DROPOFF)) == {
        (trip[PICKUP], 1, 1, None, 10): 3
    }
    assert collect_multiset(loaded_df, DROPOFF) == {
        trip[DROPOFF]: 2,
        datetime(1969, 12, 31, 23, 59, 59, 999_999): 1,
    }


def test_error_lists_all_missing_months(spark, tmp_path):
    with pytest.raises(InputError, match="2022-01, 2022-02"):
        monthly_files.load_period(spark, f"{tmp_path}/{{month}}.parquet", WINTER_PERIOD)


def test_path_template_requires_month_placeholder(spark, tmp_path):
    with pytest.raises(InputError, match="template"):
        monthly_files.load_period(spark, str(tmp_path), WINTER_PERIOD)


def test_missing_column_error_includes_file_and_column(spark, tmp_path):
    write_parquet_file(tmp_path / "2022-01.parquet", [record()])
    write_parquet_file(
        tmp_path / "2022-02.parquet",
        [record()],
        {name: TRIP_SCHEMA[name] for name in list(TRIP_SCHEMA)[:-1]},
    )
    with pytest.raises(
        InputError, match="2022-02.parquet lacks required columns: total_amount"
    ):
        monthly_files.load_period(spark, f"{tmp_path}/{{month}}.parquet", WINTER_PERIOD)


def test_union_rejects_table_missing_required_column(spark):
    df = make_df(spark, [record()])
    with pytest.raises(
        InputError, match="second lacks required columns: trip_distance"
    ):
        tables.union_trip_tables(
            {"first": df, "second": df.drop("trip_distance", "airport_fee")}
        )


def test_store_months_overwrites_only_affected_partitions(spark, tmp_path):
    monthly_files.store_months(
        make_df(spark, [record("2022-01-05"), record("2022-02-05")]), str(tmp_path)
    )
    january_mtimes = get_file_mtimes(tmp_path / "source_month=2022-01")
    template = monthly_files.store_months(
        make_df(spark, [record("2022-02-06", total_amount=7)]), str(tmp_path)
    )
    assert get_file_mtimes(tmp_path / "source_month=2022-01") == january_mtimes
    assert collect_multiset(
        monthly_files.load_period(spark, template, WINTER_PERIOD), "total_amount"
    ) == {10: 1, 7: 1}


def test_delimited_file_is_sorted_and_round_trips(spark, tmp_path):
    rows = [("2022-02", 1, 2, 0.1 + 0.2, None), ("2022-01", 2, 1, 12345678.9, 3.0)]
    path = tmp_path / "sheet.csv"
    report_files.write_delimited(
        make_df(spark, rows, MONTHLY_SHEET_SCHEMA).repartition(4),
        str(path),
        ["year_month"],
    )
    assert path.read_text().splitlines()[::2] == [
        "|".join(MONTHLY_SHEET_SCHEMA),
        "2022-02|1|2|0.30000000000000004|",
    ]
    assert (
        values(report_files.read_delimited(spark, str(path), MONTHLY_SHEET_SCHEMA))
        == rows[::-1]
    )


def test_delimited_file_uses_plain_decimals_and_is_replaced_atomically(
    spark, tmp_path, monkeypatch
):
    def write_report(miles: float) -> None:
        report_df = make_df(
            spark, [("2022-01", 2, 1, miles, 3.0)], MONTHLY_SHEET_SCHEMA
        )
        report_files.write_delimited(
            report_df, str(tmp_path / "sheet.csv"), ["year_month"]
        )

    write_report(12345678.9)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(filesystem, "publish", interrupt)
        write_report(1)
    with (tmp_path / "sheet.csv").open() as original_file:
        write_report(2)
        assert original_file.read().splitlines()[1] == "2022-01|2|1|12345678.9|3.0"
    assert (tmp_path / "sheet.csv").read_text().splitlines()[1] == "2022-01|2|1|2.0|3.0"
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["sheet.csv"]


def test_exported_numbers_use_shortest_round_trip_representation(spark):
    rng = np.random.default_rng(0)
    numbers = [
        0.0,
        -0.0,
        2e23,
        1e23,
        5e-324,
        1.7976931348623157e308,
        2.0**-44,
        2.0**63,
        1e7,
        0.00099,
        -0.1 - 0.2,
    ]
    numbers += (rng.normal(size=300) * 10.0 ** rng.integers(-20, 15, 300)).tolist()
    formatted_df = report_files.format_for_export(
        make_df(spark, zip(numbers), {"figure": "double"})
    )
    assert values(formatted_df, "figure") == [
        np.format_float_positional(number, trim="0") for number in numbers
    ]


def test_read_sheet_scans_only_requested_partition(spark, tmp_path):
    schema = {"run_id": "bigint", "sheet": "string", **MONTHLY_SHEET_SCHEMA}
    sheets_df = make_df(
        spark, [(1, "JFK"), (1, "JFK"), (2, "JFK "), (3, "Regular")], schema
    )
    report_files.write_sheet_archive(sheets_df, str(tmp_path))
    for path in (tmp_path / "sheets" / "sheet=Regular").glob("*.parquet"):
        path.write_text(NOT_PARQUET)
    assert values(report_files.read_sheet(spark, str(tmp_path), "JFK"), "run_id") == [
        1,
        1,
    ]
    missing_sheet_df = report_files.read_sheet(spark, str(tmp_path), "Others")
    assert (missing_sheet_df.count(), missing_sheet_df.columns) == (
        0,
        ["run_id", *MONTHLY_SHEET_SCHEMA],
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    loaded_df = tables.read_table_or_empty(spark, str(tmp_path / "absent"), TRIP_SCHEMA)
    assert (loaded_df.count(), loaded_df.dtypes) == (0, list(TRIP_SCHEMA.items()))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_df = workspace.stage_as_parquet(spark.range(3), "numbers")
    assert all(
        path.startswith(checkpoint_dir.as_uri()) for path in staged_df.inputFiles()
    )
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    assert workspace.materialize(staged_df).count() == 3
    assert set(checkpoint_dir.rglob("rdd-*")) > existing_checkpoints


def test_temporary_path_cleanup_preserves_other_staged_data(spark):
    staged_df = workspace.stage_as_parquet(spark.range(3), "numbers")
    with workspace.temporary_path(spark, "numbers") as path:
        spark.range(3).write.parquet(path)
    assert not Path(path).exists()
    assert staged_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
