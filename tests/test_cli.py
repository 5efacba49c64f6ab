"""End-to-end CLI tests, from monthly input files to published reports."""

from pathlib import Path

import pytest

from farelens.catalog import get_all_queries
from farelens.cli import main
from farelens.quality.saved_reports import HEADER
from farelens.schema import DELIVERED_TRIP_SCHEMA
from farelens.sources.monthly_files import store_months
from tests.builders import collect_multiset, make_df, record, values, write_parquet_file

pytestmark = pytest.mark.usefixtures("spark")

PERIOD_ARGS = ["--start", "2022-01-01", "--end", "2022-02-28"]
SHEET_HEADER = "year_month|day_type|services|distances|passengers"


@pytest.fixture
def template(tmp_path) -> str:
    january_trips = [
        record("2022-01-01 12:00"),
        record("2022-01-04", 61, ratecodeid=2),
        record("2022-01-05", 62),
    ]
    write_parquet_file(
        tmp_path / "in" / "2022-01.parquet", [*january_trips, record("2022-01-06", 30)]
    )
    write_parquet_file(
        tmp_path / "in" / "2022-02.parquet",
        [january_trips[2], record("2022-02-28 09:00", ratecodeid=5)],
    )
    return f"{tmp_path}/in/{{month}}.parquet"


def read_published_files(folder: Path) -> dict[str, list[str]]:
    return {path.stem: path.read_text().splitlines() for path in folder.rglob("*.csv")}


def test_export_publishes_four_sorted_files(template, tmp_path):
    assert (
        main(
            [
                "export",
                *PERIOD_ARGS,
                "--input",
                template,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert read_published_files(tmp_path / "out") == {
        "weekly": [
            HEADER,
            "2021-52|600.0|600.0|600.0|1.0|1.0|1.0|10.0|10.0|10.0|1|",
            "2022-01|61.0|62.0|61.5|1.0|1.0|1.0|10.0|10.0|10.0|2|100.0",
        ],
        "JFK": [SHEET_HEADER, "2022-01|1|1|1.0|1.0"],
        "Regular": [SHEET_HEADER, "2022-01|1|1|1.0|1.0", "2022-01|2|1|1.0|1.0"],
        "Others": [SHEET_HEADER],
    }


def test_export_rerun_overwrites_outputs_and_preserves_unrelated_files(
    template, tmp_path
):
    export_args = [
        "export",
        *PERIOD_ARGS,
        "--input",
        template,
        "--output",
        str(tmp_path / "out"),
    ]
    main(export_args)
    (tmp_path / "out" / "notes.txt").write_text("mine")
    main(
        [
            *export_args,
            "--week-style",
            "legacy",
            "--include-end-day",
            "--min-seconds",
            "120",
        ]
    )
    files = read_published_files(tmp_path / "out")
    assert [line.split("|")[0] for line in files["weekly"][1:]] == [
        "2022-009",
        "2022-052",
    ]
    assert (files["JFK"], files["Others"]) == (
        [SHEET_HEADER],
        [SHEET_HEADER, "2022-02|1|1|1.0|1.0"],
    )
    assert (tmp_path / "out" / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(
    ("start", "end", "message"),
    [
        ("2022-02-01", "2022-01-01", "after its end"),
        ("2022-01-01", "2022-03-01", "missing monthly files for 2022-03"),
    ],
)
def test_invalid_input_reports_error_and_writes_no_output(
    template, tmp_path, capsys, start, end, message
):
    exit_code = main(
        [
            "export",
            "--start",
            start,
            "--end",
            end,
            "--input",
            template,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert exit_code == 2
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_clean_rerun_overwrites_table(spark, template, tmp_path):
    clean_args = ["clean", *PERIOD_ARGS, "--input", template, "--output", str(tmp_path)]
    main(clean_args)
    main([*clean_args, "--max-mph", "59"])
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/clean_trips"), "trip_time_in_seconds"
    ) == {600: 1, 62: 1}


def test_load_deliver_and_watch_share_one_store(spark, template, tmp_path):
    store_args = [*PERIOD_ARGS, "--store", str(tmp_path / "store")]
    write_parquet_file(
        tmp_path / "late.parquet",
        [record("2022-01-05", 62), record("2022-01-07")],
        DELIVERED_TRIP_SCHEMA,
    )
    write_parquet_file(
        tmp_path / "inbox" / "a.parquet",
        [record("2022-01-07"), record("2022-01-12")],
        DELIVERED_TRIP_SCHEMA,
    )
    main(["load", *store_args, "--input", template])
    main(
        [
            "deliver",
            *store_args,
            "--records",
            str(tmp_path / "late.parquet"),
            "--batch",
            "2022-04-05",
        ]
    )
    main(["watch", *store_args, "--inbox", str(tmp_path / "inbox")])
    report_df = spark.read.parquet(f"{tmp_path}/store/weekly_report").orderBy(
        "year_week"
    )
    assert values(report_df, "total_services", "late_services") == [
        (1, 0),
        (3, 1),
        (1, 1),
    ]
    assert main(["compact", *store_args]) == 0
    assert main(["load", *store_args, "--input", template, "--end", "2022-01-31"]) == 2


def test_ingest_loads_valid_files_and_reports_rejected_files(spark, tmp_path, capsys):
    write_parquet_file(
        tmp_path / "inbox" / "a.parquet", [record()], DELIVERED_TRIP_SCHEMA
    )
    write_parquet_file(
        tmp_path / "inbox" / "b.parquet", [record()], {"vendorid": "bigint"}
    )
    assert (
        main(["ingest", "--inbox", f"{tmp_path}/inbox", "--output", f"{tmp_path}/out"])
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/out/loaded"), "total_amount") == [10]
    assert "lists 1 refused" in capsys.readouterr().err


def test_monitor_counts_pickup_in_four_sliding_windows(spark, tmp_path):
    write_parquet_file(tmp_path / "inbox" / "a.parquet", [record()])
    write_parquet_file(
        tmp_path / "zones.parquet",
        [(1, "North")],
        {"locationid": "bigint", "borough": "string"},
    )
    monitor_args = [
        "monitor",
        "borough_demand",
        *PERIOD_ARGS,
        "--inbox",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(monitor_args) == 2
    assert main([*monitor_args, "--zones", f"{tmp_path}/zones.parquet"]) == 0
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/out/result"), "borough", "pickups"
    ) == {("North", 1): 4}


def test_reissue_writes_report_changes(spark, tmp_path):
    store_months(make_df(spark, [record()]), str(tmp_path / "archive"))
    write_parquet_file(tmp_path / "again.parquet", [record(), record("2022-02-03")])
    path_args = [
        "--records",
        f"{tmp_path}/again.parquet",
        "--archive",
        f"{tmp_path}/archive",
        "--output",
        str(tmp_path),
    ]
    main(["reissue", *PERIOD_ARGS, *path_args])
    assert values(
        spark.read.parquet(f"{tmp_path}/report_changes"), "old_services", "services"
    ) == [(1, 2)]


@pytest.mark.parametrize(("shortest", "status"), [("60.0", 0), ("61.5", 1)])
def test_weekly_files_are_compared_by_value(tmp_path, capsys, shortest, status):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n2022-01|60|900|300|1|2|1.5|3|9|5|7|\n")
    (tmp_path / "b.csv").write_text(
        f"{HEADER}\r\n2022-01|{shortest}|900|300|1|2|1.5|3|9|5|7|"
    )
    assert (
        main(
            [
                "compare",
                "--baseline",
                f"{tmp_path}/a.csv",
                "--candidate",
                f"{tmp_path}/b.csv",
            ]
        )
        == status
    )
    assert ("min_trip_time" in capsys.readouterr().out) == bool(status)


def test_query_uses_given_period(spark, tmp_path):
    write_parquet_file(
        tmp_path / "trips.parquet", [record("2019-05-06"), record("2022-02-02")]
    )
    period_args = ["--start", "2019-01-01", "--end", "2019-12-31"]
    main(
        [
            "query",
            "weekly_report",
            *period_args,
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/weekly_report"), "year_week") == [
        "2019-19"
    ]


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_all_queries())
