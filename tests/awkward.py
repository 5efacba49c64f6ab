"""Test tables extended with edge cases. All added rows and malformed report lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelens.quality.saved_reports import HEADER
from farelens.schema import DROPOFF, PICKUP
from tests.builders import INFINITY, NAN, record

# Period, week and month boundaries, the hour skipped by daylight saving time, and two misconfigured meter clocks.
_BASE_TIMESTAMPS = (
    "2022-01-01 00:00",
    "2022-01-03 00:00",
    "2022-02-01 00:00",
    "2022-02-28 00:00",
    "2022-03-13 02:00",
    "2022-03-13 03:00",
    "2022-03-31 00:00",
    "2022-04-01 00:00",
    "1969-12-31 23:00",
    "2037-06-15 12:00",
)
_OFFSETS = (
    -3600,
    -600,
    -600.000001,
    -60,
    -5,
    -0.000001,
    0,
    0,
    4.5,
    5,
    10.000001,
    600,
    900,
)
_DURATIONS = (-30, 0, 59.999999, 60, 60, 300, 595, 600, 600, 605.5, 3600, 3600, 200_000)
_EDGE_CASE_VALUES = {
    "vendorid": (None, 2),
    PICKUP: (None,),
    DROPOFF: (None,),
    "passenger_count": (None, NAN, 0, -0.0, -1, 3),
    "trip_distance": (None, NAN, INFINITY, -INFINITY, 0, -0.0, 0.5, 100, 100.01),
    "ratecodeid": (None, NAN, INFINITY, 0, -0.0, -1.5, 1.9, 2, 2.5, 99, 1e12),
    "store_and_fwd_flag": (None, "", "n", "N "),
    "pulocationid": (None, 2, -7, 2**40),
    "dolocationid": (None, 1, 999),
    "payment_type": (None, 2),
    "fare_amount": (None, NAN, INFINITY, 0, 10.005, -10),
    "tip_amount": (NAN, -INFINITY, 0, -0.0, 0.125),
    "total_amount": (None, NAN, INFINITY, 0, -0.0, -10, -10, 5000, 5000.01, 100),
    "source_month": ("2021-12", "2022-01", "2022-03", "2022-04"),
}
# A date before the archive's completion, the completion date itself, and a regular delivery date.
_DELIVERY_DATES = (date(2022, 4, 1), date(2022, 4, 4), date(2022, 4, 19))
_WEEK_LINE = "2020-01|60|900.0|300.5|0.1|20|3.2|3|99|15|100|-1.5"
_EDGE_CASE_NUMBERS = ("6.0E1", "6e+1", "60.0", "-0.0", "0", "9" * 19)
_INVALID_NUMBERS = ("", "+5", ".5", "5.", " 5", "5\n", "NaN", "1,5", "5d", "٥")


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables from ``source`` to ``target``, appending a deterministic set of edge-case rows."""
    rng = random.Random(7)
    trips = [_make_edge_case_record(rng) for _ in range(1500)]
    extra_rows_by_table = {
        # Introduce skew: duplicates of one record make up about a third of the table.
        "trips": [
            *trips,
            *[record("2022-02-10 08:00")] * 2500,
            {"source_month": "2022-02"},
        ],
        "trips_late": [
            {**_cast_integer_fields(row), "delivered_on": rng.choice(_DELIVERY_DATES)}
            for row in trips[:100] + [_make_edge_case_record(rng) for _ in range(300)]
        ],
        "trips_reissued": [
            {**_cast_integer_fields(row), "source_month": "2022-02"}
            for row in trips[:700] + [_make_edge_case_record(rng) for _ in range(100)]
        ],
        "zones": [{"locationid": -7, "borough": "unknown ", "zone_name": ""}],
        "report_periods": _make_edge_case_periods(),
        "report_dates": [
            {"lookup_id": -n, "as_of": day}
            for n, day in enumerate([None, *_DELIVERY_DATES * 2], 1)
        ],
        "report_lines": _make_malformed_lines(rng),
        "report_sheets": _make_edge_case_sheets(rng),
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target / f"{name}.parquet",
        )


def make_sparse_records() -> list[dict]:
    """Generate sparse edge-case records that leave most hours, days and weeks, and all of February, empty."""
    rng = random.Random(12)
    rows = (_make_edge_case_record(rng) for _ in range(120))
    return [row for row in rows if row[DROPOFF] is None or row[DROPOFF].month != 2]


def _make_edge_case_record(rng: random.Random) -> dict:
    pickup = datetime.fromisoformat(rng.choice(_BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(_OFFSETS)
    )
    overrides = {
        name: rng.choice(values)
        for name, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.12
    }
    if pickup.year not in (2021, 2022):
        overrides["source_month"] = "2022-01"
    return record(pickup, rng.choice(_DURATIONS), **overrides)


def _cast_integer_fields(row: dict) -> dict:
    def to_int(value: float | None) -> int | None:
        return int(value) if value is not None and abs(value) < INFINITY else None

    return {
        **row,
        "passenger_count": to_int(row["passenger_count"]),
        "ratecodeid": to_int(row["ratecodeid"]),
    }


def _make_edge_case_periods() -> list[dict]:
    periods = (
        ("2022-01-01\n", "2022-01-31"),
        ("٢٠٢٢-01-01", "2022-01-31"),
        ("2022-02-29", "2022-03-31"),
        ("0000-01-01", "2022-01-31"),
        ("2022-01-01T00", "2022-01-31"),
        ("2022-02-01", "2022-02-01"),
        ("1969-12-01", "2038-01-01"),
    )
    return [
        {"request_id": -n, "start_date": start, "end_date": end}
        for n, (start, end) in enumerate(periods)
    ]


def _make_malformed_lines(rng: random.Random) -> list[dict]:
    def make_malformed_line() -> str:
        fields = _WEEK_LINE.split("|")
        fields[0] = rng.choice(
            ("2020-01", "2020-002", "2020-03", "2020-3", "", "2020-01\n")
        )
        fields[rng.randrange(1, 12)] = rng.choice(_EDGE_CASE_NUMBERS + _INVALID_NUMBERS)
        return rng.choice(
            ("|".join(fields),) * 8 + ("", HEADER, "|" * 11, _WEEK_LINE + "|")
        )

    lines = []
    for run_id in range(40):
        for side in rng.choice(
            (("baseline", "candidate"),) * 8 + (("baseline",), ("candidate",))
        ):
            texts = [rng.choice((HEADER,) * 8 + (HEADER.upper(), _WEEK_LINE))]
            texts += [make_malformed_line() for _ in range(rng.randrange(9))]
            line_nums = sorted(rng.sample(range(-5, 500_000), len(texts)))
            lines += [
                {"run_id": run_id, "side": side, "line_no": n, "line_text": t}
                for n, t in zip(line_nums, texts)
            ]
    return lines


def _make_edge_case_sheets(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": rng.randrange(30),
            "sheet": rng.choice(
                ("JFK", "Regular", "Others") * 4 + ("JFK ", "", "a/b=c", "Übrige " * 60)
            ),
            "year_month": rng.choice(("2020-01", "2020-02", "2020-03", None)),
            "day_type": rng.choice((1, 2, 1, 2, 0, None)),
            "services": rng.choice((5, 5, 5, None)),
            "distances": rng.choice((1.5, 1.5, NAN, None)),
            "passengers": rng.choice((2.0, 2.0, 2.0, NAN)),
        }
        for _ in range(150)
    ]
