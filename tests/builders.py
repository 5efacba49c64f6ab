"""Builders for small test inputs. All trip data is synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelens.schema import ARCHIVE_SCHEMA, DROPOFF, PICKUP, Columns, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}

NAN = float("nan")
INFINITY = float("inf")


class Interrupted(Exception):
    """Raised to simulate a job failure."""


def interrupt(*_arguments):
    raise Interrupted


def record(
    pickup: str | datetime = "2022-02-02 10:00:00", seconds: float = 600, **changes
) -> dict:
    """Build a valid trip record with the pickup month as ``source_month``, overriding any columns in ``changes``."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: start + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 1.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "source_month": f"{start:%Y-%m}",
    }
    return {**defaults, **changes}


def make_arrow_table(
    rows: Iterable[dict | tuple], columns: Columns = ARCHIVE_SCHEMA
) -> pa.Table:
    """Build an Arrow table with the given schema from dict or tuple rows."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], columns: Columns = ARCHIVE_SCHEMA
) -> DataFrame:
    """Build a DataFrame with the given schema from dict or tuple rows."""
    return spark.createDataFrame(make_arrow_table(rows, columns), to_ddl(columns))


def write_parquet_file(
    path: Path, rows: Iterable[dict | tuple], columns: Columns = ARCHIVE_SCHEMA
) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) in row order, as tuples or, if exactly one column is given, as scalars."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Like :func:`values`, but return a multiset for order-independent comparison."""
    return Counter(values(df, *columns))


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each Parquet file under ``folder`` to its modification time, to detect which files a job rewrote."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }
