"""Helpers for comparing Spark results with DuckDB query results over the same tables."""

from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farelens.catalog import prepend_shared_ctes

TABLES = (
    *("trips", "trips_reissued", "trips_late", "zones"),
    *("report_periods", "report_dates", "report_lines", "report_sheets"),
)


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the tables from ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def fetch_rows(
    connection: duckdb.DuckDBPyConnection, relation: str
) -> list[SimpleNamespace]:
    """Fetch the rows of a shared CTE, such as ``clean``, as input for the brute-force reference implementations."""
    table = connection.sql(prepend_shared_ctes(f"FROM {relation}")).to_arrow_table()
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, rounded_means: bool = False
) -> None:
    """Assert that schemas and rows match, ignoring row order and tolerating floating-point summation error.

    With ``rounded_means``, means rounded to two decimals may differ by 0.01, since a tie can round either way.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            rounding_tol = 0.01 if rounded_means and name.startswith("mean_") else 0
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-9 + rounding_tol,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {name: table[name] for name in float_cols}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
