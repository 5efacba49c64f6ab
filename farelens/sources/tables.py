"""Helpers for reading Parquet tables, handling schema drift and overwriting partitions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from farelens.config import InputError
from farelens.schema import UNIFIED_TRIP_SCHEMA, TRIP_SCHEMA, Columns, to_ddl
from farelens.sources import filesystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_empty_table(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).limit(0), schema, required=())


def read_table_or_empty(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a table maintained by a job, or return an empty DataFrame if it has not been written yet.

    The explicit schema avoids a pass over the file footers and preserves the types of partition columns.
    """
    if not filesystem.exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def overwrite_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and read it back.

    ``options`` are passed to the Parquet writer.
    """
    path = f"{folder}/{name}"
    writer = df.write.options(**(options or {}))
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition
    )
    return read_table_or_empty(df.sparkSession, path, dict(df.dtypes))


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition
    )


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``InputError`` listing any required columns missing from ``source``. Matching is case-insensitive."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"{source} lacks required columns: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame,
    schema: Columns,
    required: Iterable[str] = TRIP_SCHEMA,
    source: str = "the input",
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    Columns are matched case-insensitively, since source files use inconsistent casing such as ``RatecodeID`` and
    ``Airport_fee``. A missing column is filled with nulls unless it is required.
    """
    require_columns(df, required, source)
    source_fields = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            _cast_expr(source_fields.get(name), name, dtype)
            for name, dtype in schema.items()
        )
    )


def _cast_expr(
    source_field: tuple[str, str] | None, target_name: str, target_type: str
) -> str:
    if source_field is None:
        return f"CAST(NULL AS {target_type}) AS {target_name}"
    if source_field == (target_name, target_type):
        return target_name
    source_name, source_type = source_field
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        # Writers without TIMESTAMP_NTZ store local time as UTC; a cast would shift it to the session time zone.
        return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({source_name}) * INTERVAL '0.000001' SECOND AS {target_name}"
    return f"CAST({source_name} AS {target_type}) AS {target_name}"


def union_trip_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union trip tables with differing schemas, recording each row's table name in ``source_table``."""
    conformed_dfs = (
        conform_to_schema(df, UNIFIED_TRIP_SCHEMA, source=name).select(
            lit(name).alias("source_table"), "*"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, conformed_dfs)


def collect_file_labels(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a source month or delivery date column.

    The result size is bounded by the number of months or dates, regardless of the row count.
    """
    return sorted(df.agg(collect_set(column)).first()[0])
