"""Read Parquet files with differing schemas into one DataFrame.

A single Spark scan cannot read a column stored as an integer in one file and a double in another, silently fills
missing columns with nulls, and rejects nanosecond timestamps. Each file's footer is therefore read first, and files
with the same schema are scanned together.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from farelens.config import InputError
from farelens.schema import TRIP_SCHEMA, Columns, to_ddl
from farelens.sources import filesystem
from farelens.sources.tables import (
    conform_to_schema,
    create_empty_table,
    read_table_or_empty,
    overwrite_table,
)

# Optional metadata column that holds the path of each row's source file.
SOURCE_FILE = "source_file"

QUARANTINE_SCHEMA: Columns = {
    SOURCE_FILE: "string",
    "problem": "string",
    "missing_column": "string",
}

_NANOSECONDS = "nanoseconds"
_MAX_CONCURRENT_FOOTER_READS = 16
_TOP_LEVEL_FIELD = re.compile(
    r"^  (?:optional|required) (\S+) (\w+)(?: \((.+)\))?(?: = -?\d+)?;$", re.MULTILINE
)

# Spark types for Parquet logical types. The physical type is the fallback when none of these match.
_LOGICAL_TYPES = {
    r"TIMESTAMP\(NANOS,\w+\)": _NANOSECONDS,
    r"TIMESTAMP\(\w+,true\)": "timestamp",
    r"TIMESTAMP\(\w+,false\)": "timestamp_ntz",
    r"DATE": "date",
    r"DECIMAL(\(.+\))": r"decimal\1",
    r"INTEGER\(32,false\)": "bigint",
    r"INTEGER\(64,false\)": "decimal(20,0)",
}
_PHYSICAL_TYPES = {
    "boolean": "boolean",
    "int32": "int",
    "int64": "bigint",
    "int96": "timestamp",
    "float": "float",
    "double": "double",
    "binary": "string",
}


class RejectedFile(NamedTuple):
    """A file that cannot be loaded, with the reason and the first missing required column, if any."""

    path: str
    problem: str
    missing_column: str | None


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: Columns, required: Iterable[str]
) -> tuple[DataFrame, list[RejectedFile]]:
    """Return the rows of all valid files, conformed to ``schema``, and a list of the rejected files.

    A file is rejected if it is not valid Parquet, lacks a required column or has an incompatible column type.
    Column names are matched case-insensitively. Nanosecond timestamps are floored to microseconds.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        file_schemas = list(
            pool.map(lambda path: _read_file_schema(spark, path), paths)
        )
    rejected_files = []
    paths_by_schema = defaultdict(list)
    for path, file_schema in zip(paths, file_schemas):
        if file_schema is None:
            rejected_files.append(RejectedFile(path, "is not a Parquet file", None))
        elif missing := [
            name for name in required if name not in map(str.lower, file_schema)
        ]:
            rejected_files.append(
                RejectedFile(
                    path, f"lacks required columns: {', '.join(missing)}", missing[0]
                )
            )
        elif incompatible := [
            name
            for name, dtype in file_schema.items()
            if not _is_compatible_type(dtype, schema.get(name.lower(), dtype))
        ]:
            rejected_files.append(
                RejectedFile(
                    path,
                    f"has columns of another kind: {', '.join(incompatible)}",
                    None,
                )
            )
        else:
            paths_by_schema[
                frozenset(
                    field for field in file_schema.items() if field[0].lower() in schema
                )
            ].append(path)
    dfs = [
        _read_and_conform(spark, group_paths, dict(sorted(file_schema)), schema)
        for file_schema, group_paths in paths_by_schema.items()
    ]
    return (
        reduce(DataFrame.unionByName, dfs or [create_empty_table(spark, schema)]),
        rejected_files,
    )


def read_all(
    spark: SparkSession, patterns: Sequence[str], schema: Columns
) -> DataFrame:
    """Read all files at or under the given glob patterns.

    Raises ``InputError`` if no files match, or if any file is invalid or lacks a report column.
    """
    paths = [
        path
        for pattern in patterns
        for path in filesystem.list_data_files(spark, pattern)
    ]
    if not paths:
        raise InputError(f"there are no files at {', '.join(patterns)}")
    df, rejected_files = read_files(spark, paths, schema, required=TRIP_SCHEMA)
    if rejected_files:
        raise InputError(f"{rejected_files[0].path} {rejected_files[0].problem}")
    return df


def write_rejected_files(
    spark: SparkSession,
    rejected_files: Sequence[RejectedFile],
    folder: str,
    batch_id: str,
) -> None:
    """Record a batch's rejected files in the ``quarantine`` table in ``folder``. The files are not moved."""
    if rejected_files or filesystem.exists(
        spark, f"{folder}/quarantine/batch={batch_id}"
    ):
        rejected_df = spark.createDataFrame(
            rejected_files, to_ddl(QUARANTINE_SCHEMA)
        ).coalesce(1)
        overwrite_table(rejected_df, f"{folder}/quarantine", f"batch={batch_id}")


def read_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``quarantine`` table in ``folder``."""
    return read_table_or_empty(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)


def _read_file_schema(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Return the types of a file's top-level primitive columns, or None if it isn't Parquet. I/O errors propagate."""
    _, hadoop_path = filesystem.resolve_path(spark, path)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    try:
        with closing(
            reader_class.open(filesystem.get_hadoop_conf(spark), hadoop_path)
        ) as reader:
            schema = reader.getFileMetaData().getSchema().toString()
    except Py4JJavaError as error:
        if re.search(
            "is not a Parquet file|can not read class", error.java_exception.toString()
        ):
            return None
        raise
    return {
        name: _to_spark_type(physical, logical)
        for physical, name, logical in _TOP_LEVEL_FIELD.findall(schema)
    }


def _to_spark_type(physical_type: str, logical_type: str) -> str:
    for pattern, spark_type in _LOGICAL_TYPES.items():
        if match := re.fullmatch(pattern, logical_type):
            return match.expand(spark_type)
    # Writers annotate all-null columns with the UNKNOWN logical type.
    return (
        "void"
        if logical_type == "UNKNOWN"
        else _PHYSICAL_TYPES.get(physical_type, "binary")
    )


def _is_compatible_type(source_type: str, target_type: str) -> bool:
    """Return whether a column stored as ``source_type`` can be conformed to ``target_type``."""
    type_families = (
        r"int|bigint|float|double|decimal.*",
        rf"timestamp.*|date|{_NANOSECONDS}",
    )
    same_family = any(
        re.fullmatch(family, source_type) and re.fullmatch(family, target_type)
        for family in type_families
    )
    return (
        same_family or source_type in (target_type, "void") or target_type == "string"
    )


def _read_and_conform(
    spark: SparkSession,
    paths: list[str],
    file_schema: dict[str, str],
    target_schema: Columns,
) -> DataFrame:
    read_schema = {
        name: {_NANOSECONDS: "bigint", "void": "int"}.get(dtype, dtype)
        for name, dtype in file_schema.items()
    }
    df = spark.read.schema(to_ddl(read_schema)).parquet(
        *map(filesystem.literal, paths), recursiveFileLookup=True
    )
    column_exprs = (
        {SOURCE_FILE: col("_metadata.file_path")}
        if SOURCE_FILE in target_schema
        else {}
    )
    for name, dtype in file_schema.items():
        if dtype == _NANOSECONDS:
            column_exprs[name] = expr(
                f"timestamp_micros({name} DIV 1000 - int({name} % 1000 < 0))"
            )
        elif dtype == "void":
            column_exprs[name] = lit(None)
    return conform_to_schema(df.withColumns(column_exprs), target_schema, required=())
