"""Read and write published reports: pipe-delimited files and the archive of monthly sheets."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    when,
)

from farelens.config import InputError
from farelens.functions.numeric import format_plain_decimal
from farelens.schema import MONTHLY_SHEET_SCHEMA, Columns, to_ddl
from farelens.sources import filesystem
from farelens.sources.tables import overwrite_table
from farelens.sources.workspace import temporary_path

DELIMITER = "|"

REPORT_LINES_SCHEMA: Columns = {
    "run_id": "bigint",
    "side": "string",
    "line_no": "int",
    "line_text": "string",
}

_SHEET_ARCHIVE_SCHEMA: Columns = {
    "run_id": "bigint",
    **MONTHLY_SHEET_SCHEMA,
    "sheet_name": "string",
    "sheet": "string",
}


def format_for_export(report: DataFrame) -> DataFrame:
    """Format double columns as plain decimal strings so that Spark doesn't write them in scientific notation."""
    return report.withColumns(
        {
            name: format_plain_decimal(name)
            for name, dtype in report.dtypes
            if dtype == "double"
        }
    )


def write_delimited(report: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a report to a single file at ``path``, with a header, rows sorted by ``order`` and nulls as empty fields.

    A single task writes the file, so use this only for reports with a few rows per week or month. The file is staged
    next to the target and then renamed over it, so readers never see a partial file.
    """
    spark = report.sparkSession
    formatted_df = format_for_export(report.coalesce(1).sortWithinPartitions(*order))
    with temporary_path(
        spark, "draft", inside=posixpath.dirname(path) or "."
    ) as staging_dir:
        formatted_df.write.csv(
            staging_dir, sep=DELIMITER, header=True, compression="none"
        )
        (part_file,) = filesystem.glob(spark, f"{staging_dir}/part-*")
        filesystem.publish(spark, part_file, path)


def read_delimited(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a published report with the given schema. Fails on a mismatched header or a malformed line."""
    return spark.read.csv(
        path,
        to_ddl(schema),
        sep=DELIMITER,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_lines(spark: SparkSession, path: str, run_id: int, side: str) -> DataFrame:
    """Read a published weekly report as raw lines for validation. Raises ``InputError`` if the file is missing."""
    if not filesystem.exists(spark, path):
        raise InputError(f"there is no report at {path}")
    lines = spark.read.text(path).withColumns(
        {"run_id": lit(run_id).cast("bigint"), "side": lit(side)}
    )
    return number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers to text reader output. The ``run_id`` and ``side`` columns must identify each file."""
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    line_no = row_number().over(Window.partitionBy("run_id", "side").orderBy("place"))
    return (
        lines.withColumn("place", position)
        .select("run_id", "side", line_no, "value")
        .toDF(*REPORT_LINES_SCHEMA)
    )


def write_sheet_archive(sheets: DataFrame, folder: str) -> None:
    """Write the monthly sheets of multiple runs to ``<folder>/sheets``, partitioned by sheet name."""
    archive = sheets.withColumns(
        {"sheet_name": col("sheet"), "sheet": _safe_partition_value(col("sheet"))}
    )
    overwrite_table(
        archive.select(*_SHEET_ARCHIVE_SCHEMA), folder, "sheets", partition="sheet"
    )


def read_sheet(spark: SparkSession, folder: str, sheet_name: str) -> DataFrame:
    """Read one sheet from the archive using partition pruning. A missing sheet yields an empty DataFrame."""
    archive = spark.read.schema(to_ddl(_SHEET_ARCHIVE_SCHEMA)).parquet(
        f"{folder}/sheets"
    )
    return archive.filter(col("sheet") == _safe_partition_value(lit(sheet_name))).drop(
        "sheet", "sheet_name"
    )


def _safe_partition_value(sheet_name: Column) -> Column:
    """Return the sheet name, or its SHA-256 hash if it is empty, too long or has characters unsafe in a path."""
    return when(sheet_name.rlike(r"\A\w{1,60}\z"), sheet_name).otherwise(
        sha2(sheet_name, 256)
    )
