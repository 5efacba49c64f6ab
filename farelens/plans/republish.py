"""Rewrite saved weekly files in the report job's output format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    min_by,
    when,
)

from farelens.operators.joins import with_group_totals
from farelens.quality.saved_reports import HEADER, LINES_PER_TASK, parse_lines
from farelens.schema import WEEKLY_REPORT_SCHEMA
from farelens.sources.report_files import (
    DELIMITER,
    REPORT_LINES_SCHEMA,
    format_for_export,
)
from farelens.sources.tables import overwrite_table
from farelens.sources.text_files import FILE_KEYS, read_files, write_files
from farelens.sources.workspace import materialize


def republish_weekly_files(lines_df: DataFrame, folder: str) -> None:
    """Rewrite files with the standard header to ``files``, deduplicated and sorted by week, in plain decimal notation.

    The first valid line for each week label is kept. Rejected lines are written to ``quarantine`` with their
    ``reason``. Each file is staged and then moved into place, so a failure never leaves a partially written file.
    """
    validated_df = materialize(_with_rejection_reason(lines_df))
    overwrite_table(
        validated_df.filter("reason IS NOT NULL").select(
            *REPORT_LINES_SCHEMA, "reason"
        ),
        folder,
        "quarantine",
    )

    fields = (
        coalesce(col(name).cast("string"), lit("")) for name in WEEKLY_REPORT_SCHEMA
    )
    weeks_df = format_for_export(validated_df.filter("reason IS NULL")).select(
        *FILE_KEYS, "label", concat_ws(DELIMITER, *fields)
    )
    # Give headers a null label so they sort first.
    headers_df = (
        lines_df.groupBy(*FILE_KEYS)
        .agg(min_by(col("line_text") == HEADER, "line_no").alias("is_standard"))
        .filter("is_standard")
        .select(
            *FILE_KEYS,
            lit(None).cast("string").alias("label"),
            lit(HEADER).alias("line_text"),
        )
    )
    write_files(headers_df.union(weeks_df), f"{folder}/files", order="label")


def read_republished(spark: SparkSession, folder: str) -> DataFrame:
    """Read the republished files as numbered lines."""
    return read_files(spark, f"{folder}/files")


def _with_rejection_reason(lines_df: DataFrame) -> DataFrame:
    max_abs_value = greatest(
        *(
            F.abs(name)
            for name, dtype in WEEKLY_REPORT_SCHEMA.items()
            if dtype == "double"
        )
    )
    export_error = when(max_abs_value == float("inf"), "bad_number").when(
        col("label").contains("\n"), "line_break"
    )
    parsed_df = (
        parse_lines(lines_df)
        .withColumn("label", coalesce("year_week", lit("")))
        .withColumn("reason", coalesce("reason", export_error))
    )
    first_valid_line = (F.min, expr("if(reason IS NULL, line_no, NULL)"))
    block_id = expr(f"line_no DIV {LINES_PER_TASK}")
    annotated_df = with_group_totals(
        materialize(parsed_df), [*FILE_KEYS, "label"], block_id, first=first_valid_line
    )
    return annotated_df.withColumn(
        "reason", expr("coalesce(reason, if(line_no > first, 'repeated_week', NULL))")
    )
