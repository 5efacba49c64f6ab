"""Parse, validate and compare reports saved by previous runs.

Weekly files are provided as a table of raw lines: ``run_id``, ``side`` (the job version that wrote the
file), ``line_no`` and ``line_text``. Each file is identified by run and side, and may be arbitrarily
corrupted. Monthly reports are provided as a table of sheet rows with their ``run_id`` and ``sheet``.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    split,
    try_subtract,
    when,
)

from farelens.functions.numeric import (
    COUNT_PATTERN,
    DECIMAL_PATTERN,
    parse_count,
    parse_decimal,
)
from farelens.operators.cleaning import fails
from farelens.operators.joins import with_group_totals
from farelens.schema import MONTHLY_METRICS, SHEET_NAMES, WEEKLY_REPORT_SCHEMA
from farelens.sources.report_files import DELIMITER

HEADER = DELIMITER.join(WEEKLY_REPORT_SCHEMA)
SIDES = ("baseline", "candidate")

# Matches a week label in either supported style.
WEEK_LABEL_PATTERN = r"\A[0-9]{4}-[0-9]{2,3}\z"

LINES_PER_TASK = 100_000


def _split_fields(column: str) -> Column:
    return split(column, re.escape(DELIMITER))


def _with_header_flags(lines: DataFrame) -> DataFrame:
    """Add ``is_header``, which marks the first line of each file, and header validity flags.

    ``header_ok`` is true if the line's file has the standard header, and ``both_headers_ok`` if both files
    in its run do. Lines are processed in blocks so that large files are spread across tasks.
    """
    min_line_aggs = {}
    for side in SIDES:
        min_line_aggs[f"{side}_start"] = (
            F.min,
            F.expr(f"if(side = '{side}', line_no, NULL)"),
        )
        min_line_aggs[f"{side}_header"] = (
            F.min,
            F.expr(f"if(side = '{side}' AND line_text = '{HEADER}', line_no, NULL)"),
        )
    return (
        with_group_totals(
            lines, ["run_id"], F.expr(f"line_no DIV {LINES_PER_TASK}"), **min_line_aggs
        )
        .withColumns(
            {
                f"{side}_ok": F.expr(f"({side}_start = {side}_header) IS TRUE")
                for side in SIDES
            }
        )
        .selectExpr(
            *lines.columns,
            "line_no = if(side = 'baseline', baseline_start, candidate_start) AS is_header",
            "if(side = 'baseline', baseline_ok, candidate_ok) AS header_ok",
            "baseline_ok AND candidate_ok AS both_headers_ok",
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the header flags, ``has_all_fields``, and a string column per schema field (null if empty)."""
    return (
        _with_header_flags(lines)
        .withColumn("fields", _split_fields("line_text"))
        .selectExpr(
            "* EXCEPT (fields)",
            f"size(fields) = {len(WEEKLY_REPORT_SCHEMA)} AS has_all_fields",
            *(
                f"nullif(get(fields, {index}), '') AS {name}"
                for index, name in enumerate(WEEKLY_REPORT_SCHEMA)
            ),
        )
    )


def _parse_metric_columns() -> dict[str, Column]:
    parsers = {"double": parse_decimal, "bigint": parse_count}
    return {
        name: parsers[dtype](name)
        for name, dtype in WEEKLY_REPORT_SCHEMA.items()
        if dtype in parsers
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields, skipping standard headers and setting ``reason`` on invalid lines.

    The reason is ``unreadable_file`` for every line of a file with a nonstandard header, otherwise
    ``field_count`` or ``bad_number``. Fields are not trimmed or unquoted.
    """
    patterns = {
        "string": f"[^{DELIMITER}]*",
        "double": DECIMAL_PATTERN,
        "bigint": COUNT_PATTERN,
    }
    line_pattern = re.escape(DELIMITER).join(
        f"(?:{patterns[dtype]})?" for dtype in WEEKLY_REPORT_SCHEMA.values()
    )
    reason = (
        when(~col("header_ok"), "unreadable_file")
        .when(~col("has_all_fields"), "field_count")
        .when(~col("line_text").rlike(rf"\A{line_pattern}\z"), "bad_number")
    )
    return (
        _with_fields(lines)
        .filter("NOT (header_ok AND is_header)")
        .withColumn("reason", reason)
        .withColumns(
            {
                name: F.expr(f"try_cast({name} AS {dtype})")
                for name, dtype in WEEKLY_REPORT_SCHEMA.items()
            }
        )
        .select(*lines.columns, "reason", *WEEKLY_REPORT_SCHEMA)
    )


def weekly_row_checks() -> dict[str, Column]:
    """Return the validation predicates for typed weekly report rows, keyed by failure count column name."""
    return {
        "bad_labels": col("year_week").rlike(WEEK_LABEL_PATTERN),
        "bad_means": F.expr("mean_trip_time BETWEEN min_trip_time AND max_trip_time"),
        "bad_counts": F.expr("total_services > 0"),
    }


def validate_weekly_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its well-formed lines, malformed lines and failed row checks."""
    checks = weekly_row_checks()
    is_data = F.expr("has_all_fields AND NOT is_header")
    file_stats = (
        _with_fields(lines)
        .withColumns(_parse_metric_columns())
        .groupBy("run_id", "side", "header_ok")
        .agg(
            count_if(is_data).alias("data_lines"),
            F.expr("count_if(NOT has_all_fields AND NOT is_header) AS malformed_lines"),
            *(
                count_if(is_data & fails(check)).alias(name)
                for name, check in checks.items()
            ),
        )
    )
    error_count_sql = " + ".join(["malformed_lines", *checks])
    return file_stats.withColumn(
        "passed", F.expr(f"header_ok AND data_lines > 0 AND {error_count_sql} = 0")
    )


def validate_monthly_sheets(sheets: DataFrame) -> DataFrame:
    """Check each run for missing or unknown sheets, invalid day types, incomplete rows and duplicate keys."""
    is_known_sheet = f"sheet IN {tuple(SHEET_NAMES.values())}"
    missing_sheet_count = " + ".join(
        f"bigint(count_if(sheet = '{name}') = 0)" for name in SHEET_NAMES.values()
    )
    is_incomplete = " OR ".join(
        [
            "year_month IS NULL",
            *(f"{name} IS NULL OR isnan({name})" for name in MONTHLY_METRICS),
        ]
    )
    error_aggs = {
        "missing_sheets": missing_sheet_count,
        "unknown_sheet_rows": f"sum(if({is_known_sheet}, 0, copies))",
        "bad_day_types": "sum(if(day_type IN (1, 2), 0, copies))",
        "incomplete_rows": "sum(incomplete)",
        "repeated_keys": "sum(copies - 1)",
    }
    return (
        sheets.groupBy("run_id", "sheet", "year_month", "day_type")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(f"count_if({is_incomplete}) AS incomplete"),
        )
        .groupBy("run_id")
        .agg(
            F.expr("sum(copies) AS row_count"),
            *(F.expr(f"{expr} AS {name}") for name, expr in error_aggs.items()),
        )
        .withColumn("passed", greatest(*error_aggs) == 0)
    )


def compare_files(lines: DataFrame) -> DataFrame:
    """Check that each run has baseline and candidate files with the same first line and line count."""
    runs = lines.groupBy("run_id").agg(
        *(F.expr(f"count_if(side = '{side}') AS {side}_lines") for side in SIDES),
        *(_first_line_text(side).alias(f"{side}_header") for side in SIDES),
    )
    verdict = """CASE
        WHEN least(baseline_lines, candidate_lines) = 0 THEN 'missing_file'
        WHEN baseline_header != candidate_header THEN 'header_differs'
        WHEN baseline_lines != candidate_lines THEN 'line_count_differs'
        ELSE 'match'
    END AS verdict"""
    return runs.selectExpr("run_id", "baseline_lines", "candidate_lines", verdict)


def _first_line_text(side: str) -> Column:
    return F.expr(f"min_by(line_text, line_no) FILTER (WHERE side = '{side}')")


def reconcile_files(lines: DataFrame) -> DataFrame:
    """Return unmatched weeks and mismatched values between each run's baseline and candidate files.

    Only runs whose files both have the standard header are compared. For duplicate week labels, the first
    line is used. Numbers are compared by value, so ``60`` matches ``60.0``.
    """
    differing_weeks = (
        _with_header_flags(lines)
        .withColumn("fields", _split_fields("line_text"))
        .filter(
            f"both_headers_ok AND NOT is_header AND size(fields) = {len(WEEKLY_REPORT_SCHEMA)}"
        )
        .groupBy("run_id", F.expr("fields[0] AS year_week"))
        .agg(*(_first_line_text(side).alias(side) for side in SIDES))
        .filter("baseline IS DISTINCT FROM candidate")
        .withColumns({side: _split_fields(side) for side in SIDES})
    )
    fields = differing_weeks.select(
        "*", posexplode(lit(list(WEEKLY_REPORT_SCHEMA))).alias("field", "column_name")
    ).selectExpr(
        "run_id",
        "year_week",
        "column_name",
        "CASE WHEN candidate IS NULL THEN 'only_baseline' WHEN baseline IS NULL THEN 'only_candidate'"
        " ELSE 'changed' END AS finding",
        *(
            f"if(field = 0, NULL, nullif({side}[field], '')) AS {side}_value"
            for side in SIDES
        ),
    )
    same_text = F.expr("baseline_value <=> candidate_value")
    same_number = parse_decimal("baseline_value") == parse_decimal("candidate_value")
    is_paired = F.expr("finding = 'changed'")
    is_label = F.expr("column_name = 'year_week'")
    return fields.filter(
        when(is_paired, fails(same_text | same_number)).otherwise(is_label)
    )


def balance_reports(lines: DataFrame, sheets: DataFrame) -> DataFrame:
    """Reconcile trip totals between the weekly file and the monthly sheets for each run and side.

    Weekly totals include lines after the first that have all fields and an integer ``total_services``. Monthly
    totals include rows with ``services`` and a known sheet. Empty sums and bigint overflows are null.
    """
    services_index = list(WEEKLY_REPORT_SCHEMA).index("total_services")
    decimal_type = "DECIMAL(20, 0)"
    trip_count = when(
        size("fields") == len(WEEKLY_REPORT_SCHEMA),
        parse_count(f"fields[{services_index}]"),
    )
    # Subtract the first line from the aggregates to avoid a separate pass to identify it.
    weekly_totals = (
        lines.withColumn("fields", _split_fields("line_text"))
        .withColumn("services", trip_count.cast(decimal_type))
        .groupBy("run_id", "side")
        .agg(
            F.expr(
                "count(services) - int(min_by(services IS NOT NULL, line_no)) AS weekly_lines"
            ),
            F.expr(
                "sum(services) - min_by(zeroifnull(services), line_no) AS weekly_services"
            ),
        )
    )
    monthly_totals = (
        sheets.withColumn(
            "services",
            when(
                col("sheet").isin(*SHEET_NAMES.values()),
                col("services").cast(decimal_type),
            ),
        )
        .groupBy("run_id")
        .agg(
            F.expr("count(services) AS monthly_rows"),
            F.expr("try_cast(sum(services) AS BIGINT) AS monthly_services"),
        )
    )
    status = """CASE
        WHEN weekly_lines = 0 THEN 'no_weekly'
        WHEN monthly_rows = 0 THEN 'no_monthly'
        WHEN difference = 0 THEN 'balanced'
        ELSE 'unbalanced'
    END"""
    return (
        monthly_totals.join(lines.select("run_id").distinct(), "run_id", "full")
        .withColumn("side", explode(lit(list(SIDES))))
        .join(weekly_totals, ["run_id", "side"], "left")
        .selectExpr(
            "run_id",
            "side",
            "zeroifnull(weekly_lines) AS weekly_lines",
            "if(weekly_lines > 0, try_cast(weekly_services AS BIGINT), NULL) AS weekly_services",
            "zeroifnull(monthly_rows) AS monthly_rows",
            "monthly_services",
        )
        .withColumn("difference", try_subtract("weekly_services", "monthly_services"))
        .withColumn("status", F.expr(status))
    )
