"""Pre-publication validation of the weekly and monthly reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from farelens.functions.calendar import WEEKDAY, WEEKEND
from farelens.operators.cleaning import fails
from farelens.quality.saved_reports import weekly_row_checks
from farelens.schema import (
    MONTHLY_REPORT_SCHEMA,
    RATE_CATEGORIES,
    WEEKLY_REPORT_SCHEMA,
    Columns,
)
from farelens.sources.tables import conform_to_schema


def validate_reports(weekly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Count the ``violations`` of each column, row and value check on a weekly and a monthly report."""
    weekly_counts = {
        name: count_if(fails(check)) for name, check in weekly_row_checks().items()
    }
    category_count = expr(
        f"count(DISTINCT if(rate_category IN {RATE_CATEGORIES}, rate_category, NULL))"
    )
    monthly_counts = {
        "missing_categories": len(RATE_CATEGORIES) - category_count,
        "bad_day_types": count_if(fails(col("day_type").isin(WEEKDAY, WEEKEND))),
    }
    return _count_violations(
        "weekly", weekly, WEEKLY_REPORT_SCHEMA, weekly_counts
    ).unionByName(
        _count_violations("monthly", monthly, MONTHLY_REPORT_SCHEMA, monthly_counts)
    )


def _count_violations(
    report_name: str, report: DataFrame, schema: Columns, counts: Mapping[str, Column]
) -> DataFrame:
    checks = {
        "wrong_columns": lit(report.columns != list(schema)),
        "no_rows": expr("count(*) = 0"),
        **counts,
    }
    return (
        conform_to_schema(report, schema, required=())
        .agg(
            *(
                count.cast("bigint").alias(check_name)
                for check_name, count in checks.items()
            )
        )
        .unpivot([], list(checks), "check_name", "violations")
        .selectExpr(
            f"'{report_name}' AS report",
            "check_name",
            "violations",
            "violations = 0 AS passed",
        )
    )
