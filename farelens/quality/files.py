"""File-level checks for monthly files and deliveries: availability, completeness, content and misfiled trips."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    count_if,
    explode,
    explode_outer,
    expr,
    least,
)

from farelens.config import CleaningRules
from farelens.functions.calendar import (
    month_number,
    month_start,
    week_start,
    year_month,
)
from farelens.functions.trip import rate_category
from farelens.operators.cleaning import (
    fails,
    nan_as_null,
    passes_rules,
    filter_valid_rows,
    plausible_trips,
)
from farelens.operators.grouping import distinct_in_chunks
from farelens.operators.joins import bloom_prefilter
from farelens.operators.periods import months_in_period, parse_requests
from farelens.schema import (
    ARCHIVE_SCHEMA,
    DROPOFF,
    PICKUP,
    RATE_CATEGORIES,
    RECORD_SCHEMA,
    TRIP_SCHEMA,
)
from farelens.sources.tables import conform_to_schema


def _count_rows_per_file(archive: DataFrame, count_column: str) -> DataFrame:
    return archive.groupBy("source_month").agg(expr(f"count(*) AS {count_column}"))


def list_required_files(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """List the monthly files required by each requested period, and whether each is ``ready`` or missing.

    An invalid request produces one row, with ``none`` as the month and its validation error as the status.
    """
    months = (
        parse_requests(requests)
        .withColumn("month", explode_outer(months_in_period()))
        .withColumn("source_month", year_month("month"))
    )
    return months.join(
        _count_rows_per_file(archive, "file_rows"), "source_month", "left"
    ).selectExpr(
        "request_id",
        "coalesce(source_month, 'none') AS year_month",
        "period_start",
        "period_end",
        "CASE WHEN problem IS NULL THEN zeroifnull(file_rows) END AS file_rows",
        "coalesce(problem, if(file_rows > 0, 'ready', 'missing_file')) AS status",
    )


def check_file_acceptance(archive: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count each file's clean rows in isolation, deduplicating on all columns and using its month as the period.

    A file is accepted if it has trips in every rate category. All files are checked in one pass.
    """
    in_source_month = (
        f"{PICKUP} >= CAST(date(source_month) AS TIMESTAMP_NTZ)"
        f" AND {DROPOFF} <= CAST(last_day(date(source_month)) AS TIMESTAMP_NTZ)"
    )
    valid_rows = (
        archive.select(*ARCHIVE_SCHEMA)
        .filter(passes_rules(rules, ignoring=["period"]))
        .filter(in_source_month)
    )
    category_columns = [f"{category}_rows" for category in RATE_CATEGORIES]
    valid_counts = (
        distinct_in_chunks(nan_as_null(valid_rows))
        .groupBy(
            "source_month",
            week_start().alias("week"),
            rate_category().alias("rate_category"),
        )
        .agg(expr("count(*) AS kept"))
        .groupBy("source_month")
        .agg(
            expr("sum(kept) AS kept_rows"),
            expr("count(DISTINCT week) AS week_count"),
            *(
                expr(f"sum(if(rate_category = '{name}', kept, 0)) AS {name}_rows")
                for name in RATE_CATEGORIES
            ),
        )
    )
    file_stats = (
        _count_rows_per_file(archive, "raw_rows")
        .join(valid_counts, "source_month", "left")
        .fillna(0)
    )
    return file_stats.withColumn("accepted", least(*category_columns) > 0)


def misfiled_trips(archive: DataFrame) -> DataFrame:
    """Count rows and distinct trips per source file and drop-off month.

    ``missed_trips`` are absent from the file for their drop-off month, so a run on that file alone omits them.
    """
    rows = nan_as_null(
        archive.select("source_month", *TRIP_SCHEMA).dropna(subset=DROPOFF)
    ).withColumn("month", month_start())
    trip_counts = (
        rows.groupBy(*TRIP_SCHEMA, "month")
        # The set is bounded to one entry per month, regardless of how many duplicates a trip has.
        .agg(expr("collect_set(source_month) AS files"))
        .select(
            "month",
            explode("files").alias("source_month"),
            array_contains("files", year_month("month")).alias("in_own_file"),
        )
        .groupBy("source_month", "month")
        .agg(
            expr("count(*) AS distinct_trips"),
            expr("count_if(NOT in_own_file) AS missed_trips"),
        )
    )
    row_counts = rows.groupBy("source_month", "month").agg(
        expr("count(*) AS row_count")
    )
    return row_counts.join(trip_counts, ["source_month", "month"]).select(
        "source_month",
        year_month("month").alias("year_month"),
        (month_number("source_month") - month_number("month")).alias("months_late"),
        "row_count",
        "distinct_trips",
        "missed_trips",
    )


def delivery_audit(
    archive: DataFrame, late_rows: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Dry-run the merge of each late delivery and count its rows by outcome.

    Each row counts as ``rejected`` if it fails the rules, as ``new_trips`` if it adds a trip found in neither
    the archive nor an earlier delivery, and otherwise as ``duplicates``.
    """
    incoming = filter_valid_rows(
        conform_to_schema(late_rows, {**TRIP_SCHEMA, "delivered_on": "date"}), rules
    )
    existing = bloom_prefilter(
        plausible_trips(archive, rules), incoming.select(*TRIP_SCHEMA)
    )
    new_trip_counts = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*TRIP_SCHEMA)
        .agg(
            expr("any(delivered_on IS NULL) AS is_held"),
            expr("min(delivered_on) AS delivered_on"),
        )
        .groupBy("delivered_on")
        .agg(expr("count_if(NOT is_held) AS new_trips"))
    )
    delivery_counts = late_rows.groupBy("delivered_on").agg(
        expr("count(*) AS rows_read"),
        count_if(fails(passes_rules(rules))).alias("rejected"),
    )
    audit = delivery_counts.join(new_trip_counts, "delivered_on", "left").fillna(0)
    return audit.withColumn("duplicates", expr("rows_read - rejected - new_trips"))


def profile_columns(archive: DataFrame) -> DataFrame:
    """Compute the null, NaN and exact distinct counts and the min/max of every column, per file.

    Columns of the same type are unpivoted and aggregated together. Each is read once in its native type,
    and partial aggregation greatly reduces low-cardinality columns before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in archive.select(*RECORD_SCHEMA).dtypes:
        columns_by_type[dtype].append(name)
    profiles = (
        _profile_columns_of_type(archive, dtype, columns)
        for dtype, columns in columns_by_type.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_columns_of_type(
    archive: DataFrame, dtype: str, columns: Sequence[str]
) -> DataFrame:
    is_nan = "isnan(value)" if dtype == "double" else "false"
    numeric_expr = "NULL" if dtype in ("string", "timestamp_ntz") else "present"
    timestamp_expr = "present" if dtype == "timestamp_ntz" else "NULL"
    return (
        archive.unpivot("source_month", columns, "column_name", "value")
        .groupBy("source_month", "column_name", "value")
        .agg(expr("count(*) AS frequency"))
        .withColumn("present", expr(f"if({is_nan}, NULL, value)"))
        .groupBy("source_month", "column_name")
        .agg(
            expr("sum(frequency) AS row_count"),
            expr("sum(if(value IS NULL, frequency, 0)) AS null_count"),
            expr(f"sum(if({is_nan}, frequency, 0)) AS nan_count"),
            expr("count(present) AS distinct_count"),
            expr(f"min(double({numeric_expr})) AS min_number"),
            expr(f"max(double({numeric_expr})) AS max_number"),
            expr(f"min(CAST({timestamp_expr} AS TIMESTAMP_NTZ)) AS min_time"),
            expr(f"max(CAST({timestamp_expr} AS TIMESTAMP_NTZ)) AS max_time"),
        )
    )
