"""Impact of the cleaning rules on raw rows: per file, per rule, per vendor, and under alternative thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    unix_date,
)

from farelens.config import CleaningRules
from farelens.functions.calendar import day_of, iso_year
from farelens.functions.trip import trip_metrics, trip_speed
from farelens.operators.cleaning import (
    fails,
    first_failed_rule,
    nan_as_null,
    passes_rules,
    rule_checks,
)
from farelens.schema import DROPOFF, TRIP_SCHEMA


def rule_violations(archive: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count the rows in each monthly file that violate each rule or have no valid calendar keys.

    Checks are independent, so one row may count towards several.
    """
    checks = {
        **rule_checks(rules),
        "calendar_keys": isnotnull(DROPOFF),
        "week_label": iso_year().between(1000, 9999),
    }
    return (
        archive.groupBy("source_month")
        .agg(
            expr("count(*) AS rows_checked"),
            *(count_if(fails(check)).alias(name) for name, check in checks.items()),
        )
        .unpivot(
            ["source_month", "rows_checked"], list(checks), "check_name", "violations"
        )
        .selectExpr(
            "source_month",
            "check_name",
            "rows_checked",
            "violations",
            "violations = 0 AS passed",
        )
    )


def cleaning_audit(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count rows at each step of the cleaning funnel: duplicates, failures of each rule in order, then kept trips.

    Every row has exactly one outcome, and every step is listed even if it drops no rows.
    """
    outcomes = (
        nan_as_null(rows.select(*TRIP_SCHEMA))
        .groupBy(*TRIP_SCHEMA)
        .agg(expr("count(*) AS copies"))
        .select(
            "copies", coalesce(first_failed_rule(rules), lit("kept")).alias("outcome")
        )
    )
    count_exprs = {
        "duplicate": "zeroifnull(sum(copies - 1))",
        **{
            name: f"count_if(outcome = '{name}')"
            for name in (*rule_checks(rules), "kept")
        },
    }
    step_structs = ", ".join(
        f"struct({step_no} AS step_no, '{name}' AS outcome, {count_expr} AS row_count)"
        for step_no, (name, count_expr) in enumerate(count_exprs.items(), start=1)
    )
    later_steps_window = Window.orderBy("step_no").rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        outcomes.agg(expr(f"array({step_structs}) AS steps"))
        .select(inline("steps"))
        .withColumn(
            "rows_left",
            coalesce(F.sum("row_count").over(later_steps_window), "row_count"),
        )
    )


def vendor_fault_days(
    rows: DataFrame,
    rules: CleaningRules,
    baseline_days: int = 14,
    min_rows: int = 10,
    alert_ratio: float = 2,
) -> DataFrame:
    """Compare each vendor's daily rate of invalid rows with its trailing baseline, ignoring the period rule.

    A day with at least ``min_rows`` rows is flagged if its rate exceeds ``alert_ratio`` times the baseline.
    """
    baseline_window = (
        Window.partitionBy("vendorid")
        .orderBy(unix_date("dropoff_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_rates = (
        rows.dropna(subset=["vendorid", DROPOFF])
        .groupBy("vendorid", day_of().alias("dropoff_date"))
        .agg(
            expr("count(*) AS row_count"),
            count_if(fails(passes_rules(rules, ignoring=["period"]))).alias(
                "faulty_rows"
            ),
        )
        .withColumns(
            {
                "fault_rate": expr("faulty_rows / row_count"),
                "baseline_rate": F.sum("faulty_rows").over(baseline_window)
                / F.sum("row_count").over(baseline_window),
            }
        )
    )
    alert = (col("row_count") >= min_rows) & (
        col("fault_rate") > alert_ratio * col("baseline_rate")
    )
    return daily_rates.withColumn("alert", alert.eqNullSafe(True))


def threshold_sensitivity(
    rows: DataFrame,
    rules: CleaningRules,
    min_seconds: Sequence[int] = (30, 60, 120, 300),
    max_mph: Sequence[int] = (40, 60, 100, 150),
    max_amount: Sequence[int] = (100, 500, 5000, 10000),
) -> DataFrame:
    """Compute retained trip counts and means for each combination of duration, speed and amount thresholds.

    Candidates are the distinct trips that pass the other rules. They are pre-aggregated into bins by the strictest
    threshold of each kind they satisfy, so only those few bins are evaluated against the combinations.
    """
    passes_other_rules = passes_rules(rules, ignoring=["duration", "speed", "amount"])
    candidates = nan_as_null(
        rows.select(*TRIP_SCHEMA)
        .filter(passes_other_rules)
        .filter("total_amount > 0 AND NOT isnan(total_amount)")
    ).distinct()
    metrics = trip_metrics()
    bins = (
        candidates.withColumns({**metrics, "mph": trip_speed()})
        .groupBy(
            _first_matching_threshold(
                "`time` >=", sorted(min_seconds, reverse=True)
            ).alias("lasts"),
            _first_matching_threshold("mph <=", sorted(max_mph)).alias("slower_than"),
            _first_matching_threshold("amount <=", sorted(max_amount)).alias(
                "cheaper_than"
            ),
        )
        .agg(
            expr("count(*) AS trips"),
            *(F.sum(name).alias(f"sum_{name}") for name in metrics),
        )
    )
    # Add an empty bin so that every combination appears even when there are no candidates.
    empty_bin = rows.sparkSession.range(1, numPartitions=1).selectExpr("0L AS trips")
    combinations = ", ".join(
        f"struct{thresholds}"
        for thresholds in product(min_seconds, max_mph, max_amount)
    )
    return (
        bins.unionByName(empty_bin, allowMissingColumns=True)
        .selectExpr(
            "*", f"inline(array({combinations})) AS (min_seconds, max_mph, max_amount)"
        )
        .withColumn(
            "keeps",
            expr(
                "lasts >= min_seconds AND slower_than <= max_mph AND cheaper_than <= max_amount"
            ),
        )
        .groupBy("min_seconds", "max_mph", "max_amount")
        .agg(
            expr("sum(if(keeps, trips, 0)) AS kept"),
            expr("sum(if(keeps, 0, trips)) AS dropped"),
            *(
                expr(
                    f"sum(sum_{name}) FILTER (WHERE keeps) / sum(trips) FILTER (WHERE keeps) AS mean_trip_{name}"
                )
                for name in metrics
            ),
        )
    )


def _first_matching_threshold(comparison: str, thresholds: Sequence[int]) -> Column:
    return expr(
        "CASE "
        + " ".join(f"WHEN {comparison} {value} THEN {value}" for value in thresholds)
        + " END"
    )
