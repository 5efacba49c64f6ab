"""Data quality checks for monetary amounts: reconciliation of totals with charges, reversals and outliers."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, row_number

from farelens.config import CleaningRules
from farelens.functions.numeric import cents
from farelens.functions.trip import rate_category
from farelens.operators import quantiles
from farelens.operators.cleaning import clean_trips, fails, nan_as_null, passes_rules
from farelens.operators.joins import broadcast_if_small, bloom_prefilter
from farelens.reports.monthly import group_by_report_keys
from farelens.reports.summary import build_daily_summary
from farelens.schema import (
    CHARGE_COLUMNS,
    DROPOFF,
    JOURNEY_KEYS,
    PICKUP,
    RECORD_SCHEMA,
    TRIP_SCHEMA,
)
from farelens.sources.workspace import materialize

# Prevents floating-point error from flagging an amount equal to the upper fence as an outlier.
_PREFILTER_MARGIN = 0.001

_HAS_JOURNEY_KEYS = " AND ".join(f"{name} IS NOT NULL" for name in JOURNEY_KEYS)


def reconcile_amounts(records: DataFrame) -> DataFrame:
    """Count and measure mismatches between totals and the sum of their charges, per vendor and payment type.

    Amounts are compared in integer cents to avoid false mismatches from floating-point error. A charge or
    difference that overflows bigint counts as a mismatch of unknown size and makes the gap columns null
    for its group.
    """
    gap_cents = cents("total_amount") - reduce(add, map(cents, CHARGE_COLUMNS))
    gap_aggs = {"net_gap_cents": "sum(gap)", "max_gap_cents": "max(abs(gap))"}
    return (
        records.withColumn("gap", gap_cents)
        .groupBy("vendorid", "payment_type")
        .agg(
            expr("count(*) AS record_count"),
            expr("count_if(gap IS DISTINCT FROM 0) AS mismatched"),
            *(
                expr(
                    f"if(count(gap) = count(*), try_cast({agg_expr} AS BIGINT), NULL) AS {name}"
                )
                for name, agg_expr in gap_aggs.items()
            ),
        )
    )


def _find_reversal_candidates(rows: DataFrame) -> DataFrame:
    """Prefilter to the few distinct records that may match a reversal on timestamps and absolute ``amount``."""
    records = (
        nan_as_null(rows.select(*RECORD_SCHEMA))
        .filter("total_amount != 0")
        .withColumn("amount", F.abs("total_amount"))
    )
    reversals = rows.filter("total_amount < 0").selectExpr(
        PICKUP, DROPOFF, "-total_amount AS amount"
    )
    return bloom_prefilter(records, reversals).distinct()


def match_reversals(rows: DataFrame) -> DataFrame:
    """Match reversals (distinct records with a negative total) to the charges they cancel.

    A charge matches if vendor, timestamps and zones are non-null and equal and its total is the exact negation.
    Each charge matches at most one reversal. Both are counted per journey and amount rather than joined.
    """
    return (
        _find_reversal_candidates(rows)
        .groupBy(*JOURNEY_KEYS, "amount")
        .agg(
            expr("count_if(total_amount < 0) AS reversals"),
            expr(f"count_if(total_amount > 0 AND {_HAS_JOURNEY_KEYS}) AS charges"),
        )
        .filter("reversals > 0")
        .selectExpr(
            "*",
            "least(reversals, charges) AS cancelled",
            "greatest(reversals - charges, 0) AS unmatched",
        )
    )


def find_reversed_trips(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the clean trips whose records are all cancelled by reversals.

    Each reversal cancels one matching charge, as defined in :func:`match_reversals`. Charges that pass the cleaning
    rules are cancelled first, with ties broken by ascending passenger count, distance and rate code.
    """
    journey_window = Window.partitionBy(*JOURNEY_KEYS, "amount")
    charge_rank = row_number().over(
        journey_window.orderBy(fails(passes_rules(rules)), *TRIP_SCHEMA)
    )
    is_cancelled = expr(_HAS_JOURNEY_KEYS) & (
        charge_rank <= expr("count_if(total_amount < 0)").over(journey_window)
    )
    return (
        _find_reversal_candidates(rows)
        .withColumn("is_cancelled", is_cancelled)
        .filter(passes_rules(rules))
        .groupBy(*TRIP_SCHEMA)
        .agg(expr("every(is_cancelled) AS is_cancelled"))
        .filter("is_cancelled")
        .select(*TRIP_SCHEMA)
    )


def report_net_of_reversals(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return trip counts and revenue per monthly report row, gross and net of :func:`find_reversed_trips`."""
    gross = build_daily_summary(clean_trips(rows, rules)).withColumn("sign", lit(1))
    reversals = build_daily_summary(find_reversed_trips(rows, rules)).withColumn(
        "sign", lit(-1)
    )
    return group_by_report_keys(gross.unionByName(reversals)).agg(
        expr("sum(services) FILTER (WHERE sign = 1) AS services"),
        expr("sum(sum_amount) FILTER (WHERE sign = 1) AS amounts"),
        expr("sum(sign * services) AS net_services"),
        expr("if(sum(sign * services) = 0, 0, sum(sign * sum_amount)) AS net_amounts"),
    )


def amount_outliers(
    valid_trips: DataFrame, min_group_size: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Return clean trips whose amount is a high outlier for their rate category and whole-mile distance.

    The upper fence is ``Q3 + iqr_multiplier * IQR``, computed from exact quartiles for groups with at least
    ``min_group_size`` trips. ``valid_trips`` should not be deduplicated first: a second scan applies the
    computed fences, so only the outliers are shuffled again.
    """
    group_keys = {
        "rate_category": rate_category(),
        "whole_miles": floor("trip_distance"),
    }
    amounts = valid_trips.distinct().withColumns(
        {**group_keys, "value": col("total_amount")}
    )
    q1 = quantiles.quantile(0.25)
    q3 = quantiles.quantile(0.75)
    fences = materialize(
        quantiles.rank_values(
            quantiles.count_values(amounts, list(group_keys)), list(group_keys)
        )
        .groupBy(*group_keys)
        .agg(
            quantiles.group_size().alias("peer_count"),
            (q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"),
        )
        .filter(col("peer_count") >= min_group_size)
    )
    return (
        valid_trips.withColumns(group_keys)
        .join(broadcast_if_small(fences), list(group_keys))
        .filter(expr("total_amount - upper_fence") > _PREFILTER_MARGIN)
        .select(*TRIP_SCHEMA, *group_keys, "peer_count", "upper_fence")
        .distinct()
    )
