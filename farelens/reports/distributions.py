"""Distribution statistics for trip metrics: exact percentiles, drift, extremes and trimmed means."""

from math import isqrt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from farelens.functions.calendar import month_start, week_start, year_month, year_week
from farelens.functions.clock import micros_between
from farelens.operators import quantiles
from farelens.operators.derived import unpivot_metrics
from farelens.operators.joins import broadcast_if_small
from farelens.operators.ordered import with_running_totals
from farelens.schema import DROPOFF, PICKUP, TRIP_SCHEMA
from farelens.sources.workspace import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_WEEK_AND_METRIC = ["week", "metric"]


def weekly_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles and standard deviation per week and metric."""
    counts = quantiles.count_values(
        unpivot_metrics(trips.withColumn("week", week_start())), _WEEK_AND_METRIC
    )
    weekly_stats = (
        quantiles.rank_values(counts, _WEEK_AND_METRIC)
        .groupBy(*_WEEK_AND_METRIC)
        .agg(
            quantiles.group_size().alias("services"),
            *(
                quantiles.quantile(fraction).alias(name)
                for name, fraction in PERCENTILES.items()
            ),
            quantiles.standard_deviation().alias("std_dev"),
        )
    )
    return weekly_stats.select(
        year_week("week").alias("year_week"),
        "metric",
        "services",
        *PERCENTILES,
        "std_dev",
    )


def compute_monthly_drift(trips: DataFrame) -> DataFrame:
    """Compute each metric's distribution drift between consecutive calendar months.

    ``max_share_gap`` is the exact two-sample Kolmogorov-Smirnov distance: the maximum absolute difference
    between the two months' empirical cumulative distribution functions.
    """
    keys = ["month", "metric"]
    counts = quantiles.count_values(
        unpivot_metrics(trips.withColumn("month", month_start())), keys
    )
    # Emit each count twice: once for its own month and once as the baseline for the next month.
    stack_expr = "stack(2, month, frequency, 0L, add_months(month, 1), 0L, frequency) AS (month, now, before)"
    paired_counts = (
        counts.selectExpr("metric", "value", stack_expr)
        .groupBy(*keys, "value")
        .agg(expr("sum(now) AS now"), expr("sum(before) AS before"))
    )
    cdf_diff = "abs(try_divide(running_now, total_now) - try_divide(running_before, total_before))"
    monthly_drift = (
        with_running_totals(
            paired_counts, keys, "value", quantiles.value_bucket(), ["now", "before"]
        )
        .groupBy(*keys)
        .agg(
            expr("max(total_now) AS services"),
            expr("max(total_before) AS previous_services"),
            expr(f"max({cdf_diff}) AS max_share_gap"),
        )
    )
    return monthly_drift.filter("services > 0 AND previous_services > 0").select(
        year_month("month").alias("year_month"),
        "metric",
        "services",
        "previous_services",
        "max_share_gap",
    )


def find_weekly_extremes(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return each week's top ``count`` clean trips per metric, breaking ties on the trip columns.

    Expects plausible trips before deduplication, since only the candidates need to be deduplicated. The
    first scan finds each week's top ``count`` value buckets, which contain at least that many distinct trips.
    The second keeps only the trips in those buckets, avoiding a full-table shuffle or sort.
    """
    metric_values = unpivot_metrics(trips.withColumn("week", week_start())).withColumn(
        "band", quantiles.value_bucket()
    )
    group_window = Window.partitionBy(*_WEEK_AND_METRIC)
    top_buckets = materialize(
        metric_values.select(*_WEEK_AND_METRIC, "band")
        .distinct()
        .withColumn("band_rank", row_number().over(group_window.orderBy(desc("band"))))
        .filter(col("band_rank") <= count)
    )
    candidates = metric_values.join(
        broadcast_if_small(top_buckets), [*_WEEK_AND_METRIC, "band"], "semi"
    ).distinct()
    rank_window = group_window.orderBy(
        desc("value"), *(asc_nulls_last(name) for name in TRIP_SCHEMA)
    )
    return (
        candidates.withColumn("trip_rank", row_number().over(rank_window))
        .filter(col("trip_rank") <= count)
        .select(
            year_week("week").alias("year_week"),
            "metric",
            "trip_rank",
            expr("value AS metric_value"),
            *TRIP_SCHEMA,
        )
    )


def trimmed_weekly_durations(trips: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Compute weekly mean and maximum duration after sigma clipping outliers such as meters left running.

    Trips more than ``num_stddevs`` standard deviations from the weekly mean are removed iteratively until
    convergence; ``round_count`` is the number of iterations that removed trips. Trips are scanned once into
    counts per duration. Each iteration aggregates those counts to one row per week and computes the next
    bounds with integer arithmetic, so a trip exactly on a bound is always retained.
    """
    durations = trips.select(
        week_start().alias("week"), micros_between(PICKUP, DROPOFF).alias("value")
    )
    counts = materialize(
        quantiles.count_values(durations, ["week"]).withColumn(
            "year_week", year_week("week")
        )
    )
    lower_bounds = {}
    upper_bounds = {}
    round_counts = {}
    while True:
        in_bounds = col("value").between(
            _lookup_by_week(lower_bounds, col("value")),
            _lookup_by_week(upper_bounds, col("value")),
        )
        updated_bounds = {
            stats.year_week: bounds
            for stats in _compute_duration_moments(counts.filter(in_bounds)).collect()
            if (bounds := _compute_trim_bounds(stats, num_stddevs))
            != (stats.shortest, stats.longest)
        }
        if not updated_bounds:
            break
        for label, bounds in updated_bounds.items():
            lower_bounds[label], upper_bounds[label] = bounds
            round_counts[label] = round_counts.get(label, 0) + 1
    return (
        counts.withColumn("kept_count", when(in_bounds, col("frequency")))
        .groupBy("year_week")
        .agg(
            expr("sum(frequency) AS services"),
            expr("sum(kept_count) AS kept"),
            _lookup_by_week(round_counts, lit(0)).cast("int").alias("round_count"),
            expr("sum(value / 1e6 * kept_count) / sum(kept_count) AS mean_trip_time"),
            expr("max(CASE WHEN kept_count > 0 THEN value END) / 1e6 AS max_trip_time"),
        )
    )


def _lookup_by_week(values_by_week: dict[str, int], default: Column) -> Column:
    entries = ", ".join(
        f"'{label}', {value}L" for label, value in values_by_week.items()
    )
    return (
        coalesce(expr(f"try_element_at(map({entries}), year_week)"), default)
        if values_by_week
        else default
    )


def _compute_duration_moments(counts: DataFrame) -> DataFrame:
    decimal_value = "CAST(value AS DECIMAL(18, 0))"
    return counts.groupBy("year_week").agg(
        expr("sum(frequency) AS trips"),
        expr(f"sum({decimal_value} * frequency) AS total"),
        expr(f"sum({decimal_value} * {decimal_value} * frequency) AS squares"),
        expr("min(value) AS shortest"),
        expr("max(value) AS longest"),
    )


def _compute_trim_bounds(stats: Row, num_stddevs: int) -> tuple[int, int]:
    """Return a week's inclusive lower and upper duration bounds for the next trimming iteration."""
    total = int(stats.total)
    scaled_margin = isqrt(
        num_stddevs**2 * (stats.trips * int(stats.squares) - total**2)
    )
    lower = -((scaled_margin - total) // stats.trips)
    upper = (total + scaled_margin) // stats.trips
    return max(stats.shortest, lower), min(stats.longest, upper)
