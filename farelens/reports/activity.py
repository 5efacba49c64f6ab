"""Time series reports: daily activity, hour-of-week profiles, concurrent trips and pickup gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, lead, unix_date, when

from farelens.functions.calendar import year_month_day
from farelens.functions.clock import (
    timestamp_to_micros,
    seconds_between,
    slot_number,
    slot_start,
)
from farelens.functions.numeric import percent_change
from farelens.functions.trip import trip_seconds
from farelens.operators import quantiles
from farelens.operators.ordered import with_next_value
from farelens.schema import DROPOFF, PICKUP

_HOUR_SECONDS = 3600
_HOUR_MICROS = _HOUR_SECONDS * 1_000_000
_MINUTE_MICROS = 60 * 1_000_000


def _fill_series_gaps(series: DataFrame, time_index: Column) -> DataFrame:
    """Forward-fill a time series. ``step`` is 0 for original rows and increments for each filled period."""
    distance = lead(time_index).over(Window.orderBy(time_index)) - time_index
    return series.withColumn("distance", distance).selectExpr(
        *series.columns, "explode(sequence(0, coalesce(distance, 1) - 1)) AS step"
    )


def daily_report(summary: DataFrame) -> DataFrame:
    """Return daily trip count, miles and revenue over the observed date range, zero-filling missing days.

    Also includes the trailing seven-day mean trip count, the cumulative trip count and the percentage
    change from the same day of the previous week.
    """
    daily_totals = summary.groupBy("day").agg(
        expr("sum(services) AS services"),
        expr("sum(sum_distance) AS distances"),
        expr("sum(sum_amount) AS amounts"),
    )
    days = _fill_series_gaps(daily_totals, unix_date("day")).selectExpr(
        "date_add(day, step) AS day",
        *(
            f"if(step = 0, {metric}, 0) AS {metric}"
            for metric in ("services", "distances", "amounts")
        ),
    )
    day_window = Window.orderBy("day")
    return days.select(
        year_month_day("day").alias("year_month_day"),
        "services",
        "distances",
        "amounts",
        avg("services").over(day_window.rowsBetween(-6, 0)).alias("mean_services_7d"),
        F.sum("services").over(day_window).alias("running_services"),
        percent_change(col("services"), lag("services", 7).over(day_window)).alias(
            "percentage_variation"
        ),
    )


def hour_of_week_profile(trips: DataFrame) -> DataFrame:
    """Return trips, passengers, mean amount and overall speed for all 168 drop-off hours of the week."""
    hourly_stats = trips.groupBy(
        expr(f"weekday(date({DROPOFF})) + 1 AS iso_weekday"),
        expr(f"hour({DROPOFF}) AS hour_of_day"),
    ).agg(
        expr("count(*) AS services"),
        expr("sum(passenger_count) AS passengers"),
        expr("avg(total_amount) AS mean_trip_amount"),
        (F.sum("trip_distance") / (F.sum(trip_seconds()) / _HOUR_SECONDS)).alias(
            "overall_mph"
        ),
    )
    hours = trips.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24 + 1) AS iso_weekday", "int(id % 24) AS hour_of_day"
    )
    return hours.join(hourly_stats, hours.columns, "left").fillna(
        0, ["services", "passengers"]
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return the active trip count, peak concurrency and occupied seconds for each hour with active trips.

    A trip is active over the half-open interval [pickup, drop-off) and produces one start and one end
    event regardless of duration. Events are aggregated into hourly deltas relative to the number of trips
    carried over into the hour. A running sum over the hours (8,760 rows per year) then gives that number.
    """
    carryover = F.sum("net").over(Window.orderBy("hour")) - col("net")
    hours = _fill_series_gaps(
        _compute_hourly_deltas(trips).withColumn("carried", carryover), col("hour")
    )
    # Rows with step > 0 are gap-filled hours with no events, so the active trip count stays constant.
    hourly_stats = hours.filter("step = 0 OR carried + net > 0").selectExpr(
        "hour + step AS hour",
        "carried + if(step = 0, joined, net) AS active_trips",
        "carried + if(step = 0, peak, net) AS peak_trips",
        f"carried * {_HOUR_SECONDS} + if(step = 0, added_micros / 1e6, net * {_HOUR_SECONDS}) AS occupied_seconds",
    )
    return hourly_stats.filter("active_trips > 0").select(
        slot_start("hour", _HOUR_SECONDS).alias("hour_start"),
        "active_trips",
        "peak_trips",
        "occupied_seconds",
    )


def _compute_hourly_deltas(trips: DataFrame) -> DataFrame:
    """Compute each hour's deltas from its carryover: ending and peak concurrency, trip count and time."""
    events = trips.selectExpr(
        f"stack(2, {PICKUP}, 1, {DROPOFF}, -1) AS (moment, change)"
    )
    timestamp_deltas = (
        events.groupBy("moment")
        .agg(expr("sum(change) AS net"), expr("count_if(change > 0) AS starts"))
        .withColumn("instant", timestamp_to_micros("moment"))
        .withColumn("offset", expr(f"instant % {_HOUR_MICROS}"))
        .selectExpr(
            "instant",
            f"instant DIV {_MINUTE_MICROS} AS minute",
            "net",
            "net AS peak",
            # A trip ending exactly on the hour boundary is carried over but is not active in that hour.
            "if(`offset` = 0, net, starts) AS joined",
            f"double(net) * ({_HOUR_MICROS} - `offset`) AS added_micros",
            "`offset` = 0 AS changes_on_the_hour",
        )
    )
    minute_deltas = _merge_deltas(timestamp_deltas, "instant", "minute").withColumn(
        "hour", expr("minute DIV 60")
    )
    hour_deltas = _merge_deltas(minute_deltas, "minute", "hour")
    return hour_deltas.withColumn(
        "peak", expr("if(changes_on_the_hour, peak, greatest(peak, 0))")
    )


def _merge_deltas(deltas: DataFrame, order_col: str, group_col: str) -> DataFrame:
    """Roll up deltas to a coarser time grain, so that no task sorts more than one minute of events."""
    preceding_net = F.sum("net").over(
        Window.partitionBy(group_col).orderBy(order_col)
    ) - col("net")
    return (
        deltas.withColumn("before", preceding_net)
        .groupBy(group_col)
        .agg(
            expr("sum(net) AS net"),
            expr("max(before + peak) AS peak"),
            expr("sum(joined) AS joined"),
            expr("sum(added_micros) AS added_micros"),
            expr("max(changes_on_the_hour) AS changes_on_the_hour"),
        )
    )


def compute_pickup_gaps(
    records: DataFrame, long_gap_seconds: float = _HOUR_SECONDS
) -> DataFrame:
    """Compute the median and maximum gap between consecutive pickups, and the long gap count, per zone.

    Pickups with the same timestamp have a gap of 0 seconds. A zone with a single pickup has no gaps.
    """
    zone_keys = ["pulocationid"]
    pickup_counts = (
        records.dropna(subset=zone_keys)
        .groupBy(*zone_keys, PICKUP)
        .agg(expr("count(*) AS pickups"))
    )
    pickup_pairs = with_next_value(
        pickup_counts,
        zone_keys,
        PICKUP,
        slot_number(PICKUP, _HOUR_SECONDS),
        "next_pickup",
    )
    # Keep the last pickup as a null gap with frequency 0 so that zones with no gaps stay in the result.
    gaps = (
        pickup_pairs.withColumn("wait", seconds_between(PICKUP, "next_pickup"))
        .selectExpr(
            *zone_keys,
            PICKUP,
            "stack(2, wait, if(wait IS NULL, 0L, 1L), 0D, pickups - 1) AS (value, times)",
        )
        .filter("times > 0 OR value IS NULL")
        .groupBy(*zone_keys, "value")
        .agg(expr("sum(times) AS frequency"), F.min(PICKUP).alias("first_start"))
    )
    long_gaps = when(col("value") > long_gap_seconds, col("frequency")).otherwise(0)
    return (
        quantiles.rank_values(gaps, zone_keys)
        .groupBy(*zone_keys)
        .agg(
            (quantiles.group_size() + 1).alias("pickups"),
            quantiles.quantile(0.5).alias("median_gap_seconds"),
            expr("max(value) AS max_gap_seconds"),
            expr("max_by(first_start, value) AS max_gap_start"),
            F.sum(long_gaps).alias("long_gaps"),
        )
    )
