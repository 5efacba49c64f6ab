"""Forecast daily pickups per zone as the product of the citywide trend, a weekday factor and the zone's share.

Most zones have too few pickups to fit their own trend or weekly seasonality, so both are estimated citywide.
All historical days are used, with weights that decay exponentially with age. After the first aggregation, there
is at most one row per zone and day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    isnotnull,
    least,
    lit,
    median,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from farelens.functions.calendar import day_of
from farelens.schema import PICKUP
from farelens.sources.workspace import materialize

_CITY_HALF_LIFE_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 56

# The trend gets full weight with this many days of history, and is extrapolated at most this many days.
_TREND_WINDOW_DAYS = 56

# Outlier days, such as storms or spikes of bad records, are clipped to within this factor of the weekday median.
_CLIP_RATIO = 1.4
# A zone's daily count may exceed that limit by this many standard deviations of Poisson noise.
_NOISE_ALLOWANCE = 5


def forecast_pickups(records: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Return forecast and actual pickups for ``days`` days from ``start_date``, for each zone with earlier pickups.

    The forecast uses only records with a pickup before ``start_date``.
    """
    daily_counts = materialize(
        records.dropna(subset="pulocationid")
        .groupBy(
            "pulocationid", datediff(day_of(PICKUP), lit(start_date)).alias("ahead")
        )
        .agg(F.expr("count(*) AS pickups"))
    )
    history = _clip_outliers(daily_counts.filter("ahead < 0"))
    return (
        _zone_shares(history)
        .withColumn("ahead", F.expr(f"explode(sequence(0, {days - 1:d}))"))
        .join(_city_forecast(history, days), "ahead", "left")
        .join(daily_counts, ["pulocationid", "ahead"], "left")
        .select(
            "pulocationid",
            date_add(lit(start_date), col("ahead")).alias("pickup_date"),
            F.expr("zeroifnull(pickups) AS actual_pickups"),
            F.expr("zeroifnull(share * city_pickups) AS forecast_pickups"),
        )
    )


def _clip_outliers(history: DataFrame) -> DataFrame:
    """Cap daily pickups relative to the zone's weekday median, and add ``age`` in days before the last observed day."""
    observed_days = (
        history.select("ahead")
        .distinct()
        .withColumn("weekday", F.expr("pmod(ahead, 7)"))
    )
    observed_days = observed_days.withColumns(
        {
            "like_days": count("*").over(Window.partitionBy("weekday")),
            "age": F.max("ahead").over(Window.partitionBy()) - col("ahead"),
        }
    )
    zone_weekday_window = Window.partitionBy("pulocationid", "weekday")
    # Days with zero pickups have no row for the zone, so find the median by ranking in descending order.
    is_median = row_number().over(
        zone_weekday_window.orderBy(desc("pickups"))
    ) == F.expr("like_days DIV 2 + 1")
    upper_bound = f"usual * {_CLIP_RATIO}D + {_NOISE_ALLOWANCE} * sqrt(usual + 1)"
    return (
        history.join(observed_days, "ahead")
        .withColumn("usual", when(is_median, col("pickups")))
        .withColumn("usual", zeroifnull(F.max("usual").over(zone_weekday_window)))
        .selectExpr(
            "pulocationid", "ahead", "age", f"least(pickups, {upper_bound}) AS pickups"
        )
    )


def _zone_shares(history: DataFrame) -> DataFrame:
    weights = history.groupBy("pulocationid").agg(
        F.expr(f"sum(pickups * pow(0.5, age / {_SHARE_HALF_LIFE_DAYS})) AS weight")
    )
    total_weight = F.sum("weight").over(Window.partitionBy())
    return weights.select(
        "pulocationid", try_divide("weight", total_weight).alias("share")
    )


def _city_forecast(history: DataFrame, days: int) -> DataFrame:
    """Forecast citywide pickups for each day in the horizon. Past days with no pickups are treated as missing."""
    horizon = history.sparkSession.range(days, numPartitions=1).selectExpr(
        "int(id) AS ahead"
    )
    daily_totals = history.groupBy(
        "ahead", F.expr(f"pow(0.5, age / {_CITY_HALF_LIFE_DAYS}) AS weight")
    ).agg(F.expr("sum(pickups) AS pickups"))
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.expr("pmod(ahead, 7)"))

    def weighted_mean(expr: str) -> Column:
        return try_divide(
            F.expr(f"sum(weight * {expr})").over(global_window),
            F.sum("weight").over(global_window),
        )

    # Weekly seasonality is more stable than level and trend, so no time decay is applied.
    weekday_factor = avg("pickups").over(weekday_window) / avg("pickups").over(
        global_window
    )
    clipped_pickups = F.expr(
        f"least(greatest(pickups, usual / {_CLIP_RATIO}), usual * {_CLIP_RATIO})"
    )
    capped_day_offset = f"least(ahead, last_seen + {_TREND_WINDOW_DAYS})"
    return (
        daily_totals.unionByName(horizon, allowMissingColumns=True)
        .withColumn("usual", median("pickups").over(weekday_window))
        .withColumn("pickups", when(isnotnull("pickups"), clipped_pickups))
        .withColumn("factor", coalesce(weekday_factor, lit(1)))
        .withColumns(
            {
                "level": weighted_mean("pickups / factor"),
                "centre": weighted_mean("ahead"),
            }
        )
        .withColumns(
            {
                "slope": try_divide(
                    weighted_mean("(pickups / factor - level) * (ahead - centre)"),
                    weighted_mean("pow(ahead - centre, 2)"),
                ),
                "trust": least(
                    (count("pickups").over(global_window) - 1) / _TREND_WINDOW_DAYS,
                    lit(1),
                ),
                "last_seen": F.expr("max(if(pickups IS NULL, NULL, ahead))").over(
                    global_window
                ),
            }
        )
        .filter("ahead >= 0")
        .withColumn(
            "trend",
            F.expr(
                f"level + trust * zeroifnull(slope) * ({capped_day_offset} - centre)"
            ),
        )
        .selectExpr("ahead", "factor * greatest(trend, 0) AS city_pickups")
    )
