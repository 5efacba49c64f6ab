"""Trip duration model based on features known at pickup: pickup time, zones and distance.

A prediction is the distance times a baseline city pace, times one learned factor each for day type, trip
length, hour and route. The model is a table with the log coefficient (``effect``) of every ``factor``
at every ``level``, so it is saved as Parquet and applied with joins. Unseen levels have no effect.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    floor,
    hour,
    isnull,
    lit,
    log,
    xxhash64,
)

from farelens.functions.calendar import day_type
from farelens.functions.trip import trip_seconds
from farelens.operators.joins import broadcast_if_small
from farelens.schema import PICKUP, ROUTE_KEYS
from farelens.sources.workspace import materialize

_CITY_SECONDS_PER_MILE = 300

# Prior weight, in trips, that shrinks each effect toward zero to regularise rare levels.
_PRIOR_TRIPS = 10

# Clip log residuals (Huber loss) to limit the influence of outliers, such as a meter left running.
_MAX_RESIDUAL = 1.0
# Log-slowness bin width. Narrow bins let clipping act on outlier trips instead of on an overall mean.
_BAND = 0.5


def _factors() -> dict[str, Column]:
    return {
        "day_type": day_type(PICKUP).cast("bigint"),
        "length": expr("floor(ln(trip_distance) * 5)"),
        "hour": (day_type(PICKUP) * 24 + hour(PICKUP)).cast("bigint"),
        "route": xxhash64(*ROUTE_KEYS, isnull("pulocationid")),
    }


def fit_duration_model(records: DataFrame) -> DataFrame:
    """Fit the factors on all valid records, coarsest first, each on the residuals of the previous ones."""
    factors = _factors()
    log_slowness = log(trip_seconds() / _CITY_SECONDS_PER_MILE) - log("trip_distance")
    residuals = materialize(
        records.withColumns(factors)
        .groupBy(*factors, floor(log_slowness / _BAND).alias("band"))
        .agg(avg(log_slowness).alias("unexplained"), expr("count(*) AS trips"))
    )
    effect_dfs = []
    clipped_residual = (
        f"least(greatest(unexplained, -{_MAX_RESIDUAL}), {_MAX_RESIDUAL})"
    )
    for factor in factors:
        effects = materialize(
            residuals.groupBy(
                lit(factor).alias("factor"), col(factor).alias("level")
            ).agg(
                expr(
                    f"sum({clipped_residual} * trips) / (sum(trips) + {_PRIOR_TRIPS}) AS effect"
                )
            )
        )
        effect_dfs.append(effects)
        residuals = residuals.join(
            broadcast_if_small(effects), col(factor) == col("level")
        ).selectExpr(*factors, "unexplained - effect AS unexplained", "trips")
    return reduce(DataFrame.unionByName, effect_dfs)


def predict_durations(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``. Only the pickup time, the two zones and the distance are needed."""
    model = broadcast_if_small(model)
    predicted = records.withColumn(
        "predicted_seconds", col("trip_distance") * _CITY_SECONDS_PER_MILE
    )
    for factor, level in _factors().items():
        predicted = predicted.join(
            model.filter(col("factor") == factor), level == col("level"), "left"
        ).selectExpr(
            *records.columns,
            "predicted_seconds * exp(zeroifnull(effect)) AS predicted_seconds",
        )
    return predicted
