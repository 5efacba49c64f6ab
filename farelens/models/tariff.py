"""Linear tariff model: base amount, per-mile rate and per-minute rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farelens.functions.trip import rate_category, trip_seconds

# Longer durations are assumed to come from a meter left running.
MAX_METERED_SECONDS = 10_800

# Miles and minutes are treated as collinear when 1 - r^2 is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of amount on miles and minutes per rate category, and report its RMSE.

    One aggregation computes the means and covariances of all categories, and the two normal equations are
    solved in closed form. The fit is null when miles and minutes are collinear, as it has no unique solution.
    """
    metered = trips.filter(trip_seconds() <= MAX_METERED_SECONDS).withColumns(
        {
            "miles": col("trip_distance"),
            "minutes": trip_seconds() / 60,
            "amount": col("total_amount"),
        }
    )
    variables = ("miles", "minutes", "amount")
    moments = metered.groupBy(rate_category().alias("rate_category")).agg(
        expr("count(*) AS services"),
        expr(
            "count(*) > 2 AND min(miles) < max(miles) AND min(minutes) < max(minutes) AS varies"
        ),
        *(expr(f"avg({name}) AS mean_{name}") for name in variables),
        *(expr(f"var_pop({name}) AS var_{name}") for name in variables),
        expr("covar_pop(miles, minutes) AS miles_minutes"),
        expr("covar_pop(miles, amount) AS miles_amount"),
        expr("covar_pop(minutes, amount) AS minutes_amount"),
    )
    determinant = "var_miles * var_minutes - miles_minutes * miles_minutes"
    is_solvable = f"varies AND {determinant} > {_COLLINEARITY_TOLERANCE} * var_miles * var_minutes"
    slopes = moments.withColumn(
        "determinant", expr(f"if({is_solvable}, {determinant}, NULL)")
    ).withColumns(
        {
            "per_mile": expr(
                "(var_minutes * miles_amount - miles_minutes * minutes_amount) / determinant"
            ),
            "per_minute": expr(
                "(var_miles * minutes_amount - miles_minutes * miles_amount) / determinant"
            ),
        }
    )
    residual_variance = (
        "var_amount - per_mile * miles_amount - per_minute * minutes_amount"
    )
    return slopes.selectExpr(
        "rate_category",
        "services",
        "mean_amount - per_mile * mean_miles - per_minute * mean_minutes AS base_amount",
        "per_mile",
        "per_minute",
        f"if({residual_variance} < 0, 0, sqrt({residual_variance})) AS rmse",
    )
