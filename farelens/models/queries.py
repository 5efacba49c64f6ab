"""Entry points that fit and apply the models on the tables in a data directory."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, when

from farelens.config import DEFAULT_RULES, CleaningRules
from farelens.functions.trip import rate_category, trip_seconds
from farelens.models import (
    anomalies,
    demand,
    duration,
    rate_imputation,
    tariff,
    trip_kinds,
)
from farelens.operators.cleaning import clean_trips, valid_records
from farelens.schema import DROPOFF, PICKUP, ROUTE_KEYS
from farelens.sources.tables import read_table, overwrite_table
from farelens.sources.workspace import scratch_path, stage_as_parquet

_FORECAST_DAYS = 14


def _is_training_period(column: str, rules: CleaningRules) -> Column:
    """Return the training set predicate, which holds out the period's last month."""
    return expr(f"{column} < TIMESTAMP_NTZ '{rules.period.end.replace(day=1)}'")


def fit_amount_model(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Fit each rate category's base amount, per-mile rate and per-minute rate by least squares."""
    return tariff.fit_tariffs(clean_trips(read_table(spark, data_dir, "trips"), rules))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Train, save and reload the duration model, then predict the period's held-out last month."""
    records = valid_records(read_table(spark, data_dir, "trips"), rules)
    model = duration.fit_duration_model(
        records.filter(_is_training_period(DROPOFF, rules))
    )
    reloaded_model = overwrite_table(
        model, scratch_path(spark, "models"), "duration_model"
    )
    holdout = records.filter(~_is_training_period(PICKUP, rules)).select(
        PICKUP,
        *ROUTE_KEYS,
        "trip_distance",
        trip_seconds().alias("trip_time_in_seconds"),
    )
    return duration.predict_durations(holdout, reloaded_model)


def impute_rate_category(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Predict the rate category for records without a code and, for validation, for the period's last month."""
    records = valid_records(read_table(spark, data_dir, "trips"), rules)
    is_training = isnotnull("ratecodeid") & _is_training_period(DROPOFF, rules)
    imputed = rate_imputation.impute_rate_categories(
        records.filter(is_training), records.filter(~is_training)
    )
    label = when(isnotnull("ratecodeid"), rate_category()).alias("known_category")
    return imputed.select(
        PICKUP,
        DROPOFF,
        *ROUTE_KEYS,
        "trip_distance",
        "total_amount",
        label,
        "predicted_category",
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return forecast and actual pickups per zone for the period's last 14 days."""
    records = valid_records(read_table(spark, data_dir, "trips"), rules)
    return demand.forecast_pickups(
        records, rules.period.end - timedelta(days=_FORECAST_DAYS), _FORECAST_DAYS
    )


def cluster_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster trips by duration, distance and amount, and return the six clusters with their sizes."""
    return trip_kinds.cluster_trips(
        clean_trips(read_table(spark, data_dir, "trips"), rules)
    )


def score_trip_anomalies(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return every valid record with its anomaly score and the feature responsible for it."""
    records = stage_as_parquet(
        valid_records(read_table(spark, data_dir, "trips"), rules), "records"
    )
    return anomalies.score_records(records, anomalies.fit_baseline(records))
