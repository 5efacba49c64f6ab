"""Detect anomalies in records that pass rule-based validation.

Each record is scored on several features, each against records in the same context: its distance against
trips on its route, its duration against trips of similar length at the same time of day, and so on. A context's
baseline is its median and interquartile range, both of which are robust to outliers.

Anomalies tend to fall in sparse contexts, so each context's baseline is shrunk toward that of a coarser one. The
fewer records a context has, the stronger the shrinkage. The coarsest level is the global baseline.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit, log, stack, xxhash64

from farelens.functions.calendar import day_type
from farelens.functions.trip import rate_code, trip_seconds
from farelens.operators import quantiles
from farelens.operators.joins import broadcast_if_small
from farelens.schema import CHARGE_COLUMNS, PICKUP, ROUTE_KEYS
from farelens.sources.workspace import materialize

# A normal distribution's interquartile range, in standard deviations.
_NORMAL_IQR = 1.349
# Features are log-scaled, so this floor lets even a flat fare vary by about 10% before it looks unusual.
_MIN_SPREAD = 0.1
# A context with this many records gets the same weight as its coarser parent.
_PRIOR_RECORDS = 5
# Upper bound on scores, also assigned to non-finite feature values.
MAX_SCORE = 1000.0


class _Feature(NamedTuple):
    measure: Column
    coarse: Column
    fine: Column


def _build_feature(
    measure: Column, coarse_key: Column, *fine_keys: Column | str
) -> _Feature:
    # xxhash64 skips nulls, so include a null indicator for each key.
    hash_inputs = [
        column for key in (coarse_key, *fine_keys) for column in (key, isnull(key))
    ]
    return _Feature(measure, xxhash64(*hash_inputs[:2]), xxhash64(*hash_inputs))


def _build_features() -> dict[str, _Feature]:
    log_miles = expr("ln(trip_distance)")
    distance_bucket = expr("floor(ln(trip_distance) * 3)")
    extras = " + ".join(
        f"zeroifnull({charge})" for charge in CHARGE_COLUMNS if charge != "fare_amount"
    )
    # A null fare doesn't mean zero. Impute it as the total minus the other charges.
    imputed_fare = f"nvl(fare_amount, total_amount - ({extras}))"
    fare = f"greatest({imputed_fare}, 0.01)"
    total_charges = f"greatest({imputed_fare} + {extras}, 0.01)"
    return {
        "distance_for_route": _build_feature(
            log_miles, expr("pulocationid = dolocationid"), *ROUTE_KEYS
        ),
        "duration_for_distance": _build_feature(
            log(trip_seconds()) - log_miles,
            distance_bucket,
            day_type(PICKUP),
            expr(f"hour({PICKUP}) DIV 3"),
        ),
        # The base fare is roughly the cost of one mile.
        "fare_for_distance": _build_feature(
            expr(f"ln({fare}) - ln(1 + trip_distance)"), distance_bucket, rate_code()
        ),
        "extras_for_fare": _build_feature(
            expr(f"ln({total_charges}) - ln({fare})"), distance_bucket, "payment_type"
        ),
        "total_for_charges": _build_feature(
            expr(f"ln(total_amount) - ln({total_charges})"),
            col("vendorid"),
            "payment_type",
        ),
    }


def fit_baseline(records: DataFrame) -> DataFrame:
    """Compute ``records``, ``centre`` and ``spread`` per feature (``aspect``) and ``context`` (null for global)."""
    features = _build_features()
    columns = [
        column for name, feature in features.items() for column in (lit(name), *feature)
    ]
    feature_values = (
        records.select(
            stack(lit(len(features)), *columns).alias("aspect", *_Feature._fields)
        )
        .filter("abs(measure) < double('infinity')")
        .withColumn("value", expr("rint(measure * 100) / 100"))
    )
    group_keys = ["aspect", "context"]
    counts = (
        quantiles.count_values(feature_values, ["aspect", "coarse", "fine"])
        .withColumn("context", expr("explode(array(NULL, coarse, fine))"))
        .groupBy(*group_keys, "value")
        .agg(expr("sum(frequency) AS frequency"))
    )
    spread = (quantiles.quantile(0.75) - quantiles.quantile(0.25)) / _NORMAL_IQR
    return materialize(
        quantiles.rank_few_values(counts, group_keys)
        .groupBy(*group_keys)
        .agg(
            quantiles.group_size().alias("records"),
            quantiles.quantile(0.5).alias("centre"),
            greatest(spread, lit(_MIN_SPREAD)).alias("spread"),
        )
    )


def score_records(
    records: DataFrame, baseline: DataFrame, threshold: float = 6
) -> DataFrame:
    """Add ``anomaly_score``, from 0 to ``MAX_SCORE``, ``main_reason`` and ``is_anomaly`` to valid records.

    The score is the record's largest absolute robust z-score against the baseline, and the reason names that
    feature. The rarity of the rate code for the trip's distance is also scored, as an equally unlikely z-score.
    """
    global_stats = {
        row.aspect: row for row in baseline.filter("context IS NULL").collect()
    }
    context_stats = broadcast_if_small(baseline)
    scored, features = records, _build_features()
    for name, feature in features.items():
        _, _, record_count, centre, spread = global_stats.get(
            name, (name, None, 0, None, None)
        )
        existing_columns = scored.columns
        scored = scored.withColumns(
            {
                "expected": lit(centre).cast("double"),
                "leeway": lit(spread).cast("double"),
            }
        )
        for context in (feature.coarse, feature.fine):
            scored = _shrink_toward_context(
                scored.drop("records"),
                context,
                context_stats.filter(col("aspect") == name),
            )
        scores = [
            (F.abs(feature.measure - col("expected")) / col("leeway")).alias(name)
        ]
        if name == "fare_for_distance":
            scores.append(
                expr(
                    f"sqrt(2 * ln({record_count + 1} / (zeroifnull(records) + 1))) AS rare_rate_for_distance"
                )
            )
        scored = scored.select(*existing_columns, *scores)
    reasons = [*features, "rare_rate_for_distance"]
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in reasons)
    # Spark treats NaN as greater than any other number.
    return scored.withColumn("worst", greatest(*reasons)).selectExpr(
        *records.columns,
        f"least(worst, {MAX_SCORE}D) AS anomaly_score",
        f"CASE worst {when_clauses} END AS main_reason",
        f"worst > {threshold!r} AS is_anomaly",
    )


def _shrink_toward_context(
    scored: DataFrame, context: Column, context_stats: DataFrame
) -> DataFrame:
    """Shrink ``expected`` and ``leeway`` toward the context's centre and spread, and add its ``records`` count."""
    weight = f"pow(records, 2) / (pow(records, 2) + {_PRIOR_RECORDS**2})"
    return (
        scored.withColumn("context", context)
        .join(context_stats, "context", "left")
        .withColumns(
            {
                prior: expr(f"{prior} + zeroifnull({weight} * ({observed} - {prior}))")
                for prior, observed in (("expected", "centre"), ("leeway", "spread"))
            }
        )
        .select(*scored.columns, "records")
    )
